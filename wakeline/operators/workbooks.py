"""Parse workbook bytes into sheet rows and bronze CSV text.

A workbook is a zip archive that a single task must read in full anyway, so its table is located
and extracted in that task, avoiding a shuffle. Each sheet is emitted as consecutive *parts* of
bounded size, each carrying the sheet-level metadata. Most sheets fit in one part.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.cells import clean_cells
from wakeline.functions.keys import bronze_key
from wakeline.operators.layout import STANDARD_FORMAT, SheetFormat, is_accepted
from wakeline.schemas import BRONZE_COLUMNS, BRONZE_CSV_OPTIONS, BRONZE_HEADER
from wakeline.sources.staging import WORKBOOK_SUFFIX
from wakeline.sources.xlsx import Sheet, read_first_sheet

# Start a new part once the cell count plus character count reaches this threshold.
PART_SIZE = 1 << 20

# Flush batches at a lower threshold, since cells take far more memory as Python objects.
_BATCH_SIZE = 1 << 16

_PART_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "size_bytes": pa.int64(),
        "error": pa.string(),
        "last_row": pa.int32(),
        "width": pa.int32(),
        "has_arrivals": pa.bool_(),
        "marked_row": pa.int32(),
        "first_row": pa.int32(),
        "grid": pa.list_(pa.list_(pa.string())),
    }
)


def is_workbook() -> Column:
    return F.col("source_file").endswith(WORKBOOK_SUFFIX)


def parse_workbooks(files: DataFrame, form: SheetFormat | None = None) -> DataFrame:
    """Parse each ``*.xlsx`` file's first sheet into parts, each a ``grid`` from ``first_row`` on.

    Every workbook yields at least one part, even if only to report an ``error``. If ``form`` is
    given, parts include layout metadata, and rows are omitted for sheets too wide for the format.
    """

    def parse_batches(batches):
        buffer, buffer_size = [], 0
        for batch in batches:
            for name, content in zip(batch["source_file"], batch["content"]):
                for part, part_size in _parts(name.as_py(), content.as_py(), form):
                    buffer.append(part)
                    buffer_size += part_size + 1
                    if buffer_size >= _BATCH_SIZE:
                        yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)
                        buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _PART_SCHEMA)

    workbooks = files.where(is_workbook()).select("source_file", "content")
    return workbooks.mapInArrow(parse_batches, from_arrow_schema(_PART_SCHEMA))


def _parts(
    name: str, content: bytes, form: SheetFormat | None
) -> Iterator[tuple[dict, int]]:
    metadata = {"source_file": name, "size_bytes": len(content)}
    try:
        sheet = read_first_sheet(content)
    except Exception as exc:
        # Corrupt archives raise many exception types, and one bad file must not fail the others.
        sheet, metadata["error"] = Sheet({}, 0, 0), f"{type(exc).__name__}: {exc}"
    metadata |= {"last_row": sheet.height - 1, "width": sheet.width - 1}
    rows = sheet.rows()
    if form:
        metadata |= _extract_layout_metadata(sheet, form)
        rows = () if sheet.width > form.margin_columns + len(BRONZE_COLUMNS) else rows

    first_row, grid, size = 0, [], 0
    for cells in rows:
        if size >= PART_SIZE:
            yield {**metadata, "first_row": first_row, "grid": grid}, size
            first_row = first_row + len(grid)
            grid = []
            size = 0
        grid.append(cells)
        size += len(cells) + sum(map(len, filter(None, cells)))
    yield {**metadata, "first_row": first_row, "grid": grid}, size


def _extract_layout_metadata(sheet: Sheet, form: SheetFormat) -> dict:
    """Extract the metadata for :meth:`SheetFormat.locate_header` that requires the whole sheet."""

    def is_racing_header(cells: dict[int, str]) -> bool:
        # A header marker may span adjacent cells, but must not match across an empty cell.
        text = "".join(
            (" " if idx - 1 in cells else "\0") + cells[idx] for idx in sorted(cells)
        )
        return any(marker in text for marker in form.header_markers)

    titles = sheet.filled.get(form.usual_header_row, {}).values()
    if not any(
        marker in title.lower() for title in titles for marker in form.arrival_markers
    ):
        return {"has_arrivals": False}
    header_indices = (
        idx for idx in sorted(sheet.filled) if is_racing_header(sheet.filled[idx])
    )
    return {"has_arrivals": True, "marked_row": next(header_indices, None)}


def explode_grid_rows(parts: DataFrame) -> DataFrame:
    """Explode parsed workbook parts into rows of ``source_file``, ``row_idx`` and ``cells``."""
    rows = parts.select(
        "source_file", "first_row", F.posexplode("grid").alias("at", "cells")
    )
    return rows.selectExpr("source_file", "first_row + at AS row_idx", "cells")


def _csv_line(values: Column) -> Column:
    fields = F.struct(
        *(F.get(values, position) for position in range(len(BRONZE_COLUMNS)))
    )
    return F.to_csv(fields, BRONZE_CSV_OPTIONS)


def convert_workbooks(
    files: DataFrame, form: SheetFormat = STANDARD_FORMAT
) -> DataFrame:
    """Convert workbooks to CSV parts, with a ``verdict`` from layout validation or ``corrupt``.

    Each part of an accepted workbook has the workbook's ``bronze_key`` and its own ``kept_rows``
    and ``csv``. Concatenating ``csv`` gives a header and the boats still racing, in sheet order.
    """
    verdict = F.when(F.col("error").isNull(), F.col("verdict")).otherwise("corrupt")
    first_row = F.col("first_row")
    racing_rows = F.filter(
        "grid",
        lambda row, idx: form.row_class(first_row + idx, form.is_out(row)) == "kept",
    )
    values = F.transform(
        "kept",
        lambda row: clean_cells(
            F.slice(row, form.margin_columns + 1, len(BRONZE_COLUMNS))
        ),
    )
    header = F.when(first_row == 0, ",".join(BRONZE_HEADER))
    outputs = {
        "bronze_key": bronze_key("source_file"),
        "kept_rows": F.size("kept").cast("long"),
        "csv": F.concat_ws("\n", header, F.transform(values, _csv_line), F.lit("")),
    }
    return (
        form.locate_header(parse_workbooks(files, form))
        .withColumn("verdict", verdict)
        .withColumn("kept", racing_rows)
        .withColumns(
            {name: F.when(is_accepted(), value) for name, value in outputs.items()}
        )
        .select("source_file", "size_bytes", "verdict", "error", *outputs)
    )


def build_conversion_log(parts: DataFrame) -> DataFrame:
    """Return one row per converted workbook, summing ``kept_rows`` across its parts."""
    workbooks = parts.groupBy(
        "source_file", "size_bytes", "verdict", "error", "bronze_key"
    )
    return workbooks.agg(F.sum("kept_rows").alias("kept_rows"))
