"""Builders for small test inputs. All races, sailors, URLs and corrupt files are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import BRONZE_COLUMNS, BRONZE_HEADER
from wakeline.sources.objects import ObjectFolder
from wakeline.sources.tables import TABLE_SCHEMAS, table_path

KEY_A = "20241110_100000"
KEY_B = "20241110_140000"
KEY_C = "20241111_020000"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_DEFAULT_BOAT_ROW = (
    *("1", "POR POR 12", "Ana Silva Red Wing", "14:30 FR", "46°24.46'N", "01°50.20'W"),
    *("245°", "12.5 kts", "11.0 kts", "6.3 nm"),
    *("240°", "12.0 kts", "10.5 kts", "48.0 nm"),
    *("238°", "11.5 kts", "10.0 kts", "276.0 nm"),
    *("24100.5 nm", "0.0 nm"),
)

HEADER_ROW = [None, "Place", *[None] * 5, "Depuis 30 minutes", *[None] * 12, "Retard"]
FOOTER_ROWS = [
    [],
    [None, "Speeds in knots"],
    [None, "Subject to the jury"],
    [None, "Race desk"],
]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_options):
    raise SimulatedCrash


def fail_on_open(monkeypatch, forbidden_path: str) -> None:
    """Patch ``ObjectFolder.open`` to raise if a task opens ``forbidden_path``."""
    original_open = ObjectFolder.open

    def guarded_open(folder, path):
        if path == forbidden_path:
            raise PermissionError(f"{path} was opened")
        return original_open(folder, path)

    monkeypatch.setattr(ObjectFolder, "open", guarded_open)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a dataset table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet and return the dataset path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def write_files(folder: Path | str, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def read_files_recursively(folder: Path | str) -> dict[str, bytes]:
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def file_name(key: str, extension: str = "csv", feed: str = "gale") -> str:
    return f"{feed}_leaderboard_{key}.{extension}"


def boat(sail_number: int = 12, **cells: str | None) -> list[str | None]:
    """Return the 20 bronze cells of a valid report, with any overrides from ``cells``."""
    values = {
        **dict(zip(BRONZE_COLUMNS, _DEFAULT_BOAT_ROW)),
        "nationality_sail": f"POR POR {sail_number}",
        **cells,
    }
    return [values[column] for column in BRONZE_COLUMNS]


def bronze_rows(
    source_file: str, boats: Sequence[list], race_id: int = 1, **overrides
) -> list[dict]:
    metadata = {
        "source_file": source_file,
        "race_id": race_id,
        "modified_at": datetime(2024, 11, 10),
    } | overrides
    return [
        {**metadata, "row_no": row_no, **dict(zip(BRONZE_COLUMNS, cells))}
        for row_no, cells in enumerate(boats)
    ]


def make_csv_text(boats: Sequence[list], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([BRONZE_HEADER, *boats])
    return buffer.getvalue()


def make_silver_rows(reports: Iterable[dict]) -> list[dict]:
    """Build silver rows from reports, each with at least a ``sail`` and an ``at`` timestamp."""
    return [
        {
            "source_file": file_name(f"{report['at']:%Y%m%d_%H%M%S}"),
            "row_no": row_no,
            "race_id": 1,
            "file_ts": f"{report['at']:%Y%m%d_%H%M%S}",
            "report_time": report["at"],
            "sailor": "",
            "team": "",
            **report,
        }
        for row_no, report in enumerate(reports)
    ]


def sheet(boats: Sequence[list], finishers: Sequence[list] = ()) -> list[list]:
    """Build a leaderboard sheet in the standard layout, preceded by an optional finishers table."""
    rows = [[], [None, "Gale Cup"], [None, "Issue"]]
    if finishers:
        rows += [[None, "Place", "Flag", "Sailor", "Date d'ARRIVÉE"], []]
        rows += [[None, *cells] for cells in finishers]
    rows += [HEADER_ROW, [None, None, None, None, "Clock"]]
    return [*rows, *([None, *cells] for cells in boats), *FOOTER_ROWS]


def sheet_rows(source_file: str, grid: Sequence[list], race_id: int = 1) -> list[dict]:
    return [
        {
            "source_file": source_file,
            "row_idx": row_idx,
            "race_id": race_id,
            "cells": cells,
        }
        for row_idx, cells in enumerate(grid)
    ]


def make_zip_archive(entries: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in entries.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX file with ``rows_xml`` in its first sheet, which is not named ``sheet1``."""
    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_ns = f"{base_uri}/officeDocument/2006/relationships"

    def render_worksheet(sheet_data: str) -> str:
        return (
            f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>"
        )

    def render_relationships(*relationships: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="r{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(relationships)
        )
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{elements}</Relationships>'

    sheets_xml = '<sheet name="Board" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    return make_zip_archive(
        {
            "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": render_relationships(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/board.xml"),
                ("sharedStrings", "strings.xml"),
            ),
            "xl/worksheets/sheet1.xml": render_worksheet(
                '<row r="1"><c r="A1"><v>404</v></c></row>'
            ),
            "xl/worksheets/board.xml": render_worksheet(rows_xml),
            "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
        }
    )


def make_workbook(grid: Sequence[list]) -> bytes:
    """Build an XLSX file from ``grid``, cycling through shared, inline and rich-text strings."""

    def render_text(value: str) -> str:
        return (
            f'<t xml:space="preserve">{escape(value).replace(chr(13), "_x000D_")}</t>'
        )

    shared_strings, row_elements = [], []
    for row_idx, cells in enumerate(grid, 1):
        cell_elements = []
        for col_idx, value in enumerate(cells):
            cell_ref = f'r="{chr(ord("A") + col_idx)}{row_idx}"'
            if value is None:
                cell_elements.append(f'<c {cell_ref} s="1"/>' if row_idx % 2 else "")
            elif (row_idx + col_idx) % 3 == 0:
                cell_elements.append(
                    f'<c {cell_ref} t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si>{render_text(value)}</si>")
            elif (row_idx + col_idx) % 3 == 1:
                cell_elements.append(
                    f'<c {cell_ref} t="inlineStr"><is>{render_text(value)}</is></c>'
                )
            else:
                runs = f"<r>{render_text(value[:2])}</r><r><rPr><b/></rPr>{render_text(value[2:])}</r>"
                cell_elements.append(f'<c {cell_ref} t="inlineStr"><is>{runs}</is></c>')
        row_elements.append(
            f'<row r="{row_idx}">{"".join(cell_elements)}</row>' if cells else ""
        )
    row_elements.append(
        f'<row r="{len(grid) + 2}"><c r="Z{len(grid) + 2}" s="1"/></row>'
    )
    return make_workbook_from_xml("".join(row_elements), "".join(shared_strings))
