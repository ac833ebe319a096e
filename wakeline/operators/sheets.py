"""Extraction of the racing table from decoded sheets, and reporting on the excluded rows.

A sheet DataFrame has ``source_file``, ``row_idx`` and ``cells``. Layouts are detected by
aggregation and joined back, so no sheet has to fit in a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.cells import cell_value, clean_cells, clean_header
from wakeline.functions.identity import sail_number
from wakeline.functions.keys import snapshot_key
from wakeline.functions.parsing import arrival_time
from wakeline.operators.layout import (
    ROW_CLASSES,
    STANDARD_FORMAT,
    SheetFormat,
    is_accepted,
    last_non_null_position,
)
from wakeline.operators.ordered import number_rows
from wakeline.schemas import BOAT_KEY, BRONZE_COLUMNS

# Sheets are joined to layouts in blocks of this many rows to distribute long sheets across tasks.
_BLOCK_ROWS = 65_536


def detect_layouts(sheet: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Return each sheet's layout: finishers flag, header row, dimensions and validation verdict.

    ``arrival_at`` is the column index of the arrival time, if the sheet lists finishers.
    """
    row_idx, cells = F.col("row_idx"), F.col("cells")
    is_finishers_header = (row_idx == form.usual_header_row) & form.detect_layout(cells)
    arrival_idx = (
        F.array_position(F.transform(cells, form.is_arrival_title), True).cast("int")
        - 1
    )
    sheet_stats = sheet.groupBy("source_file").agg(
        F.bool_or(is_finishers_header).alias("has_arrivals"),
        F.min(F.when(is_finishers_header, arrival_idx)).alias("arrival_at"),
        F.min(F.when(form.is_racing_header(cells), row_idx)).alias("marked_row"),
        F.max(row_idx).alias("last_row"),
        F.coalesce(F.max(last_non_null_position(cells)), F.lit(0)).alias("width"),
    )
    return form.locate_header(sheet_stats).select(
        "source_file",
        "has_arrivals",
        "header_row",
        "last_row",
        "width",
        "verdict",
        "arrival_at",
    )


def with_layout(sheet: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each row to its sheet's layout, dropping sheets that are not in ``layouts``."""

    def get_block_id(row_column: str) -> Column:
        return F.expr(f"greatest({row_column}, 0) DIV {_BLOCK_ROWS}")

    block_layouts = layouts.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), get_block_id("last_row")))
    )
    rows = sheet.withColumn("_block", get_block_id("row_idx"))
    return rows.join(block_layouts, ["source_file", "_block"]).drop("_block")


def skip_preamble(rows: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Drop the rows above the header, including any finishers table."""
    return rows.filter(~form.in_preamble(F.col("row_idx")))


def drop_subheader(rows: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Drop all rows up to and including the last subheader row."""
    return rows.filter(~form.above_boats(F.col("row_idx")))


def drop_footer(rows: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Drop each sheet's footer rows by position, regardless of content."""
    return rows.filter(~form.in_footer(F.col("row_idx")))


def exclude_status(rows: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Drop the boats that are out of the race. Rows without a rank are kept."""
    return rows.filter(~form.is_out("cells"))


def drop_leading_columns(
    rows: DataFrame, form: SheetFormat = STANDARD_FORMAT
) -> DataFrame:
    """Drop the leading margin columns from ``cells``."""
    return rows.withColumn(
        "cells", F.slice("cells", form.margin_columns + 1, len(BRONZE_COLUMNS))
    )


def renumber_rows(rows: DataFrame, census: DataFrame | None = None) -> DataFrame:
    """Add ``row_no``, a zero-based index of each sheet's remaining rows in sheet order."""
    return number_rows(rows, ["source_file"], "row_idx", name="row_no", census=census)


def name_columns(rows: DataFrame) -> DataFrame:
    """Clean ``cells`` and map them to the bronze columns by position. Missing cells become null."""
    column_exprs = {
        name: F.get("cells", position) for position, name in enumerate(BRONZE_COLUMNS)
    }
    return (
        rows.withColumn("cells", clean_cells("cells"))
        .withColumns(column_exprs)
        .drop("cells")
    )


def extract_boat_rows(
    sheet: DataFrame, layouts: DataFrame, form: SheetFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return the raw rows between the headers and the footer of every accepted sheet."""
    return (
        with_layout(sheet, layouts.filter(is_accepted()))
        .transform(skip_preamble, form)
        .transform(drop_subheader, form)
        .transform(drop_footer, form)
        .select(sheet.columns)
    )


def extract_racing_rows(
    sheet: DataFrame, layouts: DataFrame, form: SheetFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return numbered bronze rows for boats still racing. Other columns of ``sheet`` are kept."""
    return (
        extract_boat_rows(sheet, layouts, form)
        .transform(exclude_status, form)
        .transform(drop_leading_columns, form)
        .transform(renumber_rows, census=sheet)
        .transform(name_columns)
    )


def header_titles(sheet: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Count the titles at each header position to expose schema drift hidden by positional mapping."""
    headers = detect_layouts(sheet, form).select(
        "source_file", F.col("header_row").alias("row_idx")
    )
    # Filter to candidate header rows before the join to avoid shuffling the rest.
    is_candidate = (F.col("row_idx") == form.usual_header_row) | form.is_racing_header(
        F.col("cells")
    )
    return (
        sheet.filter(is_candidate)
        .join(headers, ["source_file", "row_idx"], "left_semi")
        .select("source_file", F.posexplode("cells").alias("col_pos", "title"))
        .withColumn("title", clean_header("title"))
        .filter((F.col("col_pos") >= form.margin_columns) & (F.col("title") != ""))
        .groupBy("col_pos", "title")
        .agg(F.count("*").alias("files"), F.min("source_file").alias("example_file"))
    )


def count_rows_by_class(
    sheet: DataFrame, form: SheetFormat = STANDARD_FORMAT
) -> DataFrame:
    """Count each sheet's rows by class, and the boat rows dropped with the fixed-size footer."""
    row_class = F.col("row_class")
    row_flags = sheet.select(
        "source_file",
        "row_idx",
        form.is_out("cells").alias("is_out"),
        form.cell("cells", "latitude").contains("°").alias("holds_boat"),
    )
    return (
        with_layout(row_flags, detect_layouts(sheet, form))
        .withColumn("row_class", form.row_class(F.col("row_idx"), F.col("is_out")))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(row_class == name).alias(f"{name}_rows")
                for name in ROW_CLASSES
            ),
            F.count_if((row_class == "footer") & F.col("holds_boat")).alias(
                "boats_in_footer"
            ),
        )
    )


def finishers(sheet: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Return each finisher's place and arrival time from its last listing in a finishers table."""
    row_idx = F.col("row_idx")
    finisher_layouts = detect_layouts(sheet, form).filter("has_arrivals")
    # The finishers table ends at the racing header, or at the footer if no boats are still racing.
    in_finishers_table = F.when(
        F.col("header_row") > form.usual_header_row, form.in_preamble(row_idx)
    )
    place = F.regexp_extract(form.cell("cells", "rank_text"), r"\A(\d{1,9}) ARV\z", 1)
    listing = F.struct(
        F.col("place").try_cast("int").alias("place"),
        form.cell("cells", "skipper_boat").alias("skipper_boat"),
        cell_value(F.get("cells", "arrival_at")).alias("arrival"),
    )
    return (
        sheet.withColumn("place", place)
        .withColumn("sail", sail_number(form.cell("cells", "nationality_sail")))
        .filter(
            (row_idx > form.usual_header_row) & F.expr("place != '' AND sail != ''")
        )
        .transform(with_layout, finisher_layouts)
        .filter(in_finishers_table.otherwise(~form.in_footer(row_idx)))
        .groupBy(BOAT_KEY)
        .agg(
            F.max_by(listing, F.struct("source_file", "row_idx")).alias("last"),
            F.count("*").alias("listings"),
        )
        .withColumn("arrived_at", arrival_time(F.col("last.arrival")))
        .select(*BOAT_KEY, "last.place", "last.skipper_boat", "arrived_at", "listings")
    )


def status_log(sheet: DataFrame, form: SheetFormat = STANDARD_FORMAT) -> DataFrame:
    """Return the first and last snapshot in which each boat was listed under each status code."""
    return (
        extract_boat_rows(sheet, detect_layouts(sheet, form), form)
        .filter(form.is_out("cells"))
        .select(
            "race_id",
            sail_number(form.cell("cells", "nationality_sail")).alias("sail"),
            form.cell("cells", "rank_text").alias("status"),
            snapshot_key("source_file", "xlsx").alias("file_ts"),
        )
        .filter("sail != '' AND file_ts IS NOT NULL")
        .groupBy(*BOAT_KEY, "status")
        .agg(
            F.min("file_ts").alias("first_ts"),
            F.max("file_ts").alias("last_ts"),
            F.count_distinct("file_ts").alias("snapshots"),
        )
    )
