"""Layout rules for locating the racing table in a sheet.

The rules are column expressions, so they work both on a table with one row per sheet row and on
a workbook with many rows nested in one value. Row and cell indices are zero-based.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.cells import cell_value
from wakeline.schemas import BRONZE_COLUMNS

ACCEPTED_VERDICTS = ("ok", "narrow")
ROW_CLASSES = ("rejected", "preamble", "header", "footer", "status", "kept")


def _contains_any(text: Column, markers: tuple[str, ...]) -> Column:
    return reduce(or_, (text.contains(marker) for marker in markers))


def is_accepted() -> Column:
    """Check whether a sheet's ``verdict`` allows it to be converted."""
    return F.col("verdict").isin(*ACCEPTED_VERDICTS)


def last_non_null_position(cells: Column) -> Column:
    """Return the index of a row's last non-null cell, or null if there is none."""
    max_non_null_idx = F.array_max(
        F.transform(cells, lambda cell, i: F.when(cell.isNotNull(), i))
    )
    last_idx = F.size(cells) - 1
    return F.when(F.get(cells, last_idx).isNotNull(), last_idx).otherwise(
        max_non_null_idx
    )


@dataclass(frozen=True)
class SheetFormat:
    """The layout of a race's leaderboard. The defaults match the published sheets."""

    usual_header_row: int = 3
    subheader_rows: int = 1
    footer_rows: int = 4
    margin_columns: int = 1
    # Header text that identifies a finishers' table (lowercase) and the racing table (exact case).
    arrival_markers: tuple[str, ...] = ("arrivée", "arrival date")
    header_markers: tuple[str, ...] = ("Depuis 30 minutes", "Since 30 minutes")
    # Rank values for boats that have retired, did not finish or have arrived.
    status_codes: tuple[str, ...] = ("RET", "DNF", "ARV")

    def is_arrival_title(self, text: Column) -> Column:
        return _contains_any(F.lower(text), self.arrival_markers)

    def detect_layout(self, cells: Column) -> Column:
        """Check whether the cells in the default header row are a finishers' table header."""
        return F.coalesce(
            self.is_arrival_title(F.array_join(cells, "\n")), F.lit(False)
        )

    def is_racing_header(self, cells: Column) -> Column:
        return _contains_any(F.array_join(cells, " ", "nan"), self.header_markers)

    def locate_header(self, sheets: DataFrame) -> DataFrame:
        """Add ``header_row`` and ``verdict`` to a DataFrame with one row per sheet.

        ``sheets`` has ``has_arrivals``, ``last_row``, ``width`` and ``marked_row``, the first row
        that matches the racing header. That row is only used if the sheet has a finishers' table.
        """
        detected_row = F.when(F.col("has_arrivals"), F.col("marked_row"))
        extra_columns = F.col("width") - (self.margin_columns + len(BRONZE_COLUMNS) - 1)
        verdict = (
            F.when(F.expr("last_row < header_row"), "no_header")
            .when(extra_columns > 0, "wide")
            .when(extra_columns < 0, "narrow")
            .otherwise("ok")
        )
        return (
            sheets.withColumn(
                "header_row", F.coalesce(detected_row, F.lit(self.usual_header_row))
            )
            .withColumn("verdict", verdict)
            .drop("marked_row")
        )

    def in_preamble(self, row_idx: Column) -> Column:
        return row_idx < F.col("header_row")

    def above_boats(self, row_idx: Column) -> Column:
        return row_idx - self.subheader_rows <= F.col("header_row")

    def in_footer(self, row_idx: Column) -> Column:
        return row_idx > F.col("last_row") - self.footer_rows

    def cell(self, cells: Column | str, column: str) -> Column:
        """Return the cleaned value of the cell that maps to the bronze ``column``."""
        return cell_value(
            F.get(cells, self.margin_columns + BRONZE_COLUMNS.index(column))
        )

    def is_out(self, cells: Column | str) -> Column:
        """Check whether a row's rank exactly matches a status code. False for a null rank."""
        return F.coalesce(
            self.cell(cells, "rank_text").isin(*self.status_codes), F.lit(False)
        )

    def row_class(self, row_idx: Column, has_status_code: Column) -> Column:
        """Classify a row as the first match in ``ROW_CLASSES``. The sheet layout must be known."""
        return (
            F.when(~is_accepted(), "rejected")
            .when(self.in_preamble(row_idx), "preamble")
            .when(self.above_boats(row_idx), "header")
            .when(self.in_footer(row_idx), "footer")
            .when(has_status_code, "status")
            .otherwise("kept")
        )


STANDARD_FORMAT = SheetFormat()
