"""Cleaning of spreadsheet cells and column headers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings treated as null when they match the entire cell.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

LINE_ENDS = ("\r\n", "\n", "\r")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_header(title: Column | str) -> Column:
    """Collapse consecutive line breaks into one space, then trim whitespace."""
    return strip(F.regexp_replace(title, r"[\r\n]+", " "))


def clean_cell(cell: Column | str) -> Column:
    """Replace each line break with a space, then trim whitespace."""
    for line_end in LINE_ENDS:
        cell = F.replace(cell, F.lit(line_end), F.lit(" "))
    return strip(cell)


def null_tokens(cell: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace a cell with null if it is empty or exactly matches a null token."""
    return F.when(~cell.isin("", *tokens), cell)


def clean_cells(cells: Column | str) -> Column:
    """Clean an array of raw cells for bronze, replacing null tokens and blank cells with null.

    Null tokens are matched before cleaning, so ``" N/A "`` becomes the string ``"N/A"``.
    """
    cleaned = F.transform(cells, lambda cell: clean_cell(null_tokens(cell)))
    return F.transform(cleaned, lambda text: F.when(text != "", text))


def cell_value(cell: Column) -> Column:
    """Clean a single cell using the same rules as :func:`clean_cells`."""
    return F.nullif(clean_cell(null_tokens(cell)), F.lit(""))
