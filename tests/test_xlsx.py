"""Tests for the XLSX workbook decoder. Corrupt files are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_workbook, make_workbook_from_xml
from wakeline.sources.xlsx import read_first_sheet

_CELLS = st.none() | st.text(" \t\r\n<>&\"'aé海⛵", min_size=1)


def read_grid(content):
    return list(read_first_sheet(content).rows())


@settings(database=None, deadline=None)
@given(st.lists(st.lists(_CELLS, min_size=4, max_size=4), max_size=6))
def test_grid_round_trips(rows):
    grid = [*rows, [None, None, None, "end"]]
    assert read_grid(make_workbook(grid)) == grid


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>3.0</v></c>", "3"),
        ("<c><v>-1.2E3</v></c>", "-1200"),
        ("<c><v>12345678901234567890</v></c>", "12345678901234567890"),
        ("<c><v>3.50</v></c>", "3.50"),
        ("<c><v>1E999999</v></c>", "1E999999"),
        ('<c t="e"><f>NA()</f><v>#N/A</v></c>', "#N/A"),
        ('<c t="str"><f>A2</f><v>3.0</v></c>', "3.0"),
        ("<c><f>A2</f><v>3.0</v></c>", "3.0"),
        ('<c t="b"><v>1</v></c>', "1"),
        ('<c t="inlineStr"><is><t>a</t><rPh><t>guide</t></rPh></is></c>', "a"),
        (
            '<c t="inlineStr"><is><t>_x005F_x000D_ _xD83D__xDE00_</t></is></c>',
            "_x000D_ 😀",
        ),
    ],
)
def test_decodes_cell_types(cell, text):
    assert read_grid(make_workbook_from_xml(f"<row>{cell}</row>")) == [[text]]


def test_infers_missing_row_and_cell_references_sequentially():
    rows_xml = '<row r="2"><c r="B2"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert read_grid(make_workbook_from_xml(rows_xml)) == [
        [None] * 3,
        [None, "1", "2"],
        ["3", None, None],
    ]


def test_styled_and_empty_cells_do_not_extend_the_grid():
    rows_xml = '<row r="9"><c r="AA9" s="1"/><c r="AB9" t="s"><v>0</v></c></row>'
    assert read_grid(make_workbook_from_xml(rows_xml, "<si><t/></si>")) == []


def test_large_sheet_round_trips_when_streamed():
    grid = [[f"{number} " + "x" * 2000, None, "y"] for number in range(4000)]
    assert read_grid(make_workbook(grid)) == grid


def test_reads_max_sheet_dimensions_without_exhausting_memory():
    sheet = read_first_sheet(
        make_workbook_from_xml('<row r="1048576"><c r="XFD1048576"><v>1</v></c></row>')
    )
    assert (sheet.height, sheet.width) == (1_048_576, 16_384)
    assert next(sheet.rows()) == [None] * 16_384


def test_rejects_cell_reference_beyond_xlsx_limits():
    with pytest.raises(ValueError, match="no cell"):
        read_first_sheet(
            make_workbook_from_xml('<row r="1"><c r="XFE1"><v>1</v></c></row>')
        )
