"""Parse cell text from a workbook's first sheet. This is the only conversion step run in Python."""

import io
import math
import posixpath
import re
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# Sheet size limits of the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


class Sheet(NamedTuple):
    """Sparse sheet of non-empty values by row and column, with dimensions measured from A1.

    A tiny file can describe a huge cell range, so dense rows are generated one at a time.
    """

    filled: dict[int, dict[int, str]]
    height: int
    width: int

    def rows(self) -> Iterator[list[str | None]]:
        columns = range(self.width)
        return (
            list(map(self.filled.get(row_idx, {}).get, columns))
            for row_idx in range(self.height)
        )


def read_first_sheet(content: bytes) -> Sheet:
    """Read the first sheet in tab order, regardless of size. Raise if the workbook is unreadable."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = (
            _find_relationship_target(
                _read_relationships(archive, ""), "officeDocument"
            )
            or "xl/workbook.xml"
        )
        rels = _read_relationships(archive, workbook_path)
        first_sheet = next(_iter_elements(archive, workbook_path, "sheet"))
        rel_id = next(
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        strings_path = (
            _find_relationship_target(rels, "sharedStrings") or "xl/sharedStrings.xml"
        )
        string_items = (
            _iter_elements(archive, strings_path, "si")
            if strings_path in archive.namelist()
            else ()
        )
        shared_strings = [_parse_string(item) for item in string_items]
        return _build_sheet(
            _parse_non_empty_rows(
                _iter_elements(archive, rels[rel_id][1], "row"), shared_strings
            )
        )


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the ``tag`` elements of an XML part. Large parts are streamed, not loaded as a tree."""
    if archive.getinfo(part).file_size < 1 << 22:
        root = ElementTree.fromstring(archive.read(part))
        yield from root.iter(_namespace(root) + tag)
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by ID."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in _iter_elements(archive, rels_path, "Relationship")
    }


def _find_relationship_target(
    rels: dict[str, tuple[str, str]], target_type: str
) -> str | None:
    return next(
        (path for rel_type, path in rels.values() if rel_type == target_type), None
    )


def _parse_string(item: Element) -> str:
    """Parse a plain or rich-text string, ignoring phonetic guides."""
    ns = _namespace(item)
    text = item.findtext(ns + "t", "")
    for run in item.findall(ns + "r"):
        text += run.findtext(ns + "t", "")
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _normalize_number(raw_value: str) -> str:
    try:
        value = Decimal(raw_value)
        return (
            str(int(value))
            if math.isfinite(value) and value == int(value)
            else raw_value
        )
    except (InvalidOperation, ValueError):
        return raw_value


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + int(letter, 36) - 9
    return index - 1


def _parse_non_empty_rows(
    rows: Iterator[Element], shared_strings: list[str]
) -> dict[int, dict[int, str]]:
    """Return non-empty values by row and column. Elements with no reference take the next index."""
    cells, col_idx_cache, row_idx = {}, {}, -1
    for row in rows:
        ns = _namespace(row)
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for cell in row.findall(ns + "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in col_idx_cache:
                col_idx_cache[letters] = _column_index(letters)
            col_idx = col_idx_cache[letters] if letters else col_idx + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext(ns + "v")
            if (
                cell_type == "inlineStr"
                and (inline := cell.find(ns + "is")) is not None
            ):
                text = _parse_string(inline)
            elif text and cell_type == "s":
                text = shared_strings[int(text)]
            elif text and cell_type == "n" and cell.find(ns + "f") is None:
                text = _normalize_number(text)
            if text:
                cells.setdefault(row_idx, {})[col_idx] = text
    return cells


def _build_sheet(cells: dict[int, dict[int, str]]) -> Sheet:
    height = max(cells, default=-1) + 1
    width = max(map(max, cells.values()), default=-1) + 1
    if height > MAX_ROWS or width > MAX_COLUMNS:
        raise ValueError(f"a sheet has no cell in row {height} and column {width}")
    return Sheet(cells, height, width)
