"""Read raw cell values from an XLSX file. Type conversion is left to Spark."""

import io
import posixpath
import zipfile
import zlib
from collections import deque
from collections.abc import Collection, Iterator
from xml.etree import ElementTree

# Each row is (row number, non-empty cells keyed by column number); each cell is (text, is_number).
Cells = dict[int, tuple[str, bool]]
Rows = list[tuple[int, Cells]]

# Exceptions that the zip and XML readers raise on corrupt input.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
)
_UNSUPPORTED_FILE_ERRORS = (OSError, RuntimeError)


class UnreadableWorkbook(Exception):
    """Raised when the content is not a complete, valid XLSX file."""


def read_sheets(content: bytes | None, titles: Collection[str]) -> dict[str, Rows]:
    """Return the non-empty rows of each requested sheet that exists in the file.

    Every sheet is parsed, so whether a file is readable does not depend on which sheets were requested.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as package:
            if package.testzip() is not None:
                raise UnreadableWorkbook("A part fails its checksum")
            workbook_part = dict(_read_relationships(package, "").values())[
                "officeDocument"
            ]
            relationships = _read_relationships(package, workbook_part)
            shared_strings = []
            if strings_part := dict(relationships.values()).get("sharedStrings"):
                shared_strings = [
                    _read_rich_text(item)
                    for item in _iter_elements(package, strings_part, "si")
                ]
            sheets = {}
            for sheet in _iter_elements(package, workbook_part, "sheet"):
                attributes = {
                    name.rpartition("}")[2]: value for name, value in sheet.items()
                }
                rows = _rows(
                    package, relationships[attributes["id"]][1], shared_strings
                )
                if attributes["name"] in titles:
                    sheets[attributes["name"]] = list(rows)
                else:
                    deque(rows, maxlen=0)
            return sheets
    except _CORRUPT_FILE_ERRORS + _UNSUPPORTED_FILE_ERRORS as error:
        raise UnreadableWorkbook(str(error)) from error


def _iter_elements(
    package: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements of ``part`` that match ``local_name`` in any namespace, clearing each after it is yielded."""
    suffix = "}" + local_name
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            rel.attrib["Type"].rpartition("/")[2],
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in _iter_elements(
            package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
    }


def _read_rich_text(element: ElementTree.Element) -> str:
    """Return the element's plain text or concatenated rich text runs, excluding phonetic runs."""
    if element.tag.endswith("}t"):
        return element.text or ""
    return "".join(
        [
            _read_rich_text(child)
            for child in element
            if child.tag.endswith(("}t", "}r"))
        ]
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rows(
    package: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    number = 0
    for row in _iter_elements(package, part, "row"):
        number = int(row.get("r", number + 1))
        column = 0
        cells = {}
        if not 0 < number < 2**31:
            raise UnreadableWorkbook(f"Row number {number} is out of range")
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("v", "is")
        )
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = "".join(map(_read_rich_text, cell.findall(inline_tag)))
            if text:
                cells[column] = (text, cell_type == "n")
        if cells:
            yield number, cells
