"""Parse the tables in an HTML page into rows of cells, each with its text and colspan."""

import re
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from html.parser import HTMLParser
from itertools import accumulate

# Each cell is (text, colspan). Colspans are never expanded here, so even a huge one uses no extra memory.
Row = list[tuple[str, int]]

_SPAN_PATTERN = re.compile(r"\s*\+?([0-9]+)")

# Numeric character references with thousands of digits cannot be converted, so they are kept as literal text.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&(?=#[0-9]{4000})")

_PLAIN_CELLS_PATTERN = re.compile(r"(?:<td>[^<&]*+</td>)++|(?:<th>[^<&]*+</th>)++")


def _parse_colspan(attributes: list[tuple[str, str | None]]) -> int:
    for name, value in attributes:
        if name == "colspan":
            return (
                max(int(Decimal(match[1])), 1)
                if (match := _SPAN_PATTERN.match(value or ""))
                else 1
            )
    return 1


class _TableParser(HTMLParser):
    """Collects the rows of every table, storing each cell as (tag, colspan, text fragments)."""

    def __init__(self) -> None:
        super().__init__()
        self.tables = []
        self._open_tables = []
        self._pieces = None
        self._hidden = False

    def parse_starttag(self, i: int) -> int:
        """Parse consecutive cells without attributes, markup or character references in one step, as a fast path."""
        match = _PLAIN_CELLS_PATTERN.match(self.rawdata, i)
        if not (match and self._open_tables and self._open_tables[-1]):
            return super().parse_starttag(i)
        tag, self._pieces, self._hidden = match[0][1:3], None, False
        texts = (
            match[0]
            .removeprefix(f"<{tag}>")
            .removesuffix(f"</{tag}>")
            .split(f"</{tag}><{tag}>")
        )
        self._open_tables[-1][-1] += [(tag, 1, [text]) for text in texts]
        return match.end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._hidden = tag in ("script", "style")
        if tag in ("td", "th") and self._open_tables and self._open_tables[-1]:
            self._pieces = []
            self._open_tables[-1][-1].append((tag, _parse_colspan(attrs), self._pieces))
        elif tag == "tr" and self._open_tables:
            self._pieces = None
            self._open_tables[-1].append([])
        elif tag == "table":
            self._pieces = None
            self.tables.append([])
            self._open_tables.append(self.tables[-1])

    def handle_endtag(self, tag: str) -> None:
        self._hidden = False
        if tag in ("td", "th", "tr", "table"):
            self._pieces = None
        if tag == "table" and self._open_tables:
            self._open_tables.pop()

    def handle_data(self, data: str) -> None:
        if self._pieces is not None and not self._hidden:
            self._pieces.append(data)


def read_tables(html: str) -> list[tuple[Row | None, list[Row]]]:
    """Return ``(headers, rows)`` for each table. The first row is the header only if all of its cells are ``th``.

    Markup inside comments, scripts, styles and attribute values is ignored.
    """
    parser = _TableParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&amp;", html))
    parser.close()
    tables = []
    for table in parser.tables:
        rows = [
            [(" ".join("".join(fragments).split()), span) for _, span, fragments in row]
            for row in table
        ]
        has_header = table and table[0] and all(tag == "th" for tag, _, _ in table[0])
        tables.append((rows[0], rows[1:]) if has_header else (None, rows))
    return tables


def get_column_ends(row: Row) -> list[int]:
    """Return the exclusive end column index of each cell."""
    return list(accumulate(span for _, span in row))


def get_cell_texts(row: Row, columns: Sequence[int]) -> list[str | None]:
    """Return the text of the cell covering each column index, or ``None`` where the row is too short."""
    ends = get_column_ends(row)
    texts = [text for text, _ in row] + [None]
    return [texts[bisect_right(ends, column)] for column in columns]
