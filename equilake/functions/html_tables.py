"""Extract cell text from HTML tables. Spark has no HTML reader, so this step runs in Python."""

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, translate, trim

_CELL_TAGS = ("td", "th")
_ROW_TAGS = ("tr", "thead", "tbody", "tfoot")
_ASCII_SPACE = re.compile(r"\s+", re.ASCII)


class _FirstTableParser(HTMLParser):
    """Collect the first table's rows. End tags are optional; nested tables become plain text."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[list[tuple[str, list[str]]]] = [[]]
        self._cell: list[str] | None = None
        self._depth = 0
        self._finished = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._finished:
            return
        if tag == "table":
            self._depth += 1
        elif self._depth == 1 and tag in _CELL_TAGS:
            self._cell = []
            self.rows[-1].append((tag, self._cell))
        elif self._depth == 1 and tag in _ROW_TAGS:
            self._end_row()

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self._depth > 0:
            self._depth -= 1
            self._finished = self._depth == 0
        elif self._depth == 1 and tag in _CELL_TAGS:
            self._cell = None
        elif self._depth == 1 and tag in _ROW_TAGS:
            self._end_row()

    def handle_data(self, data: str) -> None:
        if self._cell is not None and not self._finished:
            self._cell.append(data)

    def _end_row(self) -> None:
        self._cell = None
        self.rows.append([])


def read_first_table(page: str | None) -> list[list[str | None]]:
    """Return the first table's header row, followed by every row that has a data cell.

    Whitespace is normalized, and blank cells become None.
    """
    parser = _FirstTableParser()
    # Browsers read "<![" as the start of a comment; Python's parser raises on most such sections.
    parser.feed((page or "").replace("<![", "<! ["))
    parser.close()
    rows = [row for row in parser.rows if row]
    rows = rows[:1] + [row for row in rows[1:] if any(tag == "td" for tag, _ in row)]
    return [
        [
            _ASCII_SPACE.sub(" ", "".join(fragments)).strip(" ") or None
            for _, fragments in row
        ]
        for row in rows
    ]


def first_html_table(page: Column) -> Column:
    """Apply `read_first_table` to a column of HTML pages, returning an array of rows per page."""

    @pandas_udf("array<array<string>>")
    def read_tables(pages: pd.Series) -> pd.Series:
        return pages.map(read_first_table)

    return read_tables(page)


def clean_column_name(name: Column) -> Column:
    """Normalize a header by trimming it and replacing spaces and hyphens with underscores."""
    return translate(trim(name), " -", "__")
