"""Spreadsheet exports: one named sheet from each of many ``.xlsx`` workbooks, as one text table.

Workbooks are read with Spark's ``binaryFile`` source, so listing and distribution are Spark's;
each workbook (a zip that cannot be split) is parsed row by row inside one task by a small reader of
the Office Open XML sheet format: shared and inline strings, numbers kept as their text, and
skipped cells left empty. Every value is text, as the export holds it.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Header text of the dashboard's post export, and the column each becomes.
EXPORT_HEADERS = {
    "Tweet Id": "post_id", "Date": "date", "Hour": "hour", "User Name": "user_name", "Nickname": "nickname",
    "Bio": "bio", "Tweet content": "text", "Favs": "favs", "RTs": "rts", "Latitude": "lat", "Longitude": "lon",
    "Country": "country", "Place (as appears on Bio)": "place_on_bio", "Profile picture": "profile_picture",
    "Followers": "followers", "Following": "following", "Listed": "listed",
    "Tweet language (ISO 639-1)": "lang", "Tweet Url": "post_url",
}


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(file: IO[bytes], parent: str, child: str) -> Iterator[ET.Element]:
    """The ``child`` elements of ``parent``, one at a time: each is dropped when the next is asked for."""
    above = None
    for event, node in ET.iterparse(file, events=("start", "end")):
        if event == "start" and node.tag == f"{{{_NS['m']}}}{parent}":
            above = node
        elif event == "end" and node.tag == f"{{{_NS['m']}}}{child}":
            yield node
            if above is not None:
                above.clear()


def read_sheet(data: bytes, sheet: str) -> Iterator[list[str | None]]:
    """Rows of the named sheet as lists of text (None for empty cells), read one by one; none when the sheet is absent."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rel_id = None
        for s in book.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{{{_NS['r']}}}id")
        if rel_id is None:
            return
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['p']}}}Relationship") if r.get("Id") == rel_id)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as file:
                shared = [_text_of(si) for si in _elements(file, "sst", "si")]
        with z.open(path) as file:
            for row in _elements(file, "sheetData", "row"):
                yield _cells(row, shared)


def _cells(row: ET.Element, shared: Sequence[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for c in row.iter(f"{{{_NS['m']}}}c"):
        m = _CELL_REF.match(c.get("r", ""))
        idx = _column_index(m.group(1)) if m else len(cells)
        kind = c.get("t")
        v = c.find("m:v", _NS)
        if kind == "inlineStr":
            is_ = c.find("m:is", _NS)
            value = _text_of(is_) if is_ is not None else None
        elif kind == "s" and v is not None:
            value = shared[int(v.text)]
        elif v is not None:
            value = v.text
        else:
            value = None
        cells[idx] = value
    width = max(cells) + 1 if cells else 0
    return [cells.get(i) for i in range(width)]


def sheet_rows(data: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of :func:`read_sheet`."""
    return list(read_sheet(data, sheet))


#: Rows of a sheet that a task holds at a time.
ROWS_AT_ONCE = 5000


def read_workbooks(spark: SparkSession, path: str, sheet: str = "Stream",
                   headers: Mapping[str, str] = EXPORT_HEADERS, glob: str = "*.xlsx") -> DataFrame:
    """One all-text table from sheet ``sheet`` of every workbook under ``path``.

    The first row of each sheet is its header; columns are matched by header text through
    ``headers`` (header -> column name) and missing ones are null. ``source`` and ``row`` (1-based,
    after the header) say where each row came from.
    """
    names: Sequence[str] = list(headers.values())
    schema = StructType([StructField("source", StringType()), StructField("row", IntegerType())]
                        + [StructField(n, StringType()) for n in names])
    header_to_name = dict(headers)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for src, content in zip(pdf["path"], pdf["content"]):
                rows = read_sheet(content, sheet)
                positions = {header_to_name[h]: i for i, h in enumerate(next(rows, [])) if h in header_to_name}
                for some in batched(enumerate(rows, start=1), ROWS_AT_ONCE):
                    out = {"source": [src] * len(some), "row": [r_no for r_no, _ in some]}
                    for n in names:
                        i = positions.get(n)
                        out[n] = [r[i] if i is not None and i < len(r) else None for _, r in some]
                    yield pd.DataFrame(out)

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInPandas(parse, schema)
