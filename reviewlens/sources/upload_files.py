"""Reader for uploaded CSV files, of which any may be damaged.

Spark's own CSV reader gives shifted or missing cells for a damaged file, or ends the whole job. Here
every file is read by itself: it gives its lines, or one error.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame

COLUMNS = ("text", "rating", "helpful_vote", "verified_purchase")
PARSED = ("upload_id BIGINT, line_no BIGINT, cells ARRAY<STRING>, text STRING, rating STRING, helpful_vote STRING, "
          "verified_purchase STRING, lines BIGINT, error STRING")

_LINES_AT_ONCE = 5000
_END = "end of file"


def _rows(text: str) -> Iterator[list[str]]:
    """The rows of a CSV text without its blank lines; ValueError if a quote is never closed."""
    last = None
    for row in csv.reader(chain(io.StringIO(text, newline=""), ["\n", _END])):
        if last:
            yield last
        last = row
    # An open quote swallows what follows, the last line included.
    if last != [_END]:
        raise ValueError("a quote is never closed")


def count_lines(text: str) -> int:
    """Data lines of a CSV text; ValueError with the reason if it is unreadable."""
    rows = _rows(text)
    header = next(rows, None)
    if header is None:
        raise ValueError("the file has no content")
    count = 0
    for count, row in enumerate(rows, 1):
        if len(row) > len(header):
            raise ValueError(f"data line {count} has {len(row)} cells, the header has {len(header)}")
    return count


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    schema = pa.schema([("upload_id", pa.int64()), ("line_no", pa.int64()), ("cells", pa.list_(pa.string())), *((c, pa.string()) for c in COLUMNS),
                        ("lines", pa.int64()), ("error", pa.string())])
    for batch in batches:
        for upload_id, content in zip(batch.column("upload_id").to_pylist(), batch.column("content")):
            file = {"upload_id": upload_id, "line_no": 0}
            try:
                text = (content.as_py() or b"").decode("utf-8-sig")
                lines = count_lines(text)
            except ValueError as error:
                reason = "it is not UTF-8 text" if isinstance(error, UnicodeDecodeError) else str(error)
                yield pa.RecordBatch.from_pylist([file | {"error": f"Could not read CSV: {reason}"}], schema)
                continue
            rows = _rows(text)
            header = next(rows)
            yield pa.RecordBatch.from_pylist([file | {"cells": header, "lines": lines}], schema)
            places = {c: header.index(c) for c in COLUMNS if c in header}
            numbered = enumerate(rows, 1)
            while part := list(islice(numbered, _LINES_AT_ONCE)):
                yield pa.RecordBatch.from_pylist(
                    [{"upload_id": upload_id, "line_no": k, "cells": row} | {c: row[at] for c, at in places.items() if at < len(row)} for k, row in part], schema)


def parse_upload_files(files: DataFrame) -> DataFrame:
    """The rows of uploaded CSV files (upload_id, content: bytes).

    Row 0 of a file tells about the file: its header in ``cells`` and its number of data ``lines``, or its
    ``error``. The data lines follow from 1, with all cells and with those of the known columns by name; a
    column that the header or a short line lacks is null. Blank lines don't count. A file is unreadable if
    it has no content, is not UTF-8, has a line with more cells than the header or a quote that is never
    closed; it then has no other row. A task holds one file's text at a time, whatever its number of lines.
    """
    return files.select("upload_id", "content").mapInArrow(_parse, PARSED)
