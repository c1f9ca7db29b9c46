"""Delimited text: Spark parsing against a brute-force parse with Python's csv module."""

import csv
import io

import pytest
from hypothesis import strategies as st
from sheetlake.plans.lake import read_delimited, write_delimited
from sheetlake.sources import tables as T
from tests.compare import assert_same_rows


def brute_force_records(file_id, body):
    """Reference parse: records split outside quotes; first is the header."""
    rows = list(csv.reader(io.StringIO(body, newline=""), delimiter="|", quotechar='"',
                           doublequote=True, strict=False))
    # csv yields nothing for a final empty line; drop the header
    out = []
    for line_no, fields in enumerate(rows[1:], start=1):
        fields = (fields + [None] * 6)[:6]
        out.append((file_id, *[f if f not in ("", None) else None for f in fields], line_no))
    return out


def test_write_read_roundtrip_keeps_values(spark, tmp_path_factory):
    # made-up values for the test: separators, quotes, line breaks, spaces, accents, NULLs
    rows = [(1, "a|b", '"q"', "x\ny", " lead", "trail ", "Ñandú", "depositos"),
            (1, "a|b", '"q"', "x\ny", " lead", "trail ", "Ñandú", "depositos"),
            (2, None, "1.0", None, "L" * 5000, "p\r\nq", None, "colocaciones")]
    df = spark.createDataFrame(rows, "file_id bigint, " + T.RAW_SCHEMA + ", product string")
    path = str(tmp_path_factory.mktemp("rt") / "text")
    write_delimited(df.select(*T.RAW_COLUMNS, "file_id", "product"), path, folder_by="product")
    back = read_delimited(spark, path, T.RAW_SCHEMA + ", file_id bigint, product string")
    assert_same_rows(back.select(*T.LINE_COLUMNS), [(r[0], *r[1:]) for r in rows])


def _format_field(v):
    if v is None:
        return ""
    if any(ch in v for ch in '|"\r\n'):
        return '"' + v.replace('"', '""') + '"'
    return v

FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab Ñé|"\n\r-.1 ')), min_size=1,
                                     max_size=8))
