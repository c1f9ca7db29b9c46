"""Redone reports against plain Python, and values that folder names or text files could change."""
from datetime import datetime

import pytest

from sheetlake.functions import measures as M
from sheetlake.operators.star import star_fact
from sheetlake.plans.extraction import extract_sections
from sheetlake.plans.lake import read_delimited, read_parquet, write_by_product, write_delimited
from sheetlake.sources import tables as T
from tests.compare import assert_same_rows


@pytest.mark.parametrize("product", ["007", "", " a/b=c ", None, "1e3", "__HIVE_DEFAULT_PARTITION__"])
def test_any_product_name_survives(spark, tmp_path, product):
    rows = [(1, "Alfa", None, "", " ", "x", "y", product), (2, "Alfa", None, "", " ", "x", "y", "depositos")]
    df = spark.createDataFrame(rows, "file_id bigint, " + T.RAW_SCHEMA + ", product string")
    write_by_product(df, str(tmp_path / "parquet"))
    assert_same_rows(read_parquet(spark, str(tmp_path / "parquet")).select(*T.LINE_COLUMNS), rows)
    write_delimited(df, str(tmp_path / "text"), folder_by="product")
    back = read_delimited(spark, str(tmp_path / "text"), "file_id bigint, " + T.RAW_SCHEMA + ", product string")
    assert_same_rows(back.select(*T.LINE_COLUMNS), rows)


def test_control_characters_survive_in_delimited_files(spark, tmp_path):
    # made-up values for the test: the character that stands for an empty text, alone and in company
    rows = [(i, text) for i, text in enumerate(["\x01", "\x01\x01", "a\x01", "", None, "\x02", "\x7f", "\x01 "])]
    path = str(tmp_path / "text")
    write_delimited(spark.createDataFrame(rows, "n int, a string"), path)
    assert_same_rows(read_delimited(spark, path, "n int, a string"), rows)
