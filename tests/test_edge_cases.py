"""Small built inputs with the awkward cases: rounding, duplicates, markers, NULL keys."""

from decimal import Decimal
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sheetlake.operators import grid
from sheetlake.operators import star
from sheetlake.operators import pairs
from sheetlake.operators.pairs import dominated_pair_counts
from sheetlake.operators.running import total_before
from sheetlake.sources import tables as T
from tests.compare import assert_same_rows
from tests.conftest import dataset_dirs

LINE_SCHEMA = "file_id bigint, " + T.RAW_SCHEMA + ", product string"

# made-up report lines for the test
EDGE_LINES = [
    (1, "Alfa", "1500.5", "12.34565", "1.0", "P1", "Bancos", "colocaciones"),
    (1, "Alfa", "1500.5", "12.34565", "1.0", "P1", "Bancos", "colocaciones"),
    (2, "Alfa", "1500.504", "12.3457", "1", "P1", "Bancos", "colocaciones"),
    (3, "Alfa", "1500.5", "12.34565", "1.0", "P1", "Bancos", "depositos"),
    (3, "Beta", "- - -", "- - -", "- - -", "P1", "Bancos", "depositos"),
    (3, "Beta", "0.0", "0.0", "0.0", "P1", "Cooperativas", "depositos"),
    (3, "Beta ", "2.675", "1e-05", "2.0", "P2", "Bancos", "depositos"),
    (4, "Gama", "100000000.0", "50.0", "3.0", "P2", "Bancos", "colocaciones"),
    (4, "Gama", "1,234.5", None, "- - - - - -", "P1", "Bancos", "colocaciones"),
    (5, None, "-1.005", "1.0", "4.0", None, "Bancos", "depositos"),
]

EXPECTED_FACT = [
    ("Alfa", Decimal("1500.50"), Decimal("12.3457"), Decimal("1.00"), "P1", "colocaciones"),
    ("Alfa", Decimal("1500.50"), Decimal("12.3457"), Decimal("1.00"), "P1", "depositos"),
    ("Beta", Decimal("0.00"), Decimal("0.0000"), Decimal("0.00"), "P1", "depositos"),
    ("Beta ", Decimal("2.68"), Decimal("0.0000"), Decimal("2.00"), "P2", "depositos"),
    ("Gama", None, Decimal("50.0000"), Decimal("3.00"), "P2", "colocaciones"),
    ("Gama", None, None, None, "P1", "colocaciones"),
    (None, Decimal("-1.01"), Decimal("1.0000"), Decimal("4.00"), None, "depositos"),
]


def test_star_fact_edge_cases(spark):
    lines = spark.createDataFrame(EDGE_LINES, LINE_SCHEMA)
    assert_same_rows(star.star_fact(lines), EXPECTED_FACT)
    assert star.star_banks(lines).count() == 6
    assert star.star_periods(lines).count() == 3


def test_marker_replacement_is_exact_and_global(spark):
    df = spark.createDataFrame([("- - -",), ("- - - - - -",), ("1- - -",), ("---",), (None,)],
                               "cartera string")
    got = [r[0] for r in df.select(star.M.replace_marker("cartera")).collect()]
    assert got == ["0", "0 0", "10", "---", None]


def _grid(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, sheet_name string, row_no int, "
                                       "cells array<string>")


def _sheet(file_id, body_rows, width=14, title="Bancos", last_row=10, labels=("L1", "L2", "L3", "L4")):
    header = [""] * width
    for k, lab in enumerate(labels, start=1):
        header[3 * k - 1] = lab
    rows = [(file_id, "S", 0, ["pre"] * width), (file_id, "S", 1, header),
            (file_id, "S", 2, ["", title] + [""] * (width - 2))]
    for i, cells in enumerate(body_rows):
        rows.append((file_id, "S", 3 + i, cells))
    rows.append((file_id, "S", last_row, ["", "Otros"] + [""] * (width - 2)))
    return rows


def test_extraction_from_small_sheets(spark):
    # made-up two-section layout: title rows 2 and 10, three and one body rows
    layouts = spark.createDataFrame(
        [("L", "depositos", "S", 1, 1, 1, "Bancos", 2, 3), ("L", "depositos", "S", 1, 1, 2, "Otros", 10, 1)],
        "layout string, product string, sheet_name string, skip_rows int, header_row int, "
        "section_no int, section_title string, title_row int, body_rows int")
    files = spark.createDataFrame(
        [(1, "xls", "depositos", "S", "L"), (1, "xls", "depositos", "S", "L"),
         (2, "xls", "depositos", "S", "L"), (3, "xls", "depositos", "S", "L")],
        "file_id bigint, format string, product string, sheet_name string, layout string")
    full = ["", "Alfa", "1.5", "2.0", "1.0", "1.6", "2.1", "2.0", "1.7", "2.2", "1.0", "1.8", "2.3", "3.0"]
    blank = [""] * 14
    rows = _sheet(1, [full, blank]) + _sheet(2, [full[:13]], width=13) + _sheet(3, [full], last_row=9)
    annotated = grid.with_layout(grid.report_sheet_rows(_grid(spark, rows), files), layouts)
    out = grid.extract_sections(annotated).collect()
    # only workbook 1 is readable; it has a full row and a blank row, four periods each
    assert {r.file_id for r in out} == {1}
    assert len(out) == 8
    first = [r for r in out if r.row_no == 3 and r.period_no == 1][0]
    assert (first.banco, first.cartera, first.participacion, first.ranking, first.periodo,
            first.tipo_entidad, first.section_no) == ("Alfa", "1.5", "2.0", "1.0", "L1", "Bancos", 1)
    blanks = [r for r in out if r.row_no == 4]
    assert all(r.banco is None and r.cartera is None for r in blanks)
    problems = {(r.file_id, r.problem) for r in
                grid.sheet_problems(_grid(spark, rows), files, layouts).collect()}
    assert problems == {(2, "too_narrow"), (3, "too_short")}
    order = grid.report_order(grid.extract_sections(annotated)).orderBy("ordinal").collect()
    assert [(r.period_no, r.row_no) for r in order[:3]] == [(1, 3), (1, 4), (2, 3)]


def _brute_pairs(rows):
    counts = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[0] != b[0]:
                continue
            if (a[1] > b[1] and a[2] > b[2]) or (b[1] > a[1] and b[2] > a[2]):
                counts[a[0]] = counts.get(a[0], 0) + 1
    return counts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]),
                          st.integers(0, 6), st.integers(0, 6)), min_size=0, max_size=40),
       st.sampled_from([0, 8, 1000]))
def test_dominated_pairs_match_brute_force(spark, rows, small_group):
    df = spark.createDataFrame(rows, "g string, x int, y int")
    with mock.patch.object(pairs, "SMALL_GROUP", small_group):
        got = {r.g: r.pairs for r in dominated_pair_counts(df, ["g"], "x", "y").collect()}
    assert got == {k: v for k, v in _brute_pairs(rows).items() if v > 0}


def test_running_total_of_one_large_group_matches_a_direct_count(spark):
    cents = np.arange(1_000_000) * 7919 % 400_000 - 1000
    rows = spark.range(1_000_000).select(
        F.lit(None).cast("string").alias("g"),
        ((F.col("id") * 7919 % 400_000 - 1000) / 100).cast("decimal(10,2)").alias("v"))
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("n"))
    found = (total_before(counts, ["g"], "v", "n", "larger", descending=True)
             .select((F.col("v") * 100).cast("bigint").alias("cents"), "larger").toPandas())
    assert len(found) == 400_000
    assert (found["larger"] == len(cents) - np.searchsorted(np.sort(cents), found["cents"], "right")).all()


@pytest.mark.parametrize("folder", dataset_dirs())
def test_extraction_ignores_input_order_and_partitioning(spark, folder):
    files, layouts = T.report_files(spark, folder), T.report_layouts(spark, folder)
    sheets = T.sheet_rows(spark, folder)
    shuffled = sheets.orderBy(F.rand(7)).repartition(7)
    plain = grid.report_order(grid.extract_sections(
        grid.with_layout(grid.report_sheet_rows(sheets, files), layouts)))
    mixed = grid.report_order(grid.extract_sections(
        grid.with_layout(grid.report_sheet_rows(shuffled, files.repartition(3)), layouts)))
    assert_same_rows(mixed, [tuple(r) for r in plain.collect()])


def test_blank_section_title_is_null_not_previous(spark):
    # made-up layout with two sections; the second title cell is blank
    layouts = spark.createDataFrame(
        [("L", "depositos", "S", 1, 1, 1, "Bancos", 2, 1), ("L", "depositos", "S", 1, 1, 2, "Otros", 4, 1)],
        "layout string, product string, sheet_name string, skip_rows int, header_row int, "
        "section_no int, section_title string, title_row int, body_rows int")
    files = spark.createDataFrame([(1, "xls", "depositos", "S", "L")],
                                  "file_id bigint, format string, product string, sheet_name string, "
                                  "layout string")
    body = ["", "Alfa"] + ["1.0"] * 12
    rows = [(1, "S", 0, [""] * 14), (1, "S", 1, [""] * 14), (1, "S", 2, ["", "Bancos"] + [""] * 12),
            (1, "S", 3, body), (1, "S", 4, [""] * 14), (1, "S", 5, body)]
    annotated = grid.with_layout(grid.report_sheet_rows(_grid(spark, rows), files), layouts)
    titles = {r.section_no: r.tipo_entidad for r in grid.section_titles(annotated).collect()}
    assert titles == {1: "Bancos", 2: None}
    out = grid.extract_sections(annotated).collect()
    assert {(r.section_no, r.tipo_entidad) for r in out} == {(1, "Bancos"), (2, None)}


def test_exact_share_rounds_half_away_from_zero(spark):
    from sheetlake.operators.analysis import exact_share
    rows = [("0.01", "20000.00"), ("0.01", "200000.00"), ("1.00", "3.00"), ("2.00", "3.00"),
            ("-0.01", "20000.00"), ("5.00", "0.00"), ("1.00", "8.00")]
    df = spark.createDataFrame(rows, "a string, t string").selectExpr(
        "cast(a as decimal(10,2)) as a", "cast(t as decimal(20,2)) as t")
    got = [r[0] for r in df.select(exact_share("a", "t")).collect()]
    assert got == [Decimal("0.0001"), Decimal("0.0000"), Decimal("33.3333"), Decimal("66.6667"),
                   Decimal("-0.0001"), None, Decimal("12.5000")]
