"""Plan shapes: no pair-producing joins, Python only where needed, one scan for extraction."""

import pytest

from sheetlake.plans import (analysis, extraction
                             )
from tests.conftest import dataset_dirs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return dataset_dirs()[0]


def test_extraction_scans_sheets_once_and_stays_in_the_jvm(spark, folder):
    plan = plan_text(extraction.extract_sections(spark, folder))
    assert plan.count("sheet_rows.parquet") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_sheet_problems_come_from_one_scan(spark, folder):
    assert plan_text(extraction.sheet_shape_check(spark, folder)).count("sheet_rows.parquet") == 1


def test_star_fact_is_one_partial_and_final_aggregate(spark, folder):
    from sheetlake.operators import star as S
    from sheetlake.sources import tables as T
    plan = plan_text(S.star_fact(T.ranking_lines(spark, folder)))
    assert plan.count("HashAggregate") == 2
    assert plan.count("Exchange") == 1


def test_loan_deposit_match_needs_no_join(spark, folder):
    plan = plan_text(analysis.loan_deposit_ratio(spark, folder))
    assert "Join" not in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_text(analysis.single_product_institutions(spark, folder))
    scan = [line for line in plan.splitlines() if "ranking_lines.parquet" in line][0]
    assert "tipo_entidad" not in scan and "file_id" not in scan
