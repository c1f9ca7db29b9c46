"""Latest figures, incremental refresh and as-of rebuilds."""

import datetime as dt
from decimal import Decimal

import pytest

from sheetlake.operators import history as H
from sheetlake.operators import star as S
from sheetlake.plans import history
from tests.compare import assert_same_rows
from tests.conftest import dataset_dirs


@pytest.mark.parametrize("folder", dataset_dirs())
def test_latest_fact_upsert_matches_sql(spark, duck_for, folder):
    ref = duck_for(folder).execute(H.LATEST_FACT_UPSERT_SQL).fetchall()
    assert_same_rows(history.latest_fact_upsert(spark, folder), ref)


@pytest.mark.parametrize("folder", dataset_dirs())
def test_latest_fact_upsert_is_idempotent(spark, folder):
    first = history.latest_fact_upsert(spark, folder).collect()
    again = history.latest_fact_upsert(spark, folder)
    assert_same_rows(again, [tuple(r) for r in first])


@pytest.mark.parametrize("folder", dataset_dirs())
def test_fact_as_of_matches_sql(spark, duck_for, folder):
    ref = duck_for(folder).execute(H.FACT_AS_OF_SQL).fetchall()
    assert_same_rows(history.fact_as_of(spark, folder), ref)


@pytest.mark.parametrize("folder", dataset_dirs())
def test_incremental_publish_equals_full_rebuild(spark, duck_for, folder):
    ref = duck_for(folder).execute(S.STAR_FACT_SQL).fetchall()
    assert_same_rows(history.incremental_publish(spark, folder), ref)


def test_merge_order_does_not_matter(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    schema = ("banco string, monto decimal(10,2), participacion decimal(10,4), "
              "ranking decimal(10,2), periodo string, tipoproducto string, file_id bigint, "
              "first_arrival timestamp")
    one, two, five = Decimal(1), Decimal(2), Decimal(5)
    old = [("A", one, one, one, "P", "d", 1, t1), ("B", five, one, one, "P", "d", 1, t1)]
    new = [("A", two, one, one, "P", "d", 2, t2), ("A", None, one, one, "P", "d", 2, t2)]
    a = spark.createDataFrame(old, schema)
    b = spark.createDataFrame(new, schema)
    forward = H.merge_latest(H.latest_figures(a), H.latest_figures(b))
    backward = H.merge_latest(H.latest_figures(b), H.latest_figures(a))
    once = H.latest_figures(a.unionByName(b))
    want = [tuple(r) for r in once.collect()]
    assert sorted(r.banco for r in once.collect()) == ["A", "B"]
    assert [r.monto for r in once.collect() if r.banco == "A"][0] == 2
    assert_same_rows(forward, want)
    assert_same_rows(backward, want)
