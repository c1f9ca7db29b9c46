"""Approximate queries within their stated error, name grouping, and the whole flow."""

import math
from collections import defaultdict

import pytest
from sheetlake.operators import deliveries as V
from sheetlake.operators import star as S
from sheetlake.plans import analysis, deliveries, flow, star
from sheetlake.sources import tables as T
from tests.conftest import dataset_dirs


def _within_rank_error(values, got, q):
    """The returned value's position is within 1% of n (plus one) of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", dataset_dirs())
def test_approx_distinct_institutions_within_5_percent(spark, duck_for, folder):
    exact = {(r[0], r[1]): r[2] for r in duck_for(folder).execute(
        f"SELECT tipoproducto, periodo, count(DISTINCT banco) FROM ({S.STAR_FACT_SQL}) GROUP BY ALL"
    ).fetchall()}
    got = {(r.tipoproducto, r.periodo): r.institutions
           for r in analysis.approx_distinct_institutions(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", dataset_dirs())
def test_approx_balance_quantiles_within_rank_error(spark, duck_for, folder):
    groups = defaultdict(list)
    for p, per, m in duck_for(folder).execute(
            f"SELECT tipoproducto, periodo, monto FROM ({S.STAR_FACT_SQL}) WHERE monto IS NOT NULL"
    ).fetchall():
        groups[(p, per)].append(m)
    got = analysis.approx_balance_quantiles(spark, folder).collect()
    assert {(r.tipoproducto, r.periodo) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.tipoproducto, r.periodo)]
        assert _within_rank_error(vals, r.p50, 0.5)
        assert _within_rank_error(vals, r.p90, 0.9)


@pytest.mark.parametrize("folder", dataset_dirs())
def test_delivery_lag_quantiles_within_rank_error(spark, duck_for, folder):
    groups = defaultdict(list)
    for p, f, lag in duck_for(folder).execute(
            f"SELECT product, format, {V._LAG_DAYS_SQL} FROM ({V._FIRSTS_SQL})").fetchall():
        groups[(p, f)].append(lag)
    got = deliveries.delivery_lag_quantiles(spark, folder).collect()
    assert {(r["product"], r["format"]) for r in got} == set(groups)
    for r in got:
        vals = groups[(r["product"], r["format"])]
        assert _within_rank_error(vals, r.p50, 0.5)
        assert _within_rank_error(vals, r.p95, 0.95)


@pytest.mark.parametrize("folder", dataset_dirs())
def test_zone_row_counts_laws(spark, folder):
    rows = {(r.zone, r.product): r.rows for r in star.zone_row_counts(spark, folder).collect()}
    for p in ("colocaciones", "depositos"):
        assert rows[("landing", p)] == rows[("curated", p)]
        assert rows[("fact", p)] <= rows[("curated", p)]
    assert ("banks", None) in rows and ("periods", None) in rows
