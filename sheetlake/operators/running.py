"""Running totals within groups of any size, and joins back to groups with NULL keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_STEP = 1000


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (group keys may be NULL)."""
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                         *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys]
    return left.join(right, cond).drop(*[f"_r_{k}" for k in keys])


def total_before(per_value: DataFrame, group: list[str], value: str, amount: str, name: str,
                 descending: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the group's rows with a smaller ``value``.

    ``per_value`` has one row per group and value; with ``descending``, larger values are
    summed instead. Values are put into steps of 1000: one window adds up a group's steps and
    another the values within each step. A decimal(10,2) has at most 200,000 steps of 100,000
    values, so no window grows with the group beyond that.
    """
    order = F.desc if descending else F.asc
    rows = per_value.withColumn("_step", F.floor(F.col(value) / _STEP).cast("bigint"))

    def earlier(keys: list[str], by: str) -> Window:
        return (Window.partitionBy(*keys).orderBy(order(by))
                .rowsBetween(Window.unboundedPreceding, -1))

    steps = (rows.groupBy(*group, "_step").agg(F.sum(amount).alias("_amount"))
             .select(*group, "_step", F.sum("_amount").over(earlier(group, "_step")).alias("_steps")))
    within = rows.withColumn("_within", F.sum(amount).over(earlier([*group, "_step"], value)))
    return (null_safe_join(within, steps, [*group, "_step"])
            .withColumn(name, F.coalesce("_steps", F.lit(0)) + F.coalesce("_within", F.lit(0)))
            .drop("_step", "_steps", "_within"))
