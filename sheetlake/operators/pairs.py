"""Counting dominated pairs within groups without emitting pairs.

For rows (x, y) of one group, count the pairs where one row has strictly larger x *and*
strictly larger y. A self-join would emit all pairs of a group (quadratic, and fatal for a
hot group). Instead, y is replaced by its dense rank r within the group and the prefix
"ranks below r" is split into dyadic blocks, as in a Fenwick tree:

* every row is *inserted* into the block (level L, index r >> L) for each level L;
* a row with rank r *queries* block (L, (r >> L) - 1) for each bit L set in r. Those
  blocks are disjoint and together cover exactly the ranks 0 .. r-1.

Inserts and queries are counted per (group, level, block) and distinct x. The running total
of inserts at smaller x, times the queries at x, summed over all blocks, is the number of
dominated pairs. The work is O(n log n) rows, and both running totals are taken in bounded
steps (see ``total_before``), so no task holds a whole group or block.

Nearly all groups are small. Up to ``SMALL_GROUP`` rows, a group is gathered into one array and
its pairs are counted there, in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.operators.running import null_safe_join, total_before

SMALL_GROUP = 1000


def _in_small_groups(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pairs of groups whose rows fit into one array."""
    points = F.collect_list(F.struct("_x", "_y"))
    above = lambda all_points, p: F.size(F.filter(all_points, lambda q: (q["_x"] > p["_x"]) & (q["_y"] > p["_y"])))
    return (rows.groupBy(*group_cols).agg(points.alias("_points"))
            .select(*group_cols, F.aggregate("_points", F.lit(0), lambda n, p: n + above(F.col("_points"), p))
                    .cast("bigint").alias("pairs")).where("pairs > 0"))


def dominated_pair_counts(df: DataFrame, group_cols: list[str], x: str, y: str) -> DataFrame:
    """Per group, the number of unordered pairs where one row exceeds the other in x and y.

    Rows with NULL x or y are ignored. Groups without such a pair are omitted. Group
    columns may hold NULLs, which form their own group.
    """
    keyed = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
             .select(*[F.col(c) for c in group_cols], F.col(x).alias("_x"), F.col(y).alias("_y")))
    sizes = keyed.groupBy(*group_cols).count().where(F.col("count") > SMALL_GROUP)
    large = [keyed[c].eqNullSafe(sizes[c]) for c in group_cols]
    return (_in_small_groups(keyed.join(sizes, large, "left_anti"), group_cols)
            .union(_in_large_groups(keyed.join(sizes, large, "left_semi"), group_cols)))


def _in_large_groups(keyed: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pairs of groups of any size, counted in blocks of ranks."""
    values = keyed.select(*group_cols, "_y").distinct().withColumn("_one", F.lit(1))
    ranks = total_before(values, group_cols, "_y", "_one", "_r").drop("_one")
    tops = values.groupBy(*group_cols).agg((F.count(F.lit(1)) - 1).alias("_top"))
    ranked = null_safe_join(null_safe_join(keyed, ranks, [*group_cols, "_y"]), tops, group_cols)
    last_level = F.when(F.col("_top") > 0, F.floor(F.log2(F.col("_top"))).cast("int")).otherwise(F.lit(0))
    # Per level: a query when the level's bit of the rank is set, aimed at the even block
    # just below; and an insert only into even blocks that have a next block, since no
    # query ever reads an odd block or the last one.
    levels = ranked.select(*group_cols, "_x", "_r", "_top",
                           F.explode(F.sequence(F.lit(0), last_level)).alias("_lev"))
    shifted = F.expr("shiftright(_r, _lev)")
    queried = (F.expr("_r & shiftleft(1L, _lev)") != 0)
    useful_insert = (((shifted % 2) == 0)
                     & (shifted + 1 <= F.expr("shiftright(_top, _lev)")))
    exploded = (levels.select(*group_cols, "_x", "_r", "_top", "_lev",
                              F.explode(F.array(F.lit(1), F.lit(0))).alias("_kind"))
                .where(F.when(F.col("_kind") == 1, useful_insert).otherwise(queried))
                .select(*group_cols, "_x", "_lev", "_kind",
                        (shifted - (1 - F.col("_kind"))).alias("_blk")))
    block = [*group_cols, "_lev", "_blk"]
    events = exploded.groupBy(*block, "_x").agg(
        F.sum("_kind").alias("_inserts"), F.sum(1 - F.col("_kind")).alias("_queries"))
    return (total_before(events, block, "_x", "_inserts", "_below")
            .groupBy(*group_cols)
            .agg(F.sum(F.col("_below") * F.col("_queries")).cast("bigint").alias("pairs"))
            .where(F.col("pairs") > 0))
