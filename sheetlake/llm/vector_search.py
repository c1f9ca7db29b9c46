"""Exact top-k search by inner product with a bit-sliced index.

Components are quantised to integers. A block of vectors keeps, for each component and each
bit, a bitmap over its rows. A query adds up the bitmaps that its own bits select with
whole-bitmap logic, which gives the scores of all rows as bit slices. The best rows are then
selected from the most significant slice downward; rows that tie at the boundary are resolved
by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.sources.tables import read_table

SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5
INDEX_ROWS = 8192
QUERY_ROWS = 2048
LARGEST = 1 << 26


class BitSlicedIndex:
    """Bitmaps of a block of integer vectors (rows in the order in which ties are resolved)."""

    def __init__(self, vectors: np.ndarray):
        self.rows = len(vectors)
        self.low = vectors.min(axis=0)
        raised = (vectors - self.low).astype(np.uint64)
        self.bits = max(1, int(raised.max()).bit_length())
        padded = np.zeros((-(-self.rows // 64) * 64, vectors.shape[1]), np.uint64)
        padded[:self.rows] = raised
        self.slices = np.stack([self._bitmap((padded >> np.uint64(b)) & np.uint64(1)) for b in range(self.bits)], axis=1)
        everyone = np.zeros((len(padded), 1), np.uint64)
        everyone[:self.rows] = 1
        self.everyone = self._bitmap(everyone)[0]

    @staticmethod
    def _bitmap(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(np.uint8).T, axis=1, bitorder="little")
        return np.ascontiguousarray(packed).view(np.uint64)

    def score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of every row's inner product less a constant.

        A negative component counts how far a row lies below the largest value instead.
        """
        levels: list[list[np.ndarray]] = []
        sizes = np.abs(query)
        flipped = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        for weight in range(int(sizes.max()).bit_length()):
            chosen = flipped[(sizes >> weight) & 1 == 1]
            for b in range(self.bits if len(chosen) else 0):
                while len(levels) <= weight + b:
                    levels.append([])
                levels[weight + b].append(chosen[:, b])
        total, level = [], 0
        while level < len(levels):
            maps = np.concatenate(levels[level]) if levels[level] else np.zeros((1, len(self.everyone)), np.uint64)
            while len(maps) > 1:
                thirds = len(maps) // 3
                if thirds:
                    a, b, c = maps[:thirds], maps[thirds:2 * thirds], maps[2 * thirds:3 * thirds]
                    either = a ^ b
                    carry, maps = (a & b) | (either & c), np.concatenate([either ^ c, maps[3 * thirds:]])
                else:
                    carry, maps = (maps[:1] & maps[1:]), maps[:1] ^ maps[1:]
                if level + 1 == len(levels):
                    levels.append([])
                levels[level + 1].append(carry)
            total.append(maps[0])
            level += 1
        return total

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Rows of the k highest scores, ties to earlier rows; ``without`` leaves one row out."""
        tied, sure = self.everyone.copy(), np.zeros_like(self.everyone)
        if without is not None:
            tied[without >> 6] &= ~(np.uint64(1) << np.uint64(without & 63))
        for bitmap in reversed(self.score_slices(query)):
            higher = sure | (tied & bitmap)
            count = int(np.bitwise_count(higher).sum())
            if count > k:
                tied &= bitmap
            else:
                sure = higher
                tied &= ~bitmap
                if count == k:
                    return self._rows(sure)
        sure_rows = self._rows(sure)
        return np.concatenate([sure_rows, self._rows(tied)[:k - len(sure_rows)]])

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    values = table["components"].combine_chunks().flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], values.reshape(len(ids), -1)[order]


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(rows):
            (query_ids, wanted), (ids, vectors) = _matrix(queries), _matrix(rows)
            index = BitSlicedIndex(vectors)
            for query_id, query in zip(query_ids, wanted):
                at = int(np.searchsorted(ids, query_id))
                own = at if at < len(ids) and ids[at] == query_id else None
                best = index.best(query, k, own)
                found.append((np.full(len(best), query_id), ids[best], vectors[best] @ query))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                             index_rows: int = INDEX_ROWS) -> DataFrame:
    """The k rows of ``vectors`` with the highest integer inner product for every query row.

    Both tables have ``vec_id`` (unique) and ``embedding``; each component x counts as
    floor(256 * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and a query never finds itself. Fewer rows than k give them all.

    Vectors that are null, empty, or hold a null or non-finite component take no part; nor do
    those with a component beyond 2^26 after scaling, whose scores might not fit a 64-bit
    integer. Vectors are compared with those of their own dimension.
    """
    def quantised(df: DataFrame) -> DataFrame:
        scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
        usable = (F.size("embedding") > 0) & F.forall(
            "embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
        return (df.where(F.col("vec_id").isNotNull() & usable)
                .select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("components"),
                        F.size("embedding").alias("dimension")))

    rows, wanted = quantised(vectors), quantised(queries)
    blocks = -(-max(1, rows.count()) // index_rows)
    groups = -(-max(1, wanted.count()) // QUERY_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["dimension", "query_group", "index_block"]
    left = wanted.withColumn("query_group", place(groups)).withColumn("index_block", every(blocks))
    right = rows.withColumn("index_block", place(blocks)).withColumn("query_group", every(groups))
    near = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, against all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_by_inner_product(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
