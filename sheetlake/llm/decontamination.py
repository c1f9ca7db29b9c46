"""Benchmark passages in training documents, found by spaced seeds.

A seed is five words under a fixed mask that skips some positions, so a replaced word under a
gap changes nothing. Seeds of all documents are joined to those of the benchmark. Around each
hit the document is compared with the benchmark item, word by word. A word may stand a few
places aside, as it does after a word was inserted or left out. A long stretch of an item is
enough: half a question gives it away as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents
from sheetlake.sources.tables import read_table

MASKS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6))
SPAN = 7
SIMILARITY = 0.8
STRETCH = 13
ASIDE = 2
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column | str) -> Column:
    """Hashes of the lower-case words, runs of letters, marks and digits, of a text."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``place`` and ``seed`` for every position of ``words`` and every mask."""
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words") - (SPAN - 1), F.lit(0))).alias(f"w{i}")
               for i in range(SPAN)]
    windows = texts.select(key, F.posexplode(F.arrays_zip(*shifted)).alias("place", "w"))
    seeds = [F.xxhash64(F.lit(number), *(F.col(f"w.w{i}") for i in mask)) for number, mask in enumerate(MASKS)]
    return windows.select(key, "place", F.explode(F.array(*seeds)).alias("seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that documents hold in whole or in part, up to changed words.

    An item is found where the share ``similarity`` of its words, or of ``STRETCH`` words in a
    row, stand in the document at their places or at most ``ASIDE`` words away. Returns
    ``doc_id``, ``item_id``, ``start`` (the word at which the whole item begins or would begin,
    from 0), ``n_matched`` and ``similarity``, the share of all the item's words that were
    matched. An item found several times is reported at its best, then first, place.

    Items of fewer than seven words are too short for a seed and are passed over, as are rows
    without id. Null and empty texts hold nothing. Other columns are ignored.
    """
    items = (benchmark.select("item_id", word_hashes("text").alias("words"))
             .where(F.col("item_id").isNotNull() & (F.size("words") >= SPAN)))
    sought = _seeds(items, "item_id").withColumnRenamed("place", "item_place").distinct()
    if sought.count() <= BROADCAST_SEEDS:
        sought = F.broadcast(sought)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", word_hashes("text").alias("words"))
    hits = (_seeds(texts, "doc_id").join(sought, "seed")
            .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct())
    passages = hits.join(items.withColumnRenamed("words", "item_words"), "item_id").join(texts, "doc_id")

    def stands(word: Column, at: Column, aside: int) -> Column:
        there = [F.coalesce(F.get("words", F.col("start") + at + step) == word, F.lit(False))
                 for step in range(-aside, aside + 1)]
        return F.array_contains(F.array(*there), True).cast("int")

    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, b: a + b)
    compared = passages.select(
        "doc_id", "item_id", "start", total(F.transform("item_words", lambda w, i: stands(w, i, 0))).alias("in_place"),
        F.transform("item_words", lambda w, i: stands(w, i, ASIDE)).alias("matched"))
    stretches = F.sequence(F.lit(1), F.greatest(F.size("matched") - (STRETCH - 1), F.lit(1)))
    long_stretch = (F.size("matched") >= STRETCH) & F.exists(
        stretches, lambda at: total(F.slice("matched", at, STRETCH)) >= similarity * STRETCH)
    best = F.max_by(F.struct("start", "n_matched", "similarity"), F.struct("similarity", "in_place", -F.col("start")))
    return (compared.withColumn("n_matched", total("matched"))
            .withColumn("similarity", F.col("n_matched") / F.size("matched"))
            .where((F.col("similarity") >= similarity) | long_stretch)
            .groupBy("doc_id", "item_id").agg(best.alias("found")).select("doc_id", "item_id", "found.*"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold no benchmark item or long stretch of one, with all their columns; rows without id are kept."""
    found = benchmark_overlaps(docs, benchmark, similarity).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return benchmark_overlaps(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
