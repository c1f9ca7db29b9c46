"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Each distinct shingle of five words is a Poisson process of arrivals whose rate is its weight,
and each arrival falls on one of the signature's components; the first arrival on a component
is its value. Two texts agree in a component with their probability Jaccard similarity. All
weights are one, whatever a text repeats, so this is the similarity that is verified. Arrivals after the time by which all
components are taken are never drawn.

Exact copies are first put together. Documents that agree in a whole band are candidates;
within each group of candidates all are compared with one leader, never with each other, and
verified by the Jaccard similarity of their shingle sets, unless the sizes of the sets alone
rule it out. A quarter of the bands goes first: it joins most copies, so that the other bands
compare whole classes instead of meeting the same documents again. Classes that still share a
group of three or more are compared with several other leaders, a few times. What is still
unlike by then is searched exactly: two sets of the wanted similarity share an element among
the first few of each, in any order common to all sets. With rare shingles first, few texts
share one, and all pairs that do are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from sheetlake.llm.blocks import checkpointed, documents
from sheetlake.llm.components import components
from sheetlake.llm.words import hash_words, mix, shingles, small_parts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COMPONENTS = 64
BAND_ROWS = 4
FIRST_BANDS = 4
LATER_LEADERS = 8
LEADER_PASSES = 4
FREQUENCY_SLOTS = 1 << 16


def distinct(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct elements, and their texts."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def prob_minhash(hashes: np.ndarray, owners: np.ndarray, weights: np.ndarray, texts: int,
                 size: int = COMPONENTS) -> np.ndarray:
    """Signatures (one row per text) of weighted elements; a text without elements gets zeros.

    ``size`` is a power of two. Elements are distinct within a text.
    """
    total = np.bincount(owners, weights, texts)
    signatures = np.zeros((texts, size), np.uint64)
    open_texts = total > 0
    until = np.divide(size * (np.log(size) + 4), total, out=np.zeros(texts), where=open_texts)
    while open_texts.any():
        active = np.flatnonzero(open_texts[owners])
        times, draw, found = np.zeros(len(active)), 0, []
        while len(active):
            draw += 1
            bits = mix(hashes[active] + np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64)))
            times = times - np.log(((bits >> np.uint64(11)) + 0.5) / (1 << 53)) / weights[active]
            soon = times <= until[owners[active]]
            active, times, bits = active[soon], times[soon], bits[soon]
            found.append((active, times, owners[active] * size + (bits & np.uint64(size - 1)).astype(np.int64)))
        elements, times, places = (np.concatenate(x) for x in zip(*found))
        late_first = np.argsort(-times, kind="stable")
        winner = np.full(texts * size, -1)
        winner[places[late_first]] = elements[late_first]
        winner = winner.reshape(texts, size)
        full = open_texts & (winner >= 0).all(axis=1)
        signatures[full] = hashes[winner[full]]
        open_texts &= ~full
        until[open_texts] *= 2
    return signatures


@F.arrow_udf(StructType().add("bands", ArrayType(LongType())).add("shingles", LongType()))
def _signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One hash per band of each text's signature (none without words), and its distinct shingles."""
    for texts in batches:
        keys, sizes, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
        for part in small_parts(texts):
            words = hash_words(part)
            hashes, owners = distinct(*shingles(words, SHINGLE_WORDS))
            counts.append(np.bincount(owners, minlength=len(part)))
            signature = prob_minhash(hashes, owners, np.ones(len(hashes)), len(part))
            band = np.zeros((len(part), COMPONENTS // BAND_ROWS), np.uint64)
            for row in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + signature[:, row::BAND_ROWS])
            filled = np.diff(words.starts) > 0
            keys.append(band[filled].ravel())
            sizes.append(filled * band.shape[1])
        ends = np.cumsum(np.concatenate(sizes))
        bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(keys).view(np.int64))
        yield pa.StructArray.from_arrays([bands, pa.array(np.concatenate(counts), pa.int64())], ["bands", "shingles"])


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct five-word shingles of each text."""
    for part in small_parts(texts):
        hashes, owners = shingles(hash_words(part), SHINGLE_WORDS)
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(part) + 1))
        hashes = hashes[order]
        yield from (np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:]))


@F.arrow_udf(DoubleType())
def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity of the two texts' sets of five-word shingles."""
    found = []
    for a, b in zip(_shingle_sets(left), _shingle_sets(right)):
        common = len(np.intersect1d(a, b, assume_unique=True))
        found.append(common / max(1, len(a) + len(b) - common))
    return pa.array(found, pa.float64())


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FREQUENCY_SLOTS - 1)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a partition's texts fall into each slot."""
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        for elements in _shingle_sets(batch["text"]):
            np.add.at(counts, _slots(elements), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": used, "n": counts[used]})


def _exact_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs of documents of different classes that can reach ``similarity``.

    ``members`` has ``doc_id``, ``class_id``, ``shingles`` (their number) and ``text``.
    """
    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    for row in (members.select("text").mapInArrow(_slot_counts, "slot bigint, n bigint")
                .groupBy("slot").agg(F.sum("n").alias("n")).collect()):
        frequency[row.slot] = row.n
    shared = members.sparkSession.sparkContext.broadcast(frequency)

    @F.arrow_udf(ArrayType(LongType()))
    def rarest(texts: pa.Array) -> pa.Array:
        found = []
        for elements in _shingle_sets(texts):
            needed = int(np.ceil(similarity * len(elements) - 1e-9))
            order = np.lexsort((elements, shared.value[_slots(elements)]))
            found.append(elements[order[:len(elements) - max(1, needed) + 1]].view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    first = checkpointed(members.select("doc_id", "class_id", "shingles", F.posexplode(rarest("text")).alias("at", "shingle")))
    several = first.groupBy("shingle").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    first = first.join(several.select("shingle"), "shingle", "left_semi")
    a, b = (first.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "class_id", "shingles", "at")))
            for side in "ab")
    common = F.least(F.col("shingles_a") - F.col("at_a"), F.col("shingles_b") - F.col("at_b"))
    needed = similarity / (1 + similarity) * (F.col("shingles_a") + F.col("shingles_b")) - 1e-6
    return (a.join(b, "shingle").where((F.col("class_id_a") < F.col("class_id_b")) & (common >= needed))
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "class_id_a", "class_id_b")
            .withColumnsRenamed({"class_id_a": "class_a", "class_id_b": "class_b"}).distinct())


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The classes of those pairs whose texts are similar."""
    one = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = one.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return checkpointed(both.where(_jaccard("text_a", "text_b") >= similarity)
                        .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))


def _merged(links: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """The tables with the classes that links join."""
    merged = components(links).select(F.col("node").alias("class_id"), "label")
    return [checkpointed(df.join(merged, "class_id", "left")
                         .withColumn("class_id", F.coalesce("label", "class_id")).drop("label")) for df in tables]


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id among the documents that links lead to.

    Two documents are linked when their texts are equal or the Jaccard similarity of their
    five-word shingles is ``similarity`` or more; texts of one to four words are one shingle.
    Null texts and texts without words belong to no group: their class is their own id. Rows
    without ``doc_id`` are left out; rows that share one are one document with several texts.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = checkpointed(docs.select("doc_id", F.md5("text").alias("copy"), _signed("text").alias("signed"))
                          .select("doc_id", "copy", "signed.*"))
    filled = signed.where(F.size("bands") > 0)
    copies = checkpointed(filled.groupBy("copy").agg(F.min("doc_id").alias("original"))
                          .withColumn("class_id", F.col("original")))
    originals = filled.join(copies.select("copy", F.col("original").alias("doc_id")), ["copy", "doc_id"], "left_semi")
    bands = checkpointed(originals.select("doc_id", "shingles", F.posexplode("bands").alias("band", "key")))
    crowded = bands.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    bands = checkpointed(bands.join(crowded.select("band", "key"), ["band", "key"], "left_semi")
                         .withColumn("class_id", F.col("doc_id")))
    texts = checkpointed(docs.where("text is not null").join(bands.select("doc_id").distinct(), "doc_id", "left_semi"))
    early = F.col("band") < FIRST_BANDS
    for passes in range(LEADER_PASSES):
        orders = ([F.xxhash64("class_id", F.lit(passes * LATER_LEADERS + i)) for i in range(LATER_LEADERS)]
                  if passes > 1 else [F.lit(0).cast("bigint")])
        compared = bands.where(early if passes == 0 else ~early) if passes < 2 else bands
        members = (compared.groupBy("band", "key", "class_id")
                   .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(passes)), "doc_id", "shingles")).alias("one"))
                   .select("band", "key", "class_id", "one.doc_id", "one.shingles"))
        first = [F.min(F.struct(order.alias("order"), "class_id", "doc_id", "shingles")) for order in orders]
        leaders = (members.groupBy("band", "key").agg(F.array(*first).alias("leaders"))
                   .select("band", "key", F.explode("leaders").alias("leader")))
        near_size = (F.least("shingles", "leader.shingles")
                     >= similarity * F.greatest("shingles", "leader.shingles"))
        pairs = (members.join(leaders, ["band", "key"]).where(F.expr("class_id <> leader.class_id") & near_size)
                 .select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"),
                         F.col("leader.class_id").alias("class_a"), F.col("class_id").alias("class_b")).distinct())
        links = _links(pairs, texts, similarity)
        if not links.isEmpty():
            bands, copies = _merged(links, bands, copies)
        groups = bands.groupBy("band", "key").agg(
            (F.min("class_id") < F.max("class_id")).alias("several"), F.count("*").alias("members"))
        unsettled = (F.col("members") > 2) | (~early if passes == 0 else F.lit(False))
        bands = checkpointed(bands.join(groups.where(F.col("several") & unsettled).select("band", "key"),
                                        ["band", "key"], "left_semi"))
        if bands.isEmpty():
            break
    else:
        members = bands.select("doc_id", "class_id", "shingles").distinct().join(texts, "doc_id")
        links = _links(_exact_pairs(members, similarity), texts, similarity)
        if not links.isEmpty():
            copies, = _merged(links, copies)
    return (signed.select("doc_id", "copy").join(copies.select("copy", "class_id"), "copy", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id")))


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document, the one of least id, of each group of near-duplicates, with all its columns.

    Rows without ``doc_id`` are kept; of rows that share one, one is kept.
    """
    kept = near_duplicate_classes(docs, similarity).where("doc_id = class_id").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(documents(spark, tables_dir))
