"""The most strongly bound phrases of each language, by best-first branch and bound.

A phrase scores by how often it occurs against how often its two parts do, at the worst place
to cut it. An extension is never more frequent than the phrase it extends, so the counts of a
phrase and of its first words bound the scores of all phrases that begin with it, and the
counts of its last words of all that end with it. The search counts all frequent word pairs,
sets each language a score that enough pairs reach, and lets only phrases grow whose bound
reaches it. When too few phrases survive above that score, it is lowered and more may grow.

Words are compared by 64-bit hashes of language and word; each growth step is one pass over
the texts that counts, in every task, only phrases which fixed-size bitmaps let through. A
bitmap may let others through as well; joins then settle them exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.blocks import checkpointed, documents
from sheetlake.llm.words import hash_words, mix, small_parts

LONGEST = 4
LEAST = 30
TOP = 2000
UNIT = 1_000_000
#: Pairs, as a multiple of the phrases wanted, that reach the first score asked for; and how much that grows.
FRONTIER, WIDER = 4, 8
BITMAP_BITS = 1 << 26
UNKNOWN = "und"
_TASK_ROWS = 3_000_000
_BATCH_ROWS = 200_000

_BLANK, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[9, 32]] = True
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[_BREAK] = 10


class Words(NamedTuple):
    """All words of some texts: hash of language and word, number of its piece, first and last byte."""

    hashes: np.ndarray
    languages: np.ndarray
    pieces: np.ndarray
    first: np.ndarray
    last: np.ndarray
    data: np.ndarray


def read_words(texts: pa.Array, languages: pa.Array) -> Words:
    """Words in lower case (A to Z only), kept apart by language."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _PLAIN[np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    found = hash_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]))
    text = found.text_of_word()
    breaks = data == 10
    solid = ~(breaks | _BLANK[data])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first = np.flatnonzero(solid & (edge[:-1] | ~np.append(False, solid)[:-1]))
    last = np.flatnonzero(solid & (edge[1:] | ~np.append(solid, False)[1:]))
    language = languages.to_numpy()[text]
    return Words(mix(found.hashes ^ language.view(np.uint64)).view(np.int64), language,
                 np.cumsum(breaks)[first] + text, first, last, data)


def _names(length: int, first: int = 1) -> list[str]:
    return [f"w{i}" for i in range(first, first + length)]


def _folded(words: list) -> np.ndarray:
    """One number for the word hashes of a phrase."""
    return reduce(np.bitwise_xor, [word >> i for i, word in enumerate(words)])


def bitmap(phrases: DataFrame, length: int) -> Broadcast:
    """The folded hashes of all phrases as bits: eight megabytes, however many there are."""
    folded = reduce(Column.bitwiseXOR, [F.shiftright(word, i) for i, word in enumerate(_names(length))])
    place = folded.bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    rows = (phrases.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit")).collect())
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, found in rows:
        bits[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits)


def _in(bits: Broadcast, words: list[np.ndarray]) -> np.ndarray:
    at = _folded(words) & (BITMAP_BITS - 1)
    return bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def _phrases(words: Words, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where ``length`` words follow each other within one piece, and their hashes."""
    size = max(0, len(words.hashes) - length + 1)
    at = np.flatnonzero(words.pieces[:size] == words.pieces[length - 1:length - 1 + size])
    return at, [words.hashes[at + i] for i in range(length)]


def _summed(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Equal rows made one; the last column is summed."""
    order = np.argsort(_folded(columns[:-1]))
    keys = [key[order] for key in columns[:-1]]
    fresh = np.flatnonzero(np.append(True, reduce(np.logical_or, [np.diff(key) != 0 for key in keys])))
    return [key[fresh] for key in keys] + [np.add.reduceat(columns[-1][order], fresh)]


def _counted(texts: DataFrame, names: list[str], keys_of: Callable[[Words], list[np.ndarray]]) -> DataFrame:
    """How often (``n``) each combination of keys occurs; tasks add up what they meet before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def written(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(columns[0]), _BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c[at:at + _BATCH_ROWS]) for c in columns], [*names, "n"])

        for batch in batches:
            row = 0
            for part in small_parts(batch["text"]):
                keys = keys_of(read_words(part, batch["language"].slice(row, len(part))))
                row += len(part)
                if len(keys[0]):
                    held.append(_summed([*keys, np.ones(len(keys[0]), np.int64)]))
                    rows += len(held[-1][0])
                if rows > _TASK_ROWS:
                    held = [_summed([np.concatenate(c) for c in zip(*held)])]
                    rows = len(held[0][0])
                    if rows > _TASK_ROWS // 2:
                        yield from written(held[0])
                        held, rows = [], 0
        if held:
            yield from written(_summed([np.concatenate(c) for c in zip(*held)]))

    return (texts.select("text", "language").mapInArrow(count, ", ".join(f"{name} bigint" for name in [*names, "n"]))
            .groupBy(*names).agg(F.sum("n").alias("n")))


def _of_parts(a: Column | str, parts: Column) -> Column:
    """2 * a / parts in millionths, rounded down, exact beyond 64 bits."""
    exact = lambda number: number.cast("decimal(20,0)")
    return F.call_function("div", exact(F.col(a) if isinstance(a, str) else a) * F.lit(2 * UNIT), exact(parts))


def _grown(counted: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Counted phrases with the counts of their beginnings and endings, their bounds and their lowest cut.

    A phrase whose first or last words were not counted cannot reach the score asked for. It
    has no bound or no cut, but can still cover shorter phrases.
    """
    first, last = _names(length - 1), _names(length - 1, 2)
    begin = shorter.select("language", *first, "starts")
    end = shorter.select(*(F.col(a).alias(b) for a, b in zip(first, last)), "ends")
    joined = (counted.join(begin, first, "left").join(end, last, "left")
              .select("language", *_names(length), "n", F.concat("starts", F.array("n")).alias("starts"),
                      F.concat("ends", F.array("n")).alias("ends")))
    bound = lambda side: F.array_min(F.transform(F.slice(side, 1, length - 1), lambda part: _of_parts("n", part + F.col("n"))))
    cuts = F.array(*(F.struct(_of_parts("n", F.get("starts", F.lit(k - 1)) + F.get("ends", F.lit(length - k - 1))).alias("score"),
                              F.lit(k).alias("words"), F.get("starts", F.lit(k - 1)).alias("l"),
                              F.get("ends", F.lit(length - k - 1)).alias("r")) for k in range(1, length)))
    scored = F.col("starts").isNotNull() & F.col("ends").isNotNull()
    return joined.select("*", bound("starts").alias("begins"), bound("ends").alias("finishes"),
                         F.when(scored, F.array_min(cuts)).alias("cut"))


def _goals(pairs: DataFrame, wanted: int) -> DataFrame:
    """For each language, a score (``goal``) that ``wanted`` pairs reach; 0 if it has no more pairs than that."""
    steps = pairs.groupBy("language", F.floor(F.col("cut.score") / 1000).alias("step")).agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("language").orderBy(F.desc("step")))
    return (steps.withColumn("so_far", so_far).groupBy("language")
            .agg(F.coalesce(F.max(F.when(F.col("so_far") > wanted, F.col("step"))) * 1000, F.lit(0)).alias("goal")))


def _surviving(levels: list[DataFrame], goals: DataFrame) -> DataFrame:
    """Phrases that reach the goal of their language and that no longer phrase covers."""
    found = []
    for length, (phrases, longer) in enumerate(zip(levels, [*levels[1:], None]), 2):
        names = _names(length)
        reached = phrases.join(goals, "language").where("cut.score >= goal")
        if longer is not None:
            # a phrase of two words more that covers it holds one of one word more that does too
            around = [longer.select(*(F.col(a).alias(b) for a, b in zip(_names(length, at), names)), "n") for at in (1, 2)]
            covers = around[0].union(around[1]).groupBy(*names).agg(F.max("n").alias("cover"))
            reached = reached.join(covers, names, "left").where("cover is null or 100 * cover < 80 * n")
        found.append(reached.select("language", F.array(*names).alias("words"), F.col("n").alias("a"), "cut"))
    return reduce(DataFrame.union, found)


def _written_out(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The text (``phrase``) of given phrases, read from the documents."""
    lengths = range(2, LONGEST + 1)
    of_length = {n: phrases.where(F.size("words") == n).select(*(F.get("words", F.lit(i)).alias(f"w{i + 1}") for i in range(n)))
                 for n in lengths}
    wanted = {n: bitmap(found, n) for n, found in of_length.items()}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in small_parts(batch["text"]):
                words = read_words(part, batch["language"].slice(row, len(part)))
                row += len(part)
                keys, phrase = [], []
                for length in lengths:
                    at, hashes = _phrases(words, length)
                    chosen = np.flatnonzero(_in(wanted[length], hashes))
                    chosen = chosen[np.unique(_folded([h[chosen] for h in hashes]), return_index=True)[1]]
                    keys += np.stack([h[chosen] for h in hashes], 1).tolist()
                    phrase += [b" ".join(words.data[words.first[i]:words.last[i] + 1].tobytes() for i in range(a, a + length)).decode()
                               for a in at[chosen].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.list_(pa.int64())), pa.array(phrase, pa.string())],
                                                 ["words", "phrase"])

    return (texts.select("text", "language").mapInArrow(write, "words array<bigint>, phrase string")
            .groupBy("words").agg(F.min("phrase").alias("phrase")))


def strongest_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words in each ``lang``, by score.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line breaks, and pieces
    into words at spaces and tabs; a phrase lies within one piece. Phrases need 30 occurrences.
    One cut into first words and rest, which occur ``l`` and ``r`` times, scores 2000000 * a /
    (l + r), rounded down; the lowest cut counts, the first of equals. A phrase is left out if a
    longer one around it has 80 percent of its count.

    Returns ``lang``, ``rank`` (from 1: score and ``a`` descending, then the phrase's bytes),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. A null
    ``lang`` counts as ``und``; null and empty texts have no words. Repeated rows count each
    time. Other columns are ignored.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    words = _counted(texts, ["language", "w1"], lambda found: [found.languages, found.hashes])
    # all words that are not frequent count for the total of their language only
    words = checkpointed(words.groupBy("language", F.when(F.col("n") >= LEAST, F.col("w1")).alias("w1")).agg(F.sum("n").alias("n")))
    total = words.groupBy("language").agg(F.sum("n").alias("all_words"))
    words = words.where("w1 is not null").withColumns({"starts": F.array("n"), "ends": F.array("n")})

    def level(length: int, shorter: DataFrame, passes: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
        def keys(found: Words) -> list[np.ndarray]:
            phrase = _phrases(found, length)[1]
            chosen = passes(phrase)
            return [word[chosen] for word in phrase]
        counted = _counted(texts, _names(length), keys).where(F.col("n") >= LEAST)
        return checkpointed(_grown(counted, shorter, length))

    frequent = bitmap(words, 1)
    pairs = level(2, words, lambda phrase: _in(frequent, phrase[:1]) & _in(frequent, phrase[1:]))
    frequent_pairs = bitmap(pairs, 2)
    wanted = FRONTIER * top
    goals = checkpointed(_goals(pairs, wanted))
    while True:
        levels = [pairs]
        for length in range(3, LONGEST + 1):
            open_ = levels[-1].join(goals, "language")
            begins = bitmap(open_.where("begins >= goal"), length - 1)
            ends = bitmap(open_.where("finishes >= goal"), length - 1)
            levels.append(level(length, levels[-1], lambda phrase: (
                (_in(begins, phrase[:-1]) | _in(ends, phrase[1:]))
                & reduce(np.logical_and, [_in(frequent_pairs, phrase[i:i + 2]) for i in range(len(phrase) - 1)]))))
        found = checkpointed(_surviving(levels, goals))
        enough = found.groupBy("language").agg(F.count("*").alias("found"))
        unsettled = goals.join(enough, "language", "left").where(F.col("goal") > 0).where(F.coalesce("found", F.lit(0)) < top)
        if unsettled.isEmpty():
            break
        wanted *= WIDER
        lower = _goals(pairs, wanted).join(unsettled.select("language"), "language").withColumnRenamed("goal", "lower")
        goals = checkpointed(goals.join(lower, "language", "left").select("language", F.coalesce("lower", "goal").alias("goal")))

    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"))
    finalists = checkpointed(found.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    names = texts.select("lang", "language").distinct()
    return (finalists.join(_written_out(texts, finalists), "words").join(total, "language").join(names, "language")
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most strongly bound phrases of each language."""
    return strongest_phrases(documents(spark, tables_dir))
