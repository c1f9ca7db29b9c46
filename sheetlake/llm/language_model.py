"""Language-model scores of documents from the corpus' own n-gram counts, by stupid backoff.

The count table is partitioned by n-gram hash. Documents are dealt into blocks. Each block sends
its distinct n-grams to the partitions that count them, one packed row for each, and gets the
counts over the whole corpus back in the same order, so no hash travels twice. Words and pairs
are counted first; three words can only recur where both their pairs do, so only those are
counted then. The counts are joined to the n-grams of every document and summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sheetlake.llm.blocks import block_count, documents, in_blocks
from sheetlake.llm.words import Words, hash_words, inside_text, small_parts, window_hashes

BACKOFF = 0.4
BLOCK_BYTES = 12_000_000
_ALL_WORDS = np.uint64(0)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first and compressed, after their count: zeros take no room."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def _words(texts: pa.ChunkedArray) -> Words:
    """Words of a whole block, read in small parts."""
    parts = [hash_words(part) for part in small_parts(texts)]
    ends = np.cumsum([0] + [len(part.hashes) for part in parts])
    return Words(np.concatenate([part.hashes for part in parts]),
                 np.concatenate([[0], *(part.starts[1:] + end for part, end in zip(parts, ends))]))


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where two words follow each other in a text, and their hash."""
    at = np.flatnonzero(inside_text(words, 2))
    return at, window_hashes(words.hashes, 2)[at]


def _short(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and pairs in order, and the count of all words under a number of its own, with their copies."""
    (single, copies), (pairs, pair_copies) = (np.unique(h, return_counts=True) for h in (words.hashes, _pairs(words)[1]))
    hashes = np.concatenate([[_ALL_WORDS], single, pairs])
    order = np.argsort(hashes, kind="stable")
    return hashes[order], np.concatenate([[len(words.hashes)], copies, pair_copies])[order]


def _short_counts(words: Words, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Corpus count of each word, and of the pair that starts with it (0 at the end of a text)."""
    at, pairs = _pairs(words)
    (single, of_word), (pairs, of_pair) = (np.unique(h, return_inverse=True) for h in (words.hashes, pairs))
    counts = np.empty(len(totals), np.int64)
    counts[np.argsort(np.concatenate([[_ALL_WORDS], single, pairs]), kind="stable")] = totals
    found = np.zeros(len(words.hashes), np.int64)
    found[at] = counts[1 + len(single):][of_pair]
    return counts[1:][of_word], found


def _triples(words: Words, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where three words stand whose pairs both recur in the corpus, and their hash."""
    at = np.flatnonzero(inside_text(words, 3))
    at = at[(pairs[at] > 1) & (pairs[at + 1] > 1)]
    return at, window_hashes(words.hashes, 3)[at]


def _sent(block: pa.Table, hashes: np.ndarray, copies: np.ndarray, partitions: int, first: int = 0) -> pa.Table:
    """Sorted n-grams, in one row for each counting partition; partitions are numbered from ``first``."""
    bounds = np.array([(i << 64) // partitions for i in range(1, partitions)], np.uint64)
    cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
    filled = [i for i in range(partitions) if cuts[i] < cuts[i + 1]]
    steps = [np.diff(hashes[cuts[i]:cuts[i + 1]], prepend=np.uint64(0)) for i in filled]
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(filled), pa.int64()),
                     "part": pa.array([first + i for i in filled], pa.int64()), "hashes": pa.array(map(_packed, steps), pa.binary()),
                     "copies": pa.array([_packed(copies[cuts[i]:cuts[i + 1]]) for i in filled], pa.binary())})


def _counted(sent: pa.Table) -> pa.Table:
    """Counts over all blocks, for each block in the order of its own n-grams."""
    hashes = [np.cumsum(_unpacked(row.as_py()), dtype=np.uint64) for row in sent["hashes"]]
    copies = np.concatenate([_unpacked(row.as_py()) for row in sent["copies"]])
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    fresh = np.append(True, np.diff(every[order]) != 0)
    totals = np.empty(len(every), np.uint64)
    totals[order] = np.add.reduceat(copies[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    return pa.table({"block": sent["block"], "part": sent["part"],
                     "totals": pa.array(map(_packed, np.split(totals, ends)), pa.binary())})


def _totals(counts: pa.Table) -> np.ndarray:
    rows = [_unpacked(row.as_py()) for row in counts.sort_by("part")["totals"]]
    return np.concatenate([np.zeros(0, np.uint64), *rows]).astype(np.int64)


def _scores(block: pa.Table, counts: pa.Table, partitions: int) -> pa.Table:
    words = _words(block["text"])
    short = _totals(counts.filter(pc.field("part") < partitions))
    single, pairs = _short_counts(words, short)
    likelihood = np.log(single / short[0])

    def improve(first: np.ndarray, length: int, found: np.ndarray, before: np.ndarray) -> None:
        """Words that follow others which they follow elsewhere too score by that, all others back off."""
        last = np.flatnonzero(inside_text(words, length)) + length - 1
        better = np.full(len(likelihood), np.nan)
        better[first + length - 1] = np.where(found > 1, np.log(found / before[first]), np.nan)
        likelihood[last] = np.where(np.isnan(better[last]), np.log(BACKOFF) + likelihood[last], better[last])

    first = np.flatnonzero(pairs)
    improve(first, 2, pairs[first], single)
    first, triples = _triples(words, pairs)
    found = _totals(counts.filter(pc.field("part") >= partitions))[np.unique(triples, return_inverse=True)[1]]
    improve(first, 3, found, pairs)
    sums = np.append(0.0, np.cumsum(likelihood))[words.starts]
    size = np.diff(words.starts)
    mean = np.divide(np.diff(sums), size, out=np.zeros(len(size)), where=size > 0)
    return pa.table({"doc_id": block["doc_id"], "n_words": size,
                     "log_likelihood": pa.array(mean, mask=size == 0)})


def score_fluency(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_likelihood``, the mean natural logarithm per word.

    A word after two others scores count(three words) / count(first two). Where the corpus has
    the three words only once, which is the place being scored, they tell nothing, and the word
    scores 0.4 times what it does after one word; that backs off to count(word) / all words in
    the same way. The first words of a text have fewer words before them and lose nothing by it.
    Texts without words have no likelihood (null). All documents count, copies included; other
    columns are ignored.
    """
    # as many counting partitions as blocks, so both stay equally small
    size = block_count(docs, BLOCK_BYTES)
    blocks = in_blocks(docs, count=size)
    kind = dict(docs.dtypes)["doc_id"]
    sent, counted = "block bigint, part bigint, hashes binary, copies binary", "block bigint, part bigint, totals binary"

    def send_short(block: pa.Table) -> pa.Table:
        return _sent(block, *_short(_words(block["text"])), size)

    def send_triples(block: pa.Table, counts: pa.Table) -> pa.Table:
        words = _words(block["text"])
        triples = _triples(words, _short_counts(words, _totals(counts))[1])[1]
        return _sent(block, *np.unique(triples, return_counts=True), size, first=size)

    short = blocks.groupBy("block").applyInArrow(send_short, sent).groupBy("part").applyInArrow(_counted, counted)
    triples = (blocks.groupBy("block").cogroup(short.groupBy("block")).applyInArrow(send_triples, sent)
               .groupBy("part").applyInArrow(_counted, counted))
    return (blocks.groupBy("block").cogroup(short.union(triples).groupBy("block"))
            .applyInArrow(lambda block, counts: _scores(block, counts, size), f"doc_id {kind}, n_words bigint, log_likelihood double"))


def fluency_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under the counts of the whole corpus."""
    return score_fluency(documents(spark, tables_dir))
