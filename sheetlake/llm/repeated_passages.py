"""Removal of passages that already stand earlier in the corpus, found by doubling lengths.

Level one looks at windows of half the final length. Of the neighbouring half windows that
one full window holds, only the one with the least hash is looked up: copies of a window
choose the same one, so none is missed. A half window that stands alone in the corpus rules
out every window that chose it. The rest are extended to twice the length and looked up
again; longer repeats are covered by their windows of the final length, so the search ends
there.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents, in_blocks
from sheetlake.llm.words import Words, hash_words, inside_text, window_hashes

WINDOW_WORDS = 20


def _chosen_halves(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of half windows, the windows' positions, and each one's chosen half window."""
    halves = window_hashes(words.hashes, window // 2)
    at = np.flatnonzero(inside_text(words, window))
    if not len(at):
        return halves, at, at
    choice = sliding_window_view(halves, window - window // 2 + 1).argmin(axis=1)
    return halves, at, at + choice[at]


def _half_windows(window: int):
    def gather(block: pa.Table) -> pa.Table:
        halves, _, chosen = _chosen_halves(hash_words(block["text"]), window)
        hashes, copies = np.unique(halves[np.unique(chosen)], return_counts=True)
        return pa.table({"hash": hashes.view(np.int64), "copies": copies,
                         "block": np.full(len(hashes), block["block"][0].as_py())})
    return gather


def _by_id(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending")]) if len(block) else block


def _full_windows(window: int):
    def extend(block: pa.Table, repeated: pa.Table) -> pa.Table:
        block = _by_id(block)
        words = hash_words(block["text"])
        halves, at, chosen = _chosen_halves(words, window)
        known = repeated["hash"].to_numpy().view(np.uint64)
        at = at[np.isin(halves[chosen], known)]
        hashes, first = np.unique(window_hashes(words.hashes, window)[at], return_index=True)
        owner = block["doc_id"].take(pa.array(words.text_of_word()[at[first]]))
        number = np.full(len(hashes), block["block"][0].as_py() if len(block) else 0)
        return pa.table({"hash": hashes.view(np.int64), "doc_id": owner, "block": number})
    return extend


def _remove(window: int):
    def rewrite(block: pa.Table, earlier: pa.Table) -> pa.Table:
        block = _by_id(block)
        words = hash_words(block["text"])
        hashes, at = window_hashes(words.hashes, window), np.flatnonzero(inside_text(words, window))
        hashes = hashes[at]
        gone = np.ones(len(at), bool)
        gone[np.unique(hashes, return_index=True)[1]] = False
        gone |= np.isin(hashes, earlier["hash"].to_numpy().view(np.uint64))
        steps = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(steps, at[gone], 1)
        np.add.at(steps, at[gone] + window, -1)
        keep = np.cumsum(steps[:-1]) == 0
        kept, removed = [], []
        for text, start, end in zip(block["text"], words.starts[:-1], words.starts[1:]):
            mask = keep[start:end]
            kept.append(b" ".join(compress((text.as_py() or "").encode().split(), mask)).decode())
            removed.append(len(mask) - int(mask.sum()))
        return pa.table({"doc_id": block["doc_id"], "n_words": np.diff(words.starts),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})
    return rewrite


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word covered by a window of words that also starts earlier in the corpus.

    Earlier means in a document of smaller ``doc_id``, or sooner in the same document.
    Windows are judged on the input, not on what is left. Returns, per document, ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the kept words joined by one space.

    A null or empty text has no words and keeps an empty text. A row without ``doc_id``
    counts as the last one. Rows with one ``doc_id`` count in the order they come. Other
    columns are ignored. An empty table gives an empty result.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    blocks = in_blocks(docs)
    kind = dict(docs.dtypes)["doc_id"]
    by_hash = Window.partitionBy("hash")
    halves = (blocks.groupBy("block")
              .applyInArrow(_half_windows(window), "hash bigint, copies bigint, block bigint"))
    repeated = (halves.withColumn("copies", F.sum("copies").over(by_hash))
                .where("copies > 1").select("hash", "block"))
    windows = (blocks.groupBy("block").cogroup(repeated.groupBy("block"))
               .applyInArrow(_full_windows(window), f"hash bigint, doc_id {kind}, block bigint"))
    last = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    earlier = (windows.withColumn("own", last).withColumn("first", F.min("own").over(by_hash))
               .where("first < own").select("hash", "block"))
    return (blocks.groupBy("block").cogroup(earlier.groupBy("block"))
            .applyInArrow(_remove(window), f"doc_id {kind}, n_words bigint, n_removed bigint, kept string"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the 20-word passages that stand earlier: counts and a digest of the rest."""
    result = remove_repeated_passages(documents(spark, tables_dir))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
