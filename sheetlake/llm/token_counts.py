"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections apart gives other tokens at their edges than the model will see. So each
text is encoded once, and its tokens' spans are joined to the spans of its sections. A token
that crosses a boundary counts for the section in which it starts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from sheetlake.llm.blocks import documents
from sheetlake.llm.byte_encoding import encoder_of

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The library gives up on much longer runs of white space; texts with such runs are encoded here.
LONG_BLANKS = re.compile(r"\s{1000}")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def section_spans(text: bytes) -> np.ndarray:
    """Start of each line; the line break belongs to the line that it ends."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]])


def attribute(token_sizes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that start in each section, and how many of them end in a later one."""
    ends = np.cumsum(token_sizes)
    section = np.searchsorted(starts, ends - token_sizes, "right") - 1
    crossing = ends > np.append(starts[1:], size)[section]
    return (np.bincount(section, minlength=len(starts)),
            np.bincount(section[crossing], minlength=len(starts)))


def count_section_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document and line: ``doc_id``, ``section`` (from 0), ``n_tokens``, ``n_crossing``.

    ``n_crossing`` of a line's tokens reach into the next line. A document's counts add up to
    the tokens of its whole text. A null or empty text is one section without tokens. The
    rank file, one megabyte, is read once and sent to every executor.
    """
    with open(ranks_path, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = dict(docs.dtypes)["doc_id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            rows, sections, tokens, crossing = [], [], [], []
            for row, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                data = text.encode()
                starts = section_spans(data)
                encode = encoder_of(lines.value).encode if LONG_BLANKS.search(text) else encoding.encode_ordinary
                found = attribute(sizes[np.asarray(encode(text), np.int64)], starts, len(data))
                rows.append(np.full(len(starts), row))
                sections.append(np.arange(len(starts)))
                tokens.append(found[0])
                crossing.append(found[1])
            if rows:
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(np.concatenate(rows))),
                    "section": np.concatenate(sections), "n_tokens": np.concatenate(tokens),
                    "n_crossing": np.concatenate(crossing)})

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, section bigint, n_tokens bigint, n_crossing bigint")


def section_tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
