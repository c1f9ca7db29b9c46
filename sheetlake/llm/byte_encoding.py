"""Exact byte-level encoding with a table of merge ranks by dynamic programming, and decoding.

Every prefix of a piece of text has one valid encoding, and so one valid last token: the one
that ends there and that merging keeps apart from the last token of the prefix before it. So
one token number for every byte stands for the encodings of all prefixes. Bytes appended later
extend the table, and an edit changes it from the edited place on only.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^{space}{letters}{numbers}]+|{white}+(?!{solid})|{white}+"""
#: A split depends on the text up to this many characters behind its end.
LOOK_AHEAD = 2
_MEMO_WORDS = 400_000
_MEMO_PAIRS = 1_000_000
_LONGEST_MEMO = 64


def _ranges(pattern: str, characters: str) -> str:
    """The characters that the tokenizer library matches with ``pattern``, as ranges of a character class."""
    single = tiktoken.Encoding("bytes", pat_str=pattern, special_tokens={},
                               mergeable_ranks={bytes([i]): i for i in range(256)})
    codes = np.array([ord(c) for c in bytes(single.encode_ordinary(characters)).decode()])
    if not len(codes):
        return ""
    breaks = np.flatnonzero(np.diff(codes) > 1)
    firsts, lasts = codes[np.append(0, breaks + 1)], codes[np.append(breaks, len(codes) - 1)]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts.tolist(), lasts.tolist()))


@lru_cache(1)
def split_patterns() -> tuple[re.Pattern, re.Pattern]:
    """The split pattern for texts within the basic plane, which is faster, and for all texts.

    Letters, numbers and spaces are those of the tokenizer library, whatever Unicode version
    Python has.
    """
    found = []
    for last in (0x10000, 0x110000):
        characters = "".join(map(chr, chain(range(0xD800), range(0xE000, last))))
        letters, numbers, space = (_ranges(p, characters) for p in (r"\p{L}", r"\p{N}", r"\s"))
        found.append(re.compile(SPLIT.format(
            letter=f"[{letters}]", number=f"[{numbers}]", white=f"[{space}]", solid=f"[^{space}]",
            letters=letters, numbers=numbers, space=space)))
    return found[0], found[1]


_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded apart."""
    return split_patterns()[_BEYOND_BASIC_PLANE.search(text) is not None].findall(text)


class ByteEncoder:
    """Encodes texts as the library does with the same ranks, without special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.pairs = _Pairs(self)
        self.words = _Words(self)

    def merged(self, data: bytes) -> list[int]:
        """Merge neighbours, the lowest rank first and the leftmost of equals, until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        none = len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def encode(self, text: str) -> list[int]:
        ids = list(chain.from_iterable(map(self.words.__getitem__, split(text))))
        if len(self.words) > _MEMO_WORDS:
            self.words.clear()
        if len(self.pairs) > _MEMO_PAIRS:
            self.pairs.clear()
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, encoder: ByteEncoder, data: bytes = b""):
        self.encoder, self.text = encoder, ""
        self.last: list[int | None] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Extend the table; what stands in it stays right."""
        begin, last, fits = len(self.last), self.last, self.encoder.pairs
        self.text += data.decode("latin-1")
        last.extend([None] * len(data))
        for end, (rank, size) in self.encoder.automaton.iter(self.text, max(0, begin - self.encoder.longest + 1)):
            if end >= begin and last[end] is None:
                before = last[end - size] if end >= size else None
                if fits[before, rank]:
                    last[end] = rank

    def cut(self, size: int) -> None:
        """Forget all but the first ``size`` bytes."""
        self.text = self.text[:size]
        del self.last[size:]

    def tokens(self) -> list[int]:
        """The encoding of the whole piece, read off from its end."""
        found, at = [], len(self.last)
        while at:
            found.append(self.last[at - 1])
            at -= len(self.encoder.token[found[-1]])
        return found[::-1]


class EditableText:
    """A text and its encoding, kept right under edits by encoding only what they can change."""

    def __init__(self, encoder: ByteEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.ends: list[int] = []
        self.pieces: list[tuple[int, ...]] = []
        self.replace(0, 0, text)

    def replace(self, start: int, stop: int, new: str) -> int:
        """Put ``new`` in the place of the characters from ``start`` to ``stop``; returns how many pieces were encoded."""
        keep = bisect_right(self.ends, start - LOOK_AHEAD)
        at = self.ends[keep - 1] if keep else 0
        self.text = self.text[:start] + new + self.text[stop:]
        shift, settled = len(new) - (stop - start), start + len(new)
        old = {end + shift: i for i, end in enumerate(self.ends) if end >= stop}
        ends, pieces, rest = [], [], len(self.ends)
        pattern = split_patterns()[1]
        while at < len(self.text):
            found = pattern.match(self.text, at)
            at = found.end()
            ends.append(at)
            pieces.append(self.encoder.words[found[0]])
            if at >= settled and at in old:
                rest = old[at] + 1
                break
        self.ends[keep:] = ends + [end + shift for end in self.ends[rest:]]
        self.pieces[keep:] = pieces + self.pieces[rest:]
        return len(pieces)

    def ids(self) -> list[int]:
        return list(chain.from_iterable(self.pieces))


class _Pairs(dict):
    """Whether merging keeps two neighbouring tokens as they are; None: no token before."""

    def __init__(self, encoder: ByteEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: tuple[int | None, int]) -> bool:
        whole = [rank for rank in pair if rank is not None]
        self[pair] = fits = self.encoder.merged(self.encoder.decode(whole)) == whole
        return fits


class _Words(dict):
    """Token numbers of pieces of text; a piece that is a token as a whole stays one."""

    def __init__(self, encoder: ByteEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        whole = self.encoder.ranks.get(data)
        ids = tuple(PrefixTable(self.encoder, data).tokens()) if whole is None else (whole,)
        if len(word) <= _LONGEST_MEMO:
            self[word] = ids
        return ids


@lru_cache(1)
def encoder_of(ranks: bytes) -> ByteEncoder:
    """The encoder of a rank file, kept for the next task of the same worker."""
    return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (binary) for the whole ``text`` of every row.

    Special tokens in a text are ordinary text. A null text counts as empty: no ids, and no
    bytes. All other columns are kept; columns of the two new names are replaced. The rank
    file, one megabyte, is read once and sent to every executor.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(ranks.value)
        for texts in batches:
            ids, sizes, decoded = [np.empty(0, np.int32)], [0], []
            for text in texts:
                found = encoder.encode(text.as_py() or "")
                ids.append(np.array(found, np.int32))
                sizes.append(len(found))
                decoded.append(encoder.decode(found))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), np.concatenate(ids))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    columns = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    return (docs.select(*columns, encode("text").alias("_encoded"))
            .select(*columns, F.col("_encoded.ids").alias("token_ids"), F.col("_encoded.decoded").alias("decoded")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(documents(spark, tables_dir).select("doc_id", "text"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
