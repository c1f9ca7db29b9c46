"""Which tokens of two tokenizers stand for the same stretch of text, and how often over a corpus.

A byte-level tokenizer and a SentencePiece model encode the same text. The character spans that
both libraries report give the coarse cuts, where tokens of both end. Characters that either
splits into bytes are refined with the bytes that their tokens decode to. Between two cuts lies
a group, and every token of one side is linked to every token of the other.

No token of either reaches over the start of white space, so words met before are looked up.
Links are counted per block of documents, summed over all blocks and joined back to each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetlake.llm.blocks import documents, in_blocks
from sheetlake.llm.words import small_parts

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 16_000_000
PART_BYTES = 2_000_000
_CHUNK_CHARACTERS = 200_000
_MEMO_WORDS = 350_000
#: White space opened by a blank or line break, and all up to where such white space opens again.
_WORD = re.compile(r"[ \n]\s*+(?:\S++[^\S \n]\s*+)*+\S*+")
_START = " x"
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# Byte-level vocabularies write printable bytes as themselves and all others as the characters from 256 on.
_PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))
BYTE_OF_SIGN = ({chr(b): b for b in _PRINTABLE}
                | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)})


class Aligned(NamedTuple):
    """Words and their groups of tokens; the links of word i are from link_starts[i] to link_starts[i + 1]."""

    sizes: np.ndarray  # for each word: tokens of the first, of the second, groups, links; -1: not reproduced
    text: list[str]  # token numbers of all groups
    link_starts: np.ndarray
    links: np.ndarray  # first token number << 32 | second
    copies: np.ndarray  # how often the word holds the link


def _fill(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of stretches that begin at ``starts`` and have the given sizes."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Aligner:
    """Aligns words; each begins with white space, as the words of one text with a blank before it do."""

    def __init__(self, tokenizer: str, model: bytes):
        self.first = Tokenizer.from_str(tokenizer)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.first_token = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab(with_added_tokens=False).items():
            self.first_token[i] = bytes(map(BYTE_OF_SIGN.__getitem__, token))
        self.first_size = np.array([len(t) for t in self.first_token])
        self.second_token = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(pieces)]
        self.second_size = np.array([len(t) for t in self.second_token])
        self.splits = not any(re.search("[^▁]▁|\n", piece) for piece in pieces)

    def words(self, text: str) -> list[str]:
        text = " " + text
        return _WORD.findall(text) if self.splits else [text]

    def align(self, words: list[str]) -> Aligned:
        """Align distinct words, many in one call of each library."""
        parts: list[tuple[list[int], Aligned]] = []
        ends_open = [i for i, word in enumerate(words) if word[-1].isspace()]
        open_words = set(ends_open)
        batch, size = [], 0
        for i, word in enumerate(words):
            if i not in open_words:
                batch.append(i)
                size += len(word)
                if size >= _CHUNK_CHARACTERS:
                    parts += self._aligned(batch, words)
                    batch, size = [], 0
        if batch:
            parts += self._aligned(batch, words)
        for i in ends_open:  # white space at the end of a text is encoded otherwise than before a word
            parts += self._aligned([i], words)
        return _in_order(parts, len(words))

    def _aligned(self, batch: list[int], words: list[str]) -> list[tuple[list[int], Aligned]]:
        text = _START + "".join([words[i] for i in batch])
        encoding = self.first.encode(text, add_special_tokens=False)
        mapping = self.second.encode(text[1:], return_type="offset_mapping")
        a, b = np.array(encoding.ids, np.int64), np.array(mapping["ids"], np.int64)
        data = text.encode()
        if (b"".join(map(self.first_token.__getitem__, encoding.ids)) != data
                or b"".join(map(self.second_token.__getitem__, mapping["ids"])) != data):
            if len(batch) == 1:
                none = np.zeros(0, np.int64)
                return [(batch, Aligned(np.full((1, 4), -1), [""], np.zeros(2, np.int64), none, none))]
            half = len(batch) // 2
            return self._aligned(batch[:half], words) + self._aligned(batch[half:], words)
        a_span = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        b_span = np.fromiter(chain.from_iterable(mapping["offsets"]), np.int64, 2 * len(b)).reshape(-1, 2) + 1
        # a token ends with a character unless the next one holds the rest of its bytes
        a_whole = np.append(a_span[1:, 0] >= a_span[:-1, 1], True)
        b_whole = b_span[:, 1] > b_span[:, 0]
        at_a, at_b = np.flatnonzero(a_whole), np.flatnonzero(b_whole)
        _, i, j = np.intersect1d(a_span[at_a, 1], b_span[at_b, 1], assume_unique=True, return_indices=True)
        a_ends, b_ends = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        in_a, in_b = np.flatnonzero(~a_whole), np.flatnonzero(~b_whole)
        _, k, m = np.intersect1d(a_ends[in_a], b_ends[in_b], assume_unique=True, return_indices=True)
        a_cuts, b_cuts = np.sort(np.append(at_a[i], in_a[k])) + 1, np.sort(np.append(at_b[j], in_b[m])) + 1
        word_ends = np.cumsum([len(_START)] + [len(words[i].encode()) for i in batch])
        return [(batch, self._grouped(a, b, a_cuts, b_cuts, np.searchsorted(a_ends[a_cuts - 1], word_ends) + 1))]

    def _grouped(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray,
                 word_cuts: np.ndarray) -> Aligned:
        """Groups end before the tokens a_cuts and b_cuts; words end before the groups word_cuts."""
        first = word_cuts[0]  # the groups before belong to the start that was added
        n_a, n_b = np.diff(a_cuts)[first - 1:], np.diff(b_cuts)[first - 1:]
        groups = np.diff(word_cuts)
        word = np.repeat(np.arange(len(groups)), groups)
        total = lambda values: np.bincount(word, values, len(groups)).astype(np.int64)
        sizes = np.stack([total(n_a), total(n_b), groups, total(n_a * n_b)], 1)

        # all tokens, group by group, the first tokenizer's before the second's
        order = np.argsort(np.append(np.repeat(np.arange(len(n_a)) * 2, n_a), np.repeat(np.arange(len(n_b)) * 2 + 1, n_b)),
                           kind="stable")
        ids = np.append(a[a_cuts[first - 1]:a_cuts[-1]], b[b_cuts[first - 1]:b_cuts[-1]])[order]
        sign = np.zeros(len(ids), np.int64)
        group_ends = np.cumsum(n_a + n_b)
        sign[group_ends - n_b - 1] = 1
        sign[group_ends - 1] = 2
        sign[group_ends[np.cumsum(groups) - 1] - 1] = 3
        text = "".join(chain.from_iterable(zip(map(str, ids.tolist()), map(",|;\n".__getitem__, sign.tolist()))))

        # distinct tokens of each group and side first, so that long groups stay small
        a_group, a_id, a_copies = _distinct(np.repeat(np.arange(len(n_a)), n_a), a[a_cuts[first - 1]:a_cuts[-1]])
        b_group, b_id, b_copies = _distinct(np.repeat(np.arange(len(n_b)), n_b), b[b_cuts[first - 1]:b_cuts[-1]])
        kinds = np.bincount(b_group, minlength=len(n_b))
        partners = _fill((np.cumsum(kinds) - kinds)[a_group], kinds[a_group])
        copies = np.repeat(a_copies, kinds[a_group]) * b_copies[partners]
        link = np.repeat(a_id, kinds[a_group]) << 32 | b_id[partners]
        of_word = word[np.repeat(a_group, kinds[a_group])]
        order = np.lexsort((link, of_word))
        of_word, link, copies = of_word[order], link[order], copies[order]
        fresh = np.flatnonzero(np.append(True, (np.diff(of_word) != 0) | (np.diff(link) != 0)))
        return Aligned(sizes, text.split("\n")[:-1], np.searchsorted(of_word[fresh], np.arange(len(groups) + 1)),
                       link[fresh], np.add.reduceat(copies, fresh))


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, copies = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, copies


def _in_order(parts: list[tuple[list[int], Aligned]], count: int) -> Aligned:
    """One table of all words, in the order of their numbers."""
    if not parts:
        return NOTHING
    numbers = np.concatenate([batch for batch, _ in parts])
    place = np.empty(count, np.int64)
    place[numbers] = np.arange(count)
    found = [aligned for _, aligned in parts]
    n_links = np.concatenate([np.diff(x.link_starts) for x in found])
    order = _fill((np.cumsum(n_links) - n_links)[place], n_links[place])
    text = list(chain.from_iterable(x.text for x in found))
    return Aligned(np.concatenate([x.sizes for x in found])[place], [text[i] for i in place.tolist()],
                   np.append(0, np.cumsum(n_links[place])), np.concatenate([x.links for x in found])[order],
                   np.concatenate([x.copies for x in found])[order])


NOTHING = Aligned(np.zeros((0, 4), np.int64), [], np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))


class _Numbers(dict):
    """Numbers keys from 0 in the order they are first met."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Lexicon:
    """Words met so far, by number, with their groups."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.numbers, self.known = _Numbers(), NOTHING

    def read(self, texts: pa.Array) -> list[np.ndarray]:
        """The word numbers of every text; a text that either tokenizer does not give back has none."""
        if len(self.numbers) > _MEMO_WORDS:
            self.numbers, self.known = _Numbers(), NOTHING
        found = [np.array(list(map(self.numbers.__getitem__, self.aligner.words(text))) if text else [], np.int64)
                 for text in (value.as_py() for value in texts)]
        old, new = self.known, self.aligner.align(list(islice(self.numbers, len(self.known.text), None)))
        self.known = Aligned(np.concatenate([old.sizes, new.sizes]), old.text + new.text,
                             np.append(old.link_starts, new.link_starts[1:] + len(old.links)),
                             np.append(old.links, new.links), np.append(old.copies, new.copies))
        lost = self.known.sizes[:, 0] < 0
        return [words[:0] if lost[words].any() else words for words in found] if lost.any() else found

    def links(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct links of a text, in order, and how often it holds each."""
        words, times = np.unique(words, return_counts=True)
        starts = self.known.link_starts[words]
        sizes = self.known.link_starts[words + 1] - starts
        at = _fill(starts, sizes)
        links, place = np.unique(self.known.links[at], return_inverse=True)
        return links, np.bincount(place, self.known.copies[at] * np.repeat(times, sizes), len(links)).astype(np.int64)


@lru_cache(1)
def _lexicon(tokenizer: str, model: bytes) -> Lexicon:
    """Kept for the next task of the same worker."""
    return Lexicon(Aligner(tokenizer, model))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(arrays))


def _link_counts(block: pa.Table) -> pa.Table:
    """How many documents of a block hold each link."""
    links, docs = np.unique(block["links"].combine_chunks().flatten().to_numpy(), return_counts=True)
    return pa.table({"block": np.full(len(links), block["block"][0].as_py()), "a": (links >> 32).astype(np.int32),
                     "b": links.astype(np.int32), "docs": docs})


def _link_sums(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Best links and summed counts of every document, from the counts over all documents."""
    keys = counts["a"].to_numpy().astype(np.int64) << 32 | counts["b"].to_numpy()
    order = np.argsort(keys)
    links, copies = (block[name].combine_chunks() for name in ("links", "copies"))
    at, copies = order[np.searchsorted(keys[order], links.flatten().to_numpy())], copies.flatten().to_numpy()
    text = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
    sums = {}
    for name, values in (("n_best", counts["best"].to_numpy()), ("count_sum", counts["docs"].to_numpy())):
        sums[name] = np.zeros(len(links), np.int64)
        np.add.at(sums[name], text, copies * values[at])
    return pa.table({name: sums[name] if name in sums else block[name] for name in ("doc_id", *COUNTS, "groups")})


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str,
                 keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Groups of tokens in every document, and how common their links are over all documents.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of the byte-level tokenizer and of the
    SentencePiece model), ``n_groups``, ``n_links``, ``n_best`` (links that are the most common
    one of their first token over all documents, ties included), ``count_sum`` (for every link,
    how many documents hold it, summed) and ``groups``, the token numbers written as
    ``a1,a2|b1;a3|b2,b3``. That text is longer than the document; ``keep`` turns it into what
    is needed of it, a digest for example, before documents are shuffled.

    The first tokenizer reads a text with a blank before it, as the second adds one itself. Null
    and empty texts, and texts that decoding either encoding does not give back, have zeros and
    empty groups. Rows that repeat an id count as documents of their own; other columns are
    ignored. Both tokenizers' files, two megabytes, go to every executor.
    """
    with open(tokenizer_path, encoding="utf-8") as file, open(model_path, "rb") as other:
        files = docs.sparkSession.sparkContext.broadcast((file.read(), other.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _lexicon(*files.value)
        for batch in batches:
            row = 0
            for part in small_parts(batch["text"], PART_BYTES):
                texts = lexicon.read(part)
                sizes = np.array([lexicon.known.sizes[words].sum(0) for words in texts])
                links = [lexicon.links(words) for words in texts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, len(part)), "block": batch["block"].slice(row, len(part)),
                    **{name: sizes[:, i] for i, name in enumerate(COUNTS[:4])},
                    "groups": [";".join(map(lexicon.known.text.__getitem__, words.tolist())) for words in texts],
                    "links": _lists([link for link, _ in links]), "copies": _lists([times for _, times in links])})
                row += len(part)

    kind = dict(docs.dtypes)["doc_id"]
    sizes = ", ".join(f"{name} bigint" for name in COUNTS[:4])
    aligned = (in_blocks(docs, BLOCK_BYTES)
               .mapInArrow(align, f"doc_id {kind}, block bigint, {sizes}, groups string, links array<bigint>, copies array<bigint>")
               .withColumn("groups", keep(F.col("groups"))))
    kept = dict(aligned.dtypes)["groups"]
    counted = (aligned.groupBy("block").applyInArrow(_link_counts, "block bigint, a int, b int, docs bigint")
               .withColumn("docs", F.sum("docs").over(Window.partitionBy("a", "b"))))
    # at most one row for every token of the vocabulary; reading "block" too lets both branches share one exchange
    most = counted.groupBy("a").agg(F.max("docs").alias("most"), F.count("block").alias("blocks")).where("blocks > 0")
    known = (counted.join(F.broadcast(most), "a")
             .select("block", "a", "b", "docs", (F.col("docs") == F.col("most")).cast("bigint").alias("best")))
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _link_sums, f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in COUNTS) + f", groups {kept}")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's groups and links, and the digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(documents(spark, tables_dir), os.path.join(folder, BYTE_TOKENIZER_FILE),
                         os.path.join(folder, PIECE_MODEL_FILE),
                         keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.withColumnRenamed("groups", "groups_sha256")
