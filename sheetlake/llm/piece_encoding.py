"""Exact encoding with a merge-type SentencePiece model by backtracking, and decoding.

A sequence of pieces is the model's encoding exactly when every two neighbours are what
merging their joined text gives back. So the encoder takes the longest piece that starts at
a position, checks it against the piece before, and steps back where nothing fits; positions
from which no encoding continues are marked in a bitfield and never tried again. Two
characters that stand side by side in no piece are never merged, so texts are cut there,
before most spaces and signs, and parts met before are looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_MEMO_WORDS = 500_000
_MEMO_PAIRS = 1_000_000
_LONGEST_MEMO = 64
_NO_PIECE = float("-inf")


class PieceEncoder:
    """Encodes texts as the library does for a merge-type model with byte fallback."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(library.get_piece_size())
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.score = {library.id_to_piece(i): library.get_score(i) for i in plain}
        self.ids = {library.id_to_piece(i): (i,) for i in plain}
        self.known = set("".join(self.score))
        for char in self.known - self.ids.keys():
            self.ids[char] = self.bytes_of(char)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter: dict[str, str | None] = {}
        for piece in self.ids:
            prefixes = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((p for p in prefixes if p in self.ids), None)
        self.joins = {piece[i:i + 2] for piece in self.score for i in range(len(piece) - 1)}
        self.lines_apart = "\n" not in self.known and all(
            join[1] != SPACE or join[0] == SPACE for join in self.joins)
        self.pairs = _Pairs(self)
        self.parts = _Parts(self)
        self.words = _Words(self)

    def bytes_of(self, char: str) -> tuple[int, ...]:
        return tuple(self.library.piece_to_id(f"<0x{b:02X}>") for b in char.encode())

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best score first and the leftmost of equals, until none is left."""
        parts, score = list(text), self.score.get
        scores = [score(a + b, _NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores:
            best = max(scores)
            if best == _NO_PIECE:
                break
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], _NO_PIECE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], _NO_PIECE)
        return parts

    def pieces(self, text: str) -> list[str]:
        """Encode a text whose characters all occur in pieces."""
        size = len(text)
        longest: list[str | None] = [None] * (size + 1)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece
        fits, shorter = self.pairs, self.shorter
        if len(fits) > _MEMO_PAIRS:
            fits.clear()
        failed, found, at, before, piece = 0, [], 0, None, longest[0]
        while at < size:
            while piece is not None and (failed and failed >> (at + len(piece)) & 1 or not fits[before, piece]):
                piece = shorter[piece]
            if piece is None:
                failed |= 1 << at
                at -= len(before)
                piece = shorter[found.pop()]
                before = found[-1] if found else None
            else:
                found.append(piece)
                at += len(piece)
                before, piece = piece, longest[at]
        return found

    def cut(self, text: str) -> list[int]:
        """Encode a text part by part, cut wherever no piece joins two characters."""
        joins, start, ids = self.joins, 0, []
        for at in range(1, len(text)):
            if text[at - 1:at + 1] not in joins:
                ids.extend(self.parts[text[start:at]])
                start = at
        if text:
            ids.extend(self.parts[text[start:]])
        return ids

    def encode(self, text: str) -> list[int]:
        text = self.library.normalize(text)
        words = text.replace("\n", SPACE + "\n").split(SPACE)
        if self.lines_apart and not words[0] and "" not in words[1:]:
            ids = list(chain.from_iterable(map(self.words.__getitem__, words[1:])))
        else:
            ids = self.cut(text)
        if len(self.words) > _MEMO_WORDS:
            self.words.clear()
            self.parts.clear()
        return ids

class _Pairs(dict):
    """Whether merging the joined text of two neighbours gives the two back; None: no piece before."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: tuple[str | None, str]) -> bool:
        whole = [piece for piece in pair if piece is not None]
        self[pair] = fits = self.encoder.merged("".join(whole)) == whole
        return fits


class _Parts(dict):
    """Ids of parts that merging never joins with their neighbours."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, part: str) -> tuple[int, ...]:
        encoder = self.encoder
        if part in encoder.known or len(part) > 1:
            ids = tuple(chain.from_iterable(map(encoder.ids.__getitem__, encoder.pieces(part))))
        else:
            ids = encoder.bytes_of(part)
        if len(part) <= _LONGEST_MEMO:
            self[part] = ids
        return ids


class _Words(dict):
    """Ids of words with the space, or the line break, before them."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.encoder.cut(word if word[0] == "\n" else SPACE + word))
        if len(word) <= _LONGEST_MEMO:
            self[word] = ids
        return ids


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids`` (array of int) and ``decoded`` (string) for the whole ``text`` of every row.

    No begin or end ids are added and nothing is sampled. A null text counts as empty: no
    ids, and an empty decoded text. All other columns are kept; columns of the two new names
    are replaced. The model, half a megabyte, is read once and sent to every executor.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model.value)
        for texts in batches:
            ids, sizes, decoded = [np.empty(0, np.int32)], [0], []
            for text in texts:
                found = encoder.encode(text.as_py() or "")
                ids.append(np.array(found, np.int32))
                sizes.append(len(found))
                decoded.append(encoder.library.decode(found) if found else "")
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), np.concatenate(ids))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    columns = [c for c in docs.columns if c not in ("piece_ids", "decoded")]
    return (docs.select(*columns, encode("text").alias("_encoded"))
            .select(*columns, F.col("_encoded.ids").alias("piece_ids"), F.col("_encoded.decoded").alias("decoded")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_texts(documents(spark, tables_dir).select("doc_id", "text"), path)
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
