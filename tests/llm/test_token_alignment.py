"""Aligned tokens against groups made from the bytes of every token of whole texts."""

import os
import random
from collections import defaultdict

import sentencepiece
from tokenizers import Tokenizer

from sheetlake.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = (f"{FOLDER}/{token_alignment.BYTE_TOKENIZER_FILE}", f"{FOLDER}/{token_alignment.PIECE_MODEL_FILE}")


def _brute_force(texts):
    """Groups of every text, cut wherever tokens of both sides end, and the measures made from them."""
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    groups = []
    for text in texts:
        a = [(i, bytes(map(token_alignment.BYTE_OF_SIGN.get, first.id_to_token(i))))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            groups.append([])
            continue
        ends = []
        for side in (a, b):
            at, found = 0, {}
            for n, (_, token) in enumerate(side, 1):
                at += len(token)
                found[at] = n
            ends.append(found)
        found, was = [], (0, 0)
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            to = ends[0][cut], ends[1][cut]
            found.append(([i for i, _ in a[was[0]:to[0]]], [i for i, _ in b[was[1]:to[1]]]))
            was = to
        groups.append(found)
    links = [[(a, b) for left, right in found for a in left for b in right] for found in groups]
    docs, most = defaultdict(int), defaultdict(int)
    for found in links:
        for link in set(found):
            docs[link] += 1
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    return [(sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(own),
             sum(docs[link] == most[link[0]] for link in own), sum(docs[link] for link in own),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found))
            for found, own in zip(groups, links)]


def test_alignment_matches_brute_force(spark, monkeypatch):
    chance = random.Random(11)
    characters = "aabcdeehinost     '\n\n\té日本語🙂🤖ßñüж0123.,-<|>　\x1c\x85՘̀𠮷\r\x00"
    words = ["".join(chance.choices("abcdefghilmnorstué日", k=chance.randint(1, 12))) for _ in range(80)]
    texts = ["".join(chance.choices(characters, k=chance.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(chance.choices(words, k=chance.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "\n", "  x  ", "word ", "a▁b", "▁", "<|endoftext|> <s>", "a" * 3000, "🙂" * 500, "same text", "same text"]
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 4000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, groups string")
    rows = token_alignment.align_tokens(docs.repartition(3), *PATHS).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(texts)
    for i, want in enumerate(_brute_force(texts)):
        assert found[i] == want, texts[i]
    assert token_alignment.align_tokens(docs.limit(0), *PATHS).count() == 0
