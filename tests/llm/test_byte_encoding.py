"""Byte-level encoding against the tokenizer library, appended and edited texts included."""

import base64
import os
import random

import pytest
import tiktoken

from sheetlake.llm import byte_encoding, token_counts
from sheetlake.llm.byte_encoding import EditableText, PrefixTable

PATH = f"{os.environ['TOKENIZER_DIR']}/{byte_encoding.RANKS_FILE}"
CHARACTERS = "aabcdeehinost  '\n\té日本語🙂ßñü ж0123.,-<|>endoftext　\x1c\x85՘̀"


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, "rb") as file:
        return byte_encoding.encoder_of(file.read())


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts(count, seed):
    chance = random.Random(seed)
    return ["".join(chance.choices(CHARACTERS, k=chance.randint(0, 60))) for _ in range(count)]


def test_ids_and_decoded_bytes_equal_the_library(spark, library):
    texts = _texts(400, 1) + [None, "", " ", "a" * 30000, " \n" * 5000 + "x", "<|endoftext|>", "a\x00b"]
    rows = [(i, text, "old") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string, decoded string").repartition(3)
    encoded = byte_encoding.encode_texts(docs, PATH)
    assert encoded.columns == ["doc_id", "text", "token_ids", "decoded"]
    rows = encoded.collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert byte_encoding.encode_texts(docs.limit(0), PATH).count() == 0


def test_a_million_blanks_are_encoded(encoder):
    ids = encoder.encode(" " * 1_000_000 + "x")
    assert encoder.decode(ids) == b" " * 1_000_000 + b"x"


def test_appended_and_cut_tables_equal_tables_of_the_whole(encoder):
    chance = random.Random(2)
    for text in _texts(300, 3):
        data = text.replace(" ", "").encode()
        table, at = PrefixTable(encoder), 0
        while at < len(data):
            step = chance.randint(1, 9)
            table.append(data[at:at + step])
            at += step
            assert table.tokens() == encoder.merged(data[:at])
        table.cut(len(data) // 2)
        assert table.tokens() == encoder.merged(data[:len(data) // 2])


def test_edited_texts_are_encoded_near_the_edit_only(encoder):
    chance = random.Random(4)
    for text in _texts(500, 5):
        edited = EditableText(encoder, text)
        for _ in range(4):
            start = chance.randint(0, len(edited.text))
            stop = chance.randint(start, min(len(edited.text), start + 5))
            edited.replace(start, stop, "".join(chance.choices(CHARACTERS, k=chance.randint(0, 5))))
            assert edited.ids() == encoder.encode(edited.text)
    long = EditableText(encoder, "some words of a long text " * 1000)
    assert long.replace(13000, 13001, "new") < 10
