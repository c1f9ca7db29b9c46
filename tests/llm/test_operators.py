"""Corpus operators against brute force, exact round trips and held-out labels, on small invented rows."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sheetlake.llm import (decontamination, language_model, languages, near_duplicates, piece_encoding,
                           repeated_passages, secrets, token_counts, toxicity, vector_search)
from sheetlake.llm.words import hash_words, shingles
from tests.conftest import data_root

import pyarrow as pa

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD = re.compile("[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "é ß x", "a\x00b", "word " * 3000, "x" * 20000]


def _texts(seed=1, count=60):
    """Invented prose with exact copies, near copies, shared passages and odd rows."""
    chance = random.Random(seed)
    vocabulary = ["".join(chance.choices("abcdefghilmnorstu", k=chance.randint(2, 9))) for _ in range(400)]
    prose = lambda n: chance.choices(vocabulary, k=n)
    shared = prose(40)
    texts = [" ".join(prose(chance.randint(1, 300))) for _ in range(count)]
    texts += [" ".join(prose(30) + shared + prose(30)) for _ in range(8)]
    base = prose(200)
    for _ in range(12):
        copy = list(base)
        copy[chance.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    return texts + texts[:5] + ODD_TEXTS + ODD_TEXTS


def _docs(spark, texts):
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, block string").repartition(5)


def _empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string")


def test_repeated_passages_match_brute_force(spark):
    texts = _texts()
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(_docs(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        assert found[i].n_words == len(words)
        assert found[i].kept == " ".join(w for w, k in zip(words, keep) if k)
    assert repeated_passages.remove_repeated_passages(_empty(spark)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    texts = _texts(2)
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = _docs(spark, texts)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == dict(enumerate(label))
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert near_duplicates.near_duplicate_classes(_empty(spark)).count() == 0


def test_the_one_similar_pair_among_many_unlike_texts_of_a_group_is_found(spark, monkeypatch):
    # every text falls into the same groups, as pages made from one template can
    monkeypatch.setattr(near_duplicates, "_signed", F.udf(
        lambda text: (list(range(16)), max(1, len(set(zip(*(text.split()[i:] for i in range(5))))))),
        "struct<bands: array<bigint>, shingles: bigint>"))
    chance = random.Random(8)
    template = " ".join(f"menu{i}" for i in range(40))
    texts = [template + " " + " ".join(f"w{chance.randrange(10**6)}" for _ in range(60)) for _ in range(400)]
    texts[301] = texts[107] + " end"
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(_docs(spark, texts)).collect()}
    assert found == {i: 107 if i == 301 else i for i in range(400)}


def test_texts_that_differ_only_in_repeats_are_near_duplicates(spark):
    chance = random.Random(9)
    texts = []
    for _ in range(10):
        prose = " ".join(f"w{chance.randrange(10**6)}" for _ in range(300))
        texts += [prose + " back to top" * 3, prose + " back to top" * 100]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(_docs(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(20)}


def test_signatures_estimate_probability_jaccard():
    left, right = np.arange(300, dtype=np.uint64), np.arange(60, 360, dtype=np.uint64)
    agree = []
    for shift in range(40):
        hashes = np.concatenate([left, right]) * np.uint64(7919) + np.uint64(shift << 40)
        a, b = near_duplicates.prob_minhash(hashes, np.repeat([0, 1], 300), np.ones(600), 2)
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - 240 / 360) < 0.04


def test_piece_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/{piece_encoding.MODEL_FILE}")
    chance = random.Random(4)
    noise = ["".join(chance.choices("abthe in  ▁\n\té日🙂<s>=-09AZ", k=chance.randint(0, 60))) for _ in range(400)]
    texts = _texts(3, 10) + noise
    rows = piece_encoding.encode_texts(_docs(spark, texts), f"{TOKENIZERS}/{piece_encoding.MODEL_FILE}").collect()
    for row in rows:
        ids = library.encode(row.text or "")
        assert row.piece_ids == ids
        assert row.decoded == (library.decode(ids) if ids else "")


def test_vector_search_is_exact_with_ties_and_odd_vectors(spark):
    chance = np.random.default_rng(5)
    vectors = [(i, (chance.integers(-3, 4, 6) / 4).tolist()) for i in range(300)]
    odd = [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [float("inf")] + [0.0] * 5), (304, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    got = vector_search.nearest_by_inner_product(df, df.where("vec_id % 50 = 0"), index_rows=64).collect()
    whole = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    want = []
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(tuple(r) for r in got) == want
    assert vector_search.nearest_by_inner_product(df.limit(0), df.limit(0)).count() == 0


def test_secrets_match_the_patterns_and_are_hidden(spark):
    # made-up credentials, invented for this test
    texts = ["login password=hunter2hunter2 end", 'x API_KEY: "abc" y', "AKIA" + "Q7" * 8 + " AKIA12",
             "a" * 23 + " " + "0f" * 12, "token=" + "ab12" * 8, "say é🙂 secret = 'Zz9_xx'", None, "", "plain words only"]
    docs = _docs(spark, texts)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    patterns = (("assign", secrets.ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))
    for i, text in enumerate(texts):
        want = [(m.start(), n, m.end(), kind) for n, (kind, pattern, group, least) in enumerate(patterns)
                for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert [s for s in found[i] if s[0] != "random"] == [(k, a, b) for a, _, b, k in sorted(want)]
    hidden = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert hidden[0] == "login [secret] end" and hidden[4] == "[secret]" and hidden[6] is None
    assert hidden[8] == texts[8] and hidden[1] == texts[1]


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = "the quick brown fox jumps over the lazy dog near a quiet river bank today again".split()
    changed = ["word" if i in (4, 11) else w for i, w in enumerate(item)]
    texts = ["before it " + " ".join(item).upper() + " after", "so " + " ".join(changed), " ".join(item[:9]), None, "",
             "nothing to see here at all in this text of words"]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too short"), (9, None), (None, "x")],
                                      "item_id bigint, text string")
    docs = _docs(spark, texts)
    found = {(r.doc_id, r.item_id): (r.start, r.n_matched) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 7): (2, 16), (1, 7): (1, 14)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_parts_of_benchmark_items_and_shifted_words_are_found(spark):
    item = [f"w{i}" for i in range(50)]
    texts = ["so " + " ".join(item[25:]) + " end", " ".join(item[:25] + ["new"] + item[25:]),
             " ".join(item[:25] + item[26:]), " ".join(item[:10]) + " and nothing more of it"]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    found = {r.doc_id: r.n_matched for r in decontamination.benchmark_overlaps(_docs(spark, texts), benchmark).collect()}
    assert found == {0: 25, 1: 50, 2: 49}


def test_backoff_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    texts = _texts(6, 12)
    counts = Counter()
    split = [WORD.findall(text or "") for text in texts]
    for words in split:
        for n in (1, 2, 3):
            counts.update(zip(*(words[i:] for i in range(n))))
    total = sum(map(len, split))

    def score(words):
        if len(words) == 1:
            return counts[words] / total
        return counts[words] / counts[words[:-1]] if counts[words] > 1 else 0.4 * score(words[1:])

    rows = language_model.score_fluency(_docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split[row.doc_id]
        assert row.n_words == len(words)
        if words:
            want = np.mean([np.log(score(tuple(words[max(0, i - 2):i + 1]))) for i in range(len(words))])
            assert row.log_likelihood == pytest.approx(want)
        else:
            assert row.log_likelihood is None
    assert language_model.score_fluency(_empty(spark)).count() == 0


def test_section_tokens_add_up_to_the_whole_text(spark):
    texts = ["first line\nsecond  line\n\n\nlast", "one", "\n", None, "", "é🙂\n" * 20]
    path = f"{TOKENIZERS}/{token_counts.RANKS_FILE}"
    rows = token_counts.count_section_tokens(_docs(spark, texts), path).collect()
    import base64
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    encoding = tiktoken.Encoding("own", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(text or ""))
        assert len(own) == max(1, len((text or "").splitlines()))


def test_sections_of_a_million_line_breaks_are_counted(spark):
    path = f"{TOKENIZERS}/{token_counts.RANKS_FILE}"
    docs = _docs(spark, ["\n" * 1_000_000 + "end", " " * 1_000_000])
    counted = token_counts.count_section_tokens(docs, path).groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"))
    found = {r.doc_id: (r.n, r.tokens) for r in counted.collect()}
    # two breaks are one token, but the last break is encoded apart; every blank is a token
    assert found == {0: (1_000_001, 500_002), 1: (1, 1_000_000)}


@pytest.fixture(scope="module")
def corpus():
    return f"{data_root()}/sf0.01"


def test_held_out_toxicity(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxic_documents(spark, corpus).join(labels, "doc_id").where("held_out").collect()
    hits = [r.predicted for r in scored if r.toxic]
    assert sum(hits) / len(hits) > 0.7 and not any(r.predicted for r in scored if r.toxic == 0)
    odd = toxicity.score_toxicity(_docs(spark, ODD_TEXTS), labels.limit(0))
    assert {r.score for r in odd.collect()} == {0.0}


def test_toxicity_reads_long_runs_of_letters_to_their_end():
    class Model:
        def of(self, word):
            return 9.0 if "vile" in word else 0.0
    (late,), (none,) = toxicity.evidence(["calm_" * 20 + "vile", "calm_" * 20], Model(), {}, (3.0,))
    assert late > 0 == none


def test_toxicity_counts_every_word_in_every_language(spark):
    tables = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    known = docs.join(labels, "doc_id").where(toxicity.held_out("doc_id"))
    clean = [r.text for r in known.where("toxic = 0 and text is not null").orderBy("doc_id").limit(1000).collect()]
    long = spark.createDataFrame([(-1 - i, " ".join(clean[i::5]), "long") for i in range(5)], docs.schema)
    scored = toxicity.score_toxicity(docs.unionByName(long), labels).withColumn("hit", F.col("score") >= toxicity.REJECT_AT)
    assert not any(r.hit for r in scored.where("lang = 'long'").collect())
    rows = scored.join(known.select("doc_id", "toxic"), "doc_id").collect()
    assert np.mean([r.hit for r in rows if r.toxic == 0]) < 0.01
    assert np.mean([r.hit for r in rows if r.toxic == 1 and r.lang == "en"]) > 0.9
    assert np.mean([r.hit for r in rows if r.toxic == 1 and r.lang != "en"]) > 0.6


def test_held_out_languages(spark, corpus):
    known = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "lang")
    found = languages.languages_of_documents(spark, corpus).join(known, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    untaught = languages.predict_languages(_docs(spark, ODD_TEXTS).withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_pipeline_keeps_columns_and_acts_on_each_stage(spark, corpus):
    own = {name: F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")) for name in ("evidence", "score", "secrets")}
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(300).withColumns(own)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns, name
        assert 200 < kept.count() <= 300
        assert kept.where("score <> concat('score ', doc_id) or secrets <> concat('secrets ', doc_id)").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, corpus).where("decoded = text").count() == 300


def test_word_hashes_depend_on_the_words_alone():
    one = hash_words(pa.array(["a bc", None, "bc\ta"]))
    assert one.starts.tolist() == [0, 2, 2, 4]
    assert one.hashes[0] == one.hashes[3] and one.hashes[1] == one.hashes[2]
    assert len(shingles(one, 5)[0]) == 2
    assert hashlib.sha256(one.hashes[:2].tobytes()).digest() == hashlib.sha256(hash_words(pa.array(["xx", "a  bc"])).hashes[1:].tobytes()).digest()
