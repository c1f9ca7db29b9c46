"""Secrets in documents: fixed patterns, and character Markov models for what no pattern names.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Two Markov models over pairs of characters, one of random strings and one of ordinary
identifiers and words, then judge every other long mixed string by its log-likelihood ratio.
Their labelled samples come from the documents: what the patterns match, and what they leave.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIXED = r"[A-Za-z0-9+/_=-]{20,}"
SHORTEST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

TRAINING_DOCUMENTS = 5000
RATIO_PER_PAIR = 1.0
_FIRST, _CODES = 43, 80  # characters from + to z

_SPANS = "array<struct<start:int,end:int,text:string>>"


def _spans(text: str, pattern: str, value_group: int = 0, shortest: int = 0) -> Column:
    """Places of all leftmost matches whose group ``value_group`` has ``shortest`` characters or more.

    The pieces between matches and the matches' own lengths add up to the places.
    """
    column, regex = F.col(text), F.lit(pattern)
    found = F.regexp_extract_all(column, regex, F.lit(0))
    values = F.regexp_extract_all(column, regex, F.lit(value_group))
    steps = F.arrays_zip(F.transform(F.split(column, pattern, -1), F.length).alias("gap"),
                         found.alias("match"), values.alias("value"))
    none = F.array().cast(_SPANS)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), step["match"].alias("text"))
        passes = F.coalesce(F.length(step["value"]) >= shortest, F.lit(False))
        return F.struct(end.alias("at"), F.when(passes, F.concat(state["spans"], F.array(span).cast(_SPANS)))
                        .otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(column.rlike(pattern), F.aggregate(steps, begin, add, lambda state: state["spans"])).otherwise(none)


def _pairs(text: Column) -> Column:
    """Index of each pair of neighbouring characters in a table of all pairs."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c) - _FIRST)
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                      lambda a, b: a * _CODES + b)


def pair_ratios(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio, random minus ordinary, of the second character of every pair.

    About ``training_documents`` documents, chosen by a hash of their id, give the samples.
    Every character counts once more than it was seen, so both models know all pairs.
    """
    share = min(1.0, training_documents / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = f"{ASSIGN}|{ACCESS}|{HEX}"
    strings = F.transform(F.regexp_extract_all("text", F.lit(known), F.lit(0)),
                          lambda s: F.regexp_extract(s, r"[A-Za-z0-9+/_=-]+$", 0))
    ordinary = F.regexp_extract_all(F.regexp_replace("text", known, " "), F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))
    samples = sample.select(F.explode(F.array(F.struct(F.lit(1).alias("random"), strings.alias("strings")),
                                              F.struct(F.lit(0).alias("random"), ordinary.alias("strings")))).alias("s"))
    counted = (samples.select("s.random", F.explode("s.strings").alias("string"))
               .select("random", F.explode(_pairs(F.col("string"))).alias("pair"))
               .groupBy("random", "pair").count().collect())
    counts = [[1] * (_CODES * _CODES) for _ in range(2)]
    for random, pair, n in counted:
        counts[random][pair] += n
    totals = [[sum(table[a:a + _CODES]) for a in range(0, len(table), _CODES)] for table in counts]
    return [math.log(counts[1][i] / totals[1][i // _CODES] * totals[0][i // _CODES] / counts[0][i])
            for i in range(_CODES * _CODES)]


def find_secrets(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """All columns of ``docs`` with ``secrets``, an array of (start, kind_no, end, kind), in order.

    Places count characters from 0 and the end is exclusive. Kinds are ``assign``, ``access``
    and ``hex``, each found whatever the others cover, and ``random``: a string of 20
    characters or more with letters and digits, outside all other spans, that is likelier
    random. Null and empty texts have none. A column named ``secrets`` is replaced.
    """
    ratios = F.split(F.lit(",".join(f"{r:.4f}" for r in pair_ratios(docs, training_documents))), ",").cast("array<double>")

    def likelier_random(text: Column) -> Column:
        pairs = _pairs(text)
        ratio = F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))
        return text.rlike("[0-9]") & text.rlike("[A-Za-z]") & (ratio >= RATIO_PER_PAIR * F.size(pairs))

    def labelled(spans: str, number: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind_no"),
                                                     s["end"].alias("end"), F.lit(KINDS[number]).alias("kind")))

    columns = [c for c in docs.columns if c != "secrets"]
    found = docs.select(*columns, F.coalesce("text", F.lit("")).alias("_text"))
    found = found.select(*columns, _spans("_text", ASSIGN, 2, SHORTEST_VALUE).alias("_assign"),
                         _spans("_text", ACCESS).alias("_access"), _spans("_text", HEX).alias("_hex"),
                         _spans("_text", MIXED).alias("_mixed"))
    named = F.concat(labelled("_assign", 0), labelled("_access", 1), labelled("_hex", 2))
    found = found.select(*columns, named.alias("_named"), "_mixed")
    random = F.filter("_mixed", lambda s: ~F.exists("_named", lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"]))
                      & likelier_random(s["text"]))
    found = found.select(*columns, "_named", random.alias("_random"))
    return found.select(*columns, F.sort_array(F.concat("_named", labelled("_random", 3))).alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Documents with every secret replaced by ``mark``; texts without secrets stay as they are."""
    found = find_secrets(docs)

    def add(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["out"], F.when(fresh, F.concat(between, F.lit(mark))).otherwise(F.lit(""))).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", begin, add, lambda state: F.concat(
        state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    named = F.filter("secrets", lambda s: s["kind_no"] < 3)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_written(named), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
