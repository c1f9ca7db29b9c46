"""Toxicity of documents, from class-conditional Kneser-Ney models trained on labelled rows.

A toxic document is mostly ordinary prose, so its likelihood over all words hardly differs
from that of a clean one. Each word therefore counts by how far its log-likelihood ratio
exceeds a margin that ordinary words seldom reach, on a logarithmic scale, so that many mild
words weigh as much as a few strong ones. The sum is divided by the length of the text: every
further ordinary word lowers it. A logistic curve turns it into a score. Margin and curve are
fitted on labelled documents that the models had not seen.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents
from sheetlake.llm.char_models import ClassRatio
from sheetlake.sources.tables import read_table

TRAINING_DOCUMENTS = 1500
MARGINS = (2.0, 2.5, 3.0, 3.5, 4.0)
ADDED_WORDS = 100
REJECT_AT = 0.7
_WORD = re.compile(r"\w{1,64}")
_MEMO_WORDS = 400_000


def held_out(doc_id: Column | str) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id), F.lit(3)) == 1


def evidence(texts: pd.Series, model: ClassRatio, memo: dict[str, float],
             margins: tuple[float, ...]) -> list[list[float]]:
    """For each text and margin, the mean over all words of what speaks for the toxic model, in percent.

    ``ADDED_WORDS`` ordinary words are added to every text, so that one chance hit does not
    decide about a short one.
    """
    found = []
    lowest = min(margins)
    for text in texts:
        words = _WORD.findall((text or "").lower())
        telling = []
        for word in words:
            ratio = memo.get(word)
            if ratio is None:
                if len(memo) >= _MEMO_WORDS:
                    memo.clear()
                ratio = memo[word] = model.of(word)
            if ratio > lowest:
                telling.append(ratio)
        found.append([100 * sum(math.log1p(ratio - margin) for ratio in telling if ratio > margin)
                      / (len(words) + ADDED_WORDS) for margin in margins])
    return found


def logistic_curve(values: list[float], labels: list[int], rounds: int = 100) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method.

    A slight penalty on the slope keeps it finite when the classes do not overlap.
    """
    slope, offset = 0.0, 0.0
    for _ in range(rounds):
        g0 = g1 = h00 = h01 = 0.0
        h11, g1 = 0.02, -0.02 * slope
        for x, y in zip(values, labels):
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset))))
            w = p * (1 - p) + 1e-6
            g0, g1 = g0 + y - p, g1 + (y - p) * x
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        size = h00 * h11 - h01 * h01
        if size <= 0:
            break
        down, up = (h00 * g1 - h01 * g0) / size, (h11 * g0 - h01 * g1) / size
        slope, offset = slope + max(-1.0, min(1.0, down)), offset + max(-5.0, min(5.0, up))
        if abs(down) + abs(up) < 1e-6:
            break
    return slope, offset


def log_loss(values: list[float], labels: list[int], slope: float, offset: float) -> float:
    """How badly a logistic curve predicts the labels."""
    return sum(math.log1p(math.exp(min(500.0, (1 - 2 * y) * (slope * x + offset)))) for x, y in zip(values, labels))


def train(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS):
    """Fit the models on at most ``training_documents`` labelled documents of each class.

    The sample is chosen by a hash of the id, the same in every run; texts that repeat count
    once. Half of it trains a first pair of models whose evidence on the other half fits a
    curve for every margin, of which the best is taken; the final models learn from both halves. Both pairs are fitted in tasks, so that the
    driver only passes on their pickled tables. Returns (models, margin, slope, offset), or None when
    either class has no document to learn from.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(order, "doc_id")
              .limit(training_documents) for kind in (0, 1)]
    sample = (docs.select("doc_id", "text").where("text is not null")
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .groupBy("text").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
              .withColumn("part", F.pmod(F.hash("doc_id"), F.lit(2))).persist())
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w{1,64}"), F.lit(0)))
    counted = (sample.select("toxic", "part", F.explode(words).alias("word"))
               .groupBy("toxic", "part", "word").agg(F.count("*").alias("n")))
    halves = F.when(F.col("part") == 0, F.array(F.lit("first"), F.lit("final"))).otherwise(F.array(F.lit("final")))
    models = {row.name: bytes(row.model) for row in
              counted.withColumn("name", F.explode(halves)).groupBy("name")
              .applyInPandas(_fit, "name string, model binary").collect()}
    if "final" not in models:
        sample.unpersist()
        return None
    rows = []
    if "first" in models:
        first = spark.sparkContext.broadcast(models["first"])
        rows = _with_evidence(sample.where("part = 1"), first, MARGINS).select("evidence", "toxic").collect()
    sample.unpersist()
    margin, slope, offset = 3.0, 4.0, -5.0
    labelled = [r.toxic for r in rows]
    if set(labelled) == {0, 1}:
        fitted = []
        for values, tried in zip(zip(*(r.evidence for r in rows)), MARGINS):
            curve = logistic_curve(values, labelled)
            fitted.append((log_loss(values, labelled, *curve), tried, *curve))
        _, margin, slope, offset = min(fitted)
    return models["final"], margin, max(slope, 1e-3), offset


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """The models of one group of word counts, pickled; no row unless both classes have words."""
    toxic, ordinary = (rows[rows["toxic"] == kind].groupby("word")["n"].sum().to_dict() for kind in (1, 0))
    models = [pickle.dumps(ClassRatio(toxic, ordinary))] if toxic and ordinary else []
    return pd.DataFrame({"name": rows["name"].iloc[:len(models)], "model": models})


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> ClassRatio:
    return pickle.loads(model)


def _with_evidence(docs: DataFrame, model, margins: tuple[float, ...]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, float] = {}
        for texts in batches:
            yield pd.Series(evidence(texts, _loaded(model.value), memo, margins), dtype="object")
    return docs.withColumn("evidence", measure("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame,
                   training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Every document with ``score``, from 0 to 1, higher where it is likelier toxic.

    All columns of ``docs`` are kept; columns named ``score`` or ``evidence`` are replaced. A
    null or empty text scores like one without any telling word. Only ``doc_id`` and
    ``toxic`` of ``labels`` are read, and rows with other labels than 0 and 1 are passed
    over. Without labelled documents of both classes every score is 0.
    """
    trained = train(docs, labels, training_documents)
    if trained is None:
        return docs.withColumn("score", F.lit(0.0))
    model, margin, slope, offset = trained
    scored = _with_evidence(docs, docs.sparkSession.sparkContext.broadcast(model), (margin,))
    return scored.withColumn("score", 1 / (1 + F.exp(-(F.col("evidence")[0] * slope + offset)))).drop("evidence")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; ``held_out`` marks those never learned from."""
    scored = score_toxicity(documents(spark, tables_dir).select("doc_id", "text"),
                            read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
