"""Language of documents: the family first, then the language within it.

Both steps are votes of one-versus-one linear support vector machines over hashed three-byte
sequences, so closely related languages are only ever compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents

TRAINING_DOCUMENTS = 400
FEATURES = 1 << 13
UNKNOWN = "und"

#: Languages of each family, by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("ar", "he", "mt"),
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}


def family_of(language: str) -> str:
    return _FAMILY.get(language, language)


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed three-byte counts of the whole lower-case text."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    codes = ((data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)) >> np.uint32(19)
    counts = np.sqrt(np.bincount(codes, minlength=FEATURES))
    return (counts / max(1e-9, np.linalg.norm(counts))).astype(np.float32)


def support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent; the last is the offset."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, dual = np.zeros(x.shape[1]), np.zeros(len(x))
    curve = (x * x).sum(axis=1) + 0.5 / cost
    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = (y[i] * (x[i] @ weights) - 1 + dual[i] * 0.5 / cost) / curve[i]
            new = max(0.0, dual[i] - step)
            if new != dual[i]:
                weights += (new - dual[i]) * y[i] * x[i]
                dual[i] = new
    return weights


class Machine(NamedTuple):
    """Tells ``first`` (positive side) from ``second``; ``family`` is None between families."""

    family: str | None
    first: str
    second: str


def machines_for(languages: list[str]) -> list[Machine]:
    families: dict[str, list[str]] = {}
    for language in sorted(languages):
        families.setdefault(family_of(language), []).append(language)
    return ([Machine(None, a, b) for a, b in combinations(sorted(families), 2)]
            + [Machine(f, a, b) for f, members in families.items() for a, b in combinations(members, 2)])


def held_out(doc_id: Column | str) -> Column:
    """The quarter of all documents whose languages are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id), F.lit(4)) == 2


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], list[Machine], np.ndarray]:
    """Fit all machines on at most ``training_documents`` documents of each language.

    The sample is chosen by a hash of the id. Each machine is fitted in a task of its own.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out("doc_id"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= training_documents)
    chosen = chosen.select("doc_id", "lang").persist()
    languages = sorted(row.lang for row in chosen.select("lang").distinct().collect())
    machines = machines_for(languages)
    if not machines:
        chosen.unpersist()
        return languages, machines, np.zeros((0, FEATURES + 1))
    parts = [(i, language, 1.0 if language == m.first or (m.family is None and family_of(language) == m.first) else -1.0)
             for i, m in enumerate(machines) for language in languages
             if (family_of(language) if m.family is None else language) in (m.first, m.second)]
    spark = docs.sparkSession
    roles = spark.createDataFrame(parts, "machine int, lang string, side double")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        weights = support_vector_machine(np.stack([features(text) for text in rows["text"]]), rows["side"].to_numpy())
        return pd.DataFrame({"machine": [rows["machine"].iloc[0]], "weights": [weights]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").join(F.broadcast(roles), "lang")
    fitted = {r.machine: r.weights for r in
              sample.groupBy("machine").applyInPandas(fit, "machine int, weights array<double>").collect()}
    chosen.unpersist()
    return languages, machines, np.array([fitted[i] for i in range(len(machines))])


def _vote(machines: list[tuple[int, Machine]], members: list[str], margins: np.ndarray) -> tuple[str, float]:
    """The member with most wins, ties by the sum of margins, and its least certainty in any duel."""
    if len(members) == 1:
        return members[0], 1.0
    wins = {m: [0, 0.0, 1.0] for m in members}
    for i, machine in machines:
        margin = float(margins[i])
        sure = 1 / (1 + np.exp(-4 * margin))
        for member, own, chance in ((machine.first, margin, sure), (machine.second, -margin, 1 - sure)):
            tally = wins[member]
            tally[0], tally[1], tally[2] = tally[0] + (own > 0), tally[1] + own, min(tally[2], chance)
    best = max(members, key=lambda m: (wins[m][0], wins[m][1], m))
    return best, wins[best][2]


def predict_languages(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, the certainty from 0 to 1.

    A null text, or one without any letter, is ``und`` with score 0; so is every text when no
    document has a language to learn from. ``lang`` is read for training only. Columns of the
    two new names are replaced.
    """
    languages, machines, weights = train(docs, training_documents)
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    duels: dict[str | None, list[tuple[int, Machine]]] = {}
    for i, machine in enumerate(machines):
        duels.setdefault(machine.family, []).append((i, machine))
    fitted = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slopes, offsets = fitted.value[:, :-1], fitted.value[:, -1]
        for texts in batches:
            found = []
            for text in texts:
                if not text.is_valid or not languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                margins = slopes @ features(text.as_py()) + offsets
                family, sure = _vote(duels.get(None, []), sorted(families), margins)
                language, surer = _vote(duels.get(family, []), families[family], margins)
                found.append((language, sure * surer))
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return (docs.select(*columns, predict(lettered).alias("_found"))
            .select(*columns, "_found.lang_pred", "_found.score"))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks those never learned from."""
    found = predict_languages(documents(spark, tables_dir).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
