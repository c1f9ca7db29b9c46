"""From raw documents to token ids for training a language model, in five stages.

Each stage reads all documents that the stage before kept, written as Parquet, so a run that
loses executors repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.blocks import documents
from sheetlake.llm.decontamination import without_benchmark
from sheetlake.llm.near_duplicates import one_of_each
from sheetlake.llm.piece_encoding import MODEL_FILE, encode_texts
from sheetlake.llm.secrets import redact_secrets
from sheetlake.llm.toxicity import REJECT_AT, score_toxicity
from sheetlake.session import lake_root
from sheetlake.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the whole row beside them, so that no column of it can clash with new ones."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that are likely toxic."""
    scored = score_toxicity(_packed(docs), read_table(spark, tables_dir, "labels"))
    return scored.where(F.col("score") < REJECT_AT).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, so that models are not trained on their tests."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens; the count of characters follows the new text."""
    hidden = redact_secrets(_packed(docs)).select(*(
        "text" if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return hidden


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text for training, and keep the text that decoding gives back."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to a folder of this run."""
    folder = f"{lake_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = documents(spark, tables_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
