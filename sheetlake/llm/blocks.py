"""Documents dealt into blocks of bounded size, and the shared folder for intermediate tables.

Several operators compare what documents hold: they first gather the distinct hashes of each
block, so that a passage found in a third of all documents is sent once per block instead of
once per document, and then bring the answers back to the same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import ensure_checkpoint_dir
from sheetlake.sources.tables import read_table

BLOCK_BYTES = 2_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks hold all texts; it follows their size, so blocks stay equally small."""
    return max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, count: int | None = None) -> DataFrame:
    """``doc_id``, ``text`` and a block number; equal ids share a block."""
    count = count or block_count(docs, block_bytes)
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("block"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage through the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
