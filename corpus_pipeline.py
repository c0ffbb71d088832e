"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table, which is written as Parquet before the next
stage reads it. All stages but the last return the columns of ``documents``, so ``text`` is always the text
to train on and ``n_chars`` its length. An empty table passes through all stages, and columns that
``documents`` doesn't have are kept.

    python corpus_pipeline.py /data/corpus /data/sequences
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bpe import vocabulary_path
from tablekit.llm.columns import small_batches, stage, with_row_keys
from tablekit.llm.exact_dedup import exact_duplicates
from tablekit.llm.packing import pack_sequences
from tablekit.llm.quality import GOOD, fit_quality, quality_score
from tablekit.llm.secret_scan import mask_spans, secret_spans
from tablekit.llm.shingle_join import near_duplicates
from tablekit.sources.tables import read_named


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the folder's ``labels``.

    NULL and empty texts are scored as texts without words.
    """
    model = fit_quality(docs, read_named(spark, data_dir, "labels"), F.lit(True))
    return docs.where(quality_score(F.col("text"), model) >= GOOD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with the same text but for white space; NULL and blank texts are one group."""
    return _kept(docs, lambda rows: exact_duplicates(rows).select("doc_id", "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; those without words all stay."""
    return _kept(docs, lambda rows: near_duplicates(rows).select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret. No document is dropped; NULL texts stay NULL."""
    small_batches(spark)
    masked = mask_spans(F.col("text"), secret_spans(F.col("text")))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; NULL and empty texts give the end token alone."""
    return pack_sequences(docs, vocabulary_path(None, "byte_bpe_50k.json"))


def _kept(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``decide`` keeps. It gets rows of doc_id and text and returns doc_id and kept for each.

    Ids may be missing or repeated in ``docs``, so ``decide`` gets a key of every row as its doc_id.
    """
    keyed = with_row_keys(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    decisions = decide(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    dropped = stage(decisions.where("not kept").select(F.col("doc_id").alias("row_key")), "decisions")
    return keyed.join(dropped, "row_key", "left_anti").select("row.*")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed sequences."""
    docs = read_named(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from tablekit.session import build_session

    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
