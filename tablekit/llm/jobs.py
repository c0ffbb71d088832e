"""Ready-made jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

They apply the operators of this subpackage to the tables ``documents``, ``pages`` and ``labels`` and
digest their results, so that two runs or two versions can be compared row by row. ``tokenizer_dir``
defaults to the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bpe import SharedBPE, decode_column, encode_column, vocabulary_path
from tablekit.llm.columns import small_batches
from tablekit.llm.divergence import source_divergence
from tablekit.llm.exact_dedup import exact_duplicates
from tablekit.llm.fingerprints import compare_with_next
from tablekit.llm.learning import fold
from tablekit.llm.line_templates import drop_recurring_lines
from tablekit.llm.merkle import fold_path, merkle_proofs, row_digest
from tablekit.llm.packing import pack_sequences
from tablekit.llm.quality import GOOD, fit_quality, quality_score
from tablekit.llm.secret_scan import secret_spans
from tablekit.llm.shingle_join import near_duplicates
from tablekit.llm.token_counts import token_count
from tablekit.llm.toxicity import fit_toxicity, toxicity_score
from tablekit.llm.warc import read_warc, write_warc
from tablekit.session import fresh_path
from tablekit.sources.tables import read_named


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again: token count and digests of ids and text."""
    small_batches(spark)
    bpe = SharedBPE(spark, vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    encoded = read_named(spark, data_dir, "documents").select("doc_id", encode_column(F.col("text"), bpe).alias("tokens"))
    return encoded.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("tokens.ids"), F.col("tokens.offsets"), bpe), 256).alias("decoded_sha256"))


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the work folder and read the archive back."""
    path = fresh_path(spark, "warc")
    write_warc(read_named(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def edited_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they and the next document are."""
    return compare_with_next(read_named(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of fold 2 of 4."""
    docs = read_named(spark, data_dir, "documents")
    model = fit_quality(docs, read_named(spark, data_dir, "labels"), fold(F.col("doc_id"), 4) != 2)
    return _scored(docs, fold(F.col("doc_id"), 4) == 2, quality_score(F.col("text"), model), GOOD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of fold 0 of 5."""
    docs = read_named(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_named(spark, data_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    return _scored(docs, fold(F.col("doc_id"), 5) == 0, toxicity_score(F.col("text"), model), 0.5)


def _scored(docs: DataFrame, held_out: Column, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def recurring_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in three or more documents."""
    return drop_recurring_lines(read_named(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by word shingles of similarity 0.8 or more."""
    return near_duplicates(read_named(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""
    small_batches(spark)
    found = read_named(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"), written("found").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return pack_sequences(read_named(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space, and the one of each that stays."""
    return exact_duplicates(read_named(spark, data_dir, "documents"))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the collection's Merkle root, half of them after their line feeds were lost.

    ``folded_root`` is what a document's present state leads to; ``verified`` says whether that is the root.
    """
    docs = read_named(spark, data_dir, "documents")
    lost = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False)) & F.contains("text", F.lit("\n"))
    digest = lambda text: row_digest("doc_id", "source", "lang", "n_chars", text)
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                         F.when(lost, digest(F.replace("text", F.lit("\n"), F.lit("")))).alias("changed"))
    proofs = merkle_proofs(leaves)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold_path(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each one apart."""
    return source_divergence(read_named(spark, data_dir, "documents"))


def token_budget(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    small_batches(spark)
    tokens = token_count(F.col("text"), spark, vocabulary_path(tokenizer_dir, "word_bpe_49k.json"))
    counted = read_named(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
