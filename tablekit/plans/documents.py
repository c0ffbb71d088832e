"""Document text jobs: word counts, frequent words and line search.

A word is a maximal run of characters other than white space (the characters
Python's ``str.split()`` splits on). Case, punctuation and accents are kept, so
'a', 'A' and 'a,' are three words. NULL or empty text has no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.globs import glob_match, required_literal
from tablekit.functions.text import lines, run_ends, words
from tablekit.operators.distinct import apply_per_distinct, split_repeated
from tablekit.session import fresh_path
from tablekit.sources.tables import read_named


def doc_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every word occurrence."""
    return docs.select("doc_id", F.explode(words(F.col("text"))).alias("word"))


def text_word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n) for each row by itself: a task holds the words of one text at a time, and nothing is shuffled."""
    found, ends = F.col("_words"), F.col("_ends")
    runs = docs.select("doc_id", F.sort_array(words(F.col("text"))).alias("_words")).withColumn("_ends", run_ends(found))
    return runs.select("doc_id", F.inline(F.transform(ends, lambda end, i: F.struct(
        F.get(found, end - 1).alias("word"), (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).cast("long").alias("n")))))


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n): occurrences of each word in each document.

    Only documents whose id stands in several rows need their words brought together.
    """
    single, repeated = split_repeated(docs, "doc_id")
    merged = doc_words(repeated).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return text_word_counts(single).unionByName(merged)


def corpus_word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all documents; common words are reduced on the map side before the shuffle."""
    return doc_words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def text_word_stats(texts: DataFrame) -> DataFrame:
    """Add n_words and n_distinct_words for column ``text`` (0 and 0 for NULL text)."""
    ws = words(F.col("text"))
    return texts.withColumn("n_words", F.size(ws).cast("long")).withColumn(
        "n_distinct_words", F.size(F.array_distinct(ws)).cast("long"))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "documents").select("doc_id", "text")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in every document."""
    return word_counts(_docs(spark, data_dir))


def distinct_text_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, total and distinct words, counted once per distinct text and shared."""
    docs = read_named(spark, data_dir, "documents").select("doc_id", "text")
    stats = apply_per_distinct(docs, "text", text_word_stats, ["n_words", "n_distinct_words"])
    return stats.select("doc_id", "n_words", "n_distinct_words")


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked 1..k.

    The limit is a distributed top-k; only the k rows are ranked.
    """
    top = corpus_word_counts(_docs(spark, data_dir)).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("word_rank"), "word", "n")


def frequent_words_approx(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all words, with their counts.

    Counts are exact (a partially aggregated count per word), so the list has
    no false positives or misses and every estimate has zero error; the total
    is one scalar aggregate over the per-word counts, which are written once
    and read for both.
    """
    path = fresh_path(spark, "word-counts")
    corpus_word_counts(_docs(spark, data_dir)).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n").alias("total")).first()["total"] or 0
    return counts.where(F.col("n") >= F.lit(support * total)).select("word", "n")


def document_line_search(spark: SparkSession, data_dir: str, pattern: str = "*hello*") -> DataFrame:
    """Lines of documents matching a glob, with their line numbers from 1.

    Only texts containing the pattern's required literal are split into lines.
    """
    docs = _docs(spark, data_dir)
    literal = required_literal(pattern)
    if literal:
        docs = docs.where(F.instr(F.col("text"), literal) > 0)
    exploded = docs.select("doc_id", F.posexplode(lines(F.col("text"))).alias("_pos", "line"))
    found = exploded.where(glob_match(F.col("line"), pattern))
    return found.select("doc_id", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


# --------------------------------------------------------------------------- SQL statements of the results

_WORDS = r"regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')"

WORD_COUNT_SQL = f"""
SELECT doc_id, w AS word, count(*) AS n
FROM (SELECT doc_id, unnest({_WORDS}) AS w FROM documents)
GROUP BY doc_id, w
"""

DISTINCT_TEXT_WORD_STATS_SQL = f"""
SELECT doc_id, COALESCE(len({_WORDS}), 0) AS n_words, COALESCE(len(list_distinct({_WORDS})), 0) AS n_distinct_words
FROM documents
"""

_CORPUS = f"SELECT w AS word, count(*) AS n FROM (SELECT unnest({_WORDS}) AS w FROM documents) GROUP BY w"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS word_rank, word, n
FROM ({_CORPUS}) ORDER BY n DESC, word LIMIT 100
"""

FREQUENT_WORDS_APPROX_SQL = f"""
WITH c AS ({_CORPUS})
SELECT word, n FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
"""

DOCUMENT_LINE_SEARCH_SQL = r"""
WITH pieces AS (SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS p FROM documents WHERE text IS NOT NULL),
kept AS (SELECT doc_id, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS l FROM pieces),
ls AS (SELECT doc_id, CAST(i AS BIGINT) AS line_no, l[i] AS line
       FROM kept, LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i))
SELECT doc_id, line_no, line FROM ls WHERE line GLOB '*hello*'
"""
