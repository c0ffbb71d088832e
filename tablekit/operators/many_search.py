"""Searching lines for many texts or patterns at once.

All wanted texts go into one automaton (Aho-Corasick), so a line is read once
however many texts are wanted. Large sets of texts are cut into blocks of
bounded size, and the lines are read once per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.globs import glob_match, glob_to_regex, required_literal
from tablekit.session import fresh_path

# Characters of wanted texts in one automaton, which takes some 50 to 100 bytes for each.
BLOCK_CHARS = 4_000_000


def _finder(texts):
    """A function for ``mapInPandas`` that gives each line once per text of the broadcast ``texts`` it holds."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for text in texts.value:
            automaton.add_word(text, text)
        automaton.make_automaton()
        for batch in batches:
            held = [sorted({text for _, text in automaton.iter(line)}) for line in batch["line"]]
            hits = batch.assign(text=held)
            yield hits[hits["text"].str.len() > 0].explode("text")

    return find


def find_texts(lines: DataFrame, texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(path, line_no, line, text): each line of ``lines`` beside every text of ``texts`` that stands in it.

    ``texts`` has one column. NULL and empty texts are left out and repeated ones count once. Comparison is
    exact, and texts that overlap or contain one another are all found. The distinct texts are staged in blocks
    of about ``block_chars`` characters; only one block at a time is on the driver.
    """
    spark = lines.sparkSession
    wanted = texts.toDF("text").where("text <> ''").distinct()
    staged = fresh_path(spark, "wanted-texts")
    wanted.withColumn("n_chars", F.length("text")).write.parquet(staged)
    wanted = spark.read.parquet(staged)
    blocks = -(-(wanted.agg(F.sum("n_chars")).first()[0] or 0) // block_chars)
    lines = lines.select("path", "line_no", "line").where("line <> ''")
    schema = "path string, line_no bigint, line string, text string"
    found = []
    for block in range(blocks):
        chosen = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("text")
        found.append(lines.mapInPandas(_finder(spark.sparkContext.broadcast([r.text for r in chosen.collect()])), schema))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def find_patterns(lines: DataFrame, patterns: Sequence[str], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(path, line_no, line, pattern): the lines that match each of the globs, as one search per glob would give them.

    A line is tested only against globs whose longest literal part it holds. Globs without a literal part are
    tested on every line, all in one pass.
    """
    spark = lines.sparkSession
    rows = [(p, required_literal(p), glob_to_regex(p)) for p in sorted(set(patterns))]
    table = spark.createDataFrame(rows, "pattern string, literal string, regex string").where("literal <> ''")
    candidates = find_texts(lines, table.select("literal"), block_chars)
    tested = candidates.join(table, F.col("text") == F.col("literal")).where(F.expr("line rlike regex"))
    free = [F.when(glob_match(F.col("line"), p), F.lit(p)) for p, literal, _ in rows if not literal]
    found = tested.select("path", "line_no", "line", "pattern")
    if not free:
        return found
    matched = lines.select("path", "line_no", "line", F.explode(F.array_compact(F.array(*free))).alias("pattern"))
    return found.unionByName(matched)
