"""Dropping lines that recur across documents, also when some of their fields vary.

Lines are parsed as log lines are, by a tree of fixed depth: the number of words, then the leading words.
Words with a digit count as variable. A leaf may hold several templates besides ordinary lines, so each line
goes down two more levels, by the two words that most documents of its leaf hold at the same places. What
most documents of such a branch share is the fixed text of a template; other words are variable fields.
Ordinary lines with the same opening are told apart, however many there are: the more of them a leaf holds,
the less do the lines of a branch agree in their other words.

Long lines are seldom alike by chance, so two documents with the same one are enough. As they may be copies
of each other, one of them keeps the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import list_column, small_batches, stage, utf8, with_row_keys
from tablekit.llm.words import mix, word_hashes

LEADING = 3
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
LINE = "row_key long, line long, long boolean, leaf long, new_leaf int, words array<long>, new_words array<boolean>"


def line_places(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The places where lines start and end; every text has at least one line."""
    return np.sort(np.concatenate([rows, np.flatnonzero(data == 0x0A) + 1]))


def parse_lines(texts: pa.Array, long_words: int = 50) -> dict[str, np.ndarray]:
    """The lines with words of a batch: row, line hash, whether it is long, leaf, and the words after the leading ones.

    ``ends`` has the places where lines start and end in the words. The hash of a long line covers all its
    characters, that of others leaves out case, white space and words with a digit.
    """
    data, rows = utf8(texts)
    lines = line_places(data, rows)
    words, places = word_hashes(data, lines, masked=DIGITS)
    count = np.diff(places)
    full = np.flatnonzero(count)
    own = np.searchsorted(rows, lines[:-1], "right") - 1
    at = np.arange(len(words)) - places[np.repeat(np.arange(len(count)), count)]
    placed = mix(words + at.astype(np.uint64))
    total = lambda values: np.add.reduceat(values, places[full]) if len(words) else values
    leaf = mix(total(np.where(at < LEADING, placed, np.uint64(0))) + count[full].astype(np.uint64))
    line, long = mix(total(placed) ^ leaf), count[full] > long_words
    for i in np.flatnonzero(long):
        text = data[lines[full[i]]:lines[full[i] + 1]].tobytes().strip()
        line[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(text, digest_size=8).digest()))
    return {"row": own[full], "line": line, "long": long, "leaf": leaf, "words": words[at >= LEADING],
            "ends": np.concatenate([[0], np.cumsum(np.maximum(count[full] - LEADING, 0))])}


def _first_in_row(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether a value occurs for the first time in its row."""
    order = np.lexsort((values, row))
    new = np.ones(len(values), bool)
    new[1:] = (values[order][1:] != values[order][:-1]) | (row[order][1:] != row[order][:-1])
    out = np.zeros(len(values), bool)
    out[order[new]] = True
    return out


def _new_words(found: dict[str, np.ndarray], new_leaf: np.ndarray) -> np.ndarray:
    """Whether a word occurs for the first time in its row at its place below its leaf."""
    row, leaf, words, ends = (found[k] for k in ("row", "leaf", "words", "ends"))
    line = np.repeat(np.arange(len(row)), np.diff(ends))
    in_row = mix(leaf + row.astype(np.uint64))
    again = np.flatnonzero(np.isin(in_row, in_row[~new_leaf])[line])  # only lines that share a leaf can repeat a word
    line = line[again]
    new = np.ones(len(words), bool)
    new[again] = _first_in_row(row[line], mix(words[again] + (again - ends[line]).astype(np.uint64)) ^ leaf[line])
    return new


def _template_lines(lines: DataFrame, held: DataFrame, documents: int, share: float) -> DataFrame:
    """The lines that mostly consist of what their branch shares.

    A document counts once in a branch, with one of its lines; ``held`` says which documents hold which lines.
    """
    one = held.groupBy("branch", "row_key").agg(F.min("line").alias("line"))
    weights = stage(one.groupBy("branch", "line").agg(F.count("*").alias("n")), "branch-lines")
    branches = weights.groupBy("branch").agg(F.sum("n").alias("documents")).where(F.col("documents") >= documents)
    words = lines.join(weights.drop("branch"), "line").select("branch", "n", F.explode_outer("common").alias("word"))
    fixed = words.groupBy("branch", "word").agg(F.sum("n").alias("n")).join(branches, "branch")
    fixed = fixed.where((F.col("n") >= documents) & (2 * F.col("n") >= F.col("documents")))
    fixed = fixed.groupBy("branch").agg(F.collect_list("word").alias("fixed"))
    judged = lines.join(fixed, "branch").withColumn("shared", F.array_intersect("common", "fixed"))
    beyond = F.size(F.array_except("shared", "top")) >= F.least(F.lit(1), F.col("words") - F.size("top"))
    return judged.where((F.size("shared") >= share * F.col("words")) & beyond).select("line")


def drop_recurring_lines(docs: DataFrame, documents: int = 3, share: float = 0.6, long_words: int = 50) -> DataFrame:
    """The documents without the lines whose template recurs in at least ``documents`` documents.

    Lines with the same number of words and the same first three words are compared place by place. A word is
    fixed text if at least ``documents`` documents of its line's branch hold it at its place, and at least half
    of them all. A line is dropped if ``share`` of the words after its first three are fixed, among them one by
    which it didn't get into the branch, if it has any. Other lines of over ``long_words`` words that several
    documents hold stay only in the one with the smallest doc_id. Returns every row with its doc_id: text (the
    other lines, in order), n_lines and n_dropped. Lines without words stay. NULL texts stay NULL and have no
    lines; rows with a NULL or repeated doc_id count as documents of their own. An empty table gives no rows.
    Further columns of ``docs`` are left out.
    """
    small_batches(docs.sparkSession)
    docs = with_row_keys(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = parse_lines(batch["text"], long_words)
            once, new_leaf = _first_in_row(found["row"], found["line"]), _first_in_row(found["row"], found["leaf"])
            yield pa.RecordBatch.from_arrays([
                batch["row_key"].take(pa.array(found["row"])), pa.array(found["line"].view(np.int64)), pa.array(found["long"]),
                pa.array(found["leaf"].view(np.int64)), pa.array(new_leaf.astype(np.int32)),
                list_column(found["words"].view(np.int64), found["ends"]), list_column(_new_words(found, new_leaf), found["ends"]),
            ], ["row_key", "line", "long", "leaf", "new_leaf", "words", "new_words"]).filter(pa.array(once))

    lines = stage(docs.mapInArrow(parse, LINE), "lines")
    leaves = stage(lines.groupBy("leaf").agg(F.sum("new_leaf").alias("n")).where(F.col("n") >= documents).drop("n"), "leaves")
    often = stage(lines.drop("new_leaf", "long").join(leaves, "leaf"), "often-lines")
    placed = often.select("leaf", F.posexplode(F.arrays_zip("words", "new_words")).alias("place", "w")).where("w.new_words")
    common = placed.groupBy("leaf", "place", F.col("w.words").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= documents)
    # A line's template is the same wherever it occurs, so each different line is judged once.
    forms = often.groupBy("line").agg(F.first("leaf").alias("leaf"), F.first("words").alias("words"))
    counted = forms.select("line", "leaf", F.posexplode_outer("words").alias("place", "word")).join(stage(common, "common-words"), ["leaf", "place", "word"], "left")
    # No other word can be fixed text, so ``common`` is all that the branches have to look at. A word at its
    # place is one number, and the two that most documents hold name the branch.
    word = F.when(F.col("n") > 0, F.struct("n", "place", F.xxhash64("place", "word").alias("at")))
    counted = counted.groupBy("line", "leaf").agg(F.count("word").alias("words"), F.collect_list(word).alias("common"))
    numbers = lambda words: F.transform(words, lambda w: w["at"])
    usable = stage(counted.where(F.size("common") >= share * F.col("words")).select(
        "line", "leaf", "words", numbers(F.slice(F.sort_array("common", False), 1, 2)).alias("top"), numbers("common").alias("common")), "candidate-lines")
    usable = usable.withColumn("branch", F.xxhash64("leaf", "top")).drop("leaf")
    held = stage(often.select("row_key", "line").join(usable.select("line", "branch"), "line"), "candidate-places")
    dropped = stage(_template_lines(usable, held, documents, share), "dropped-lines")

    long = lines.where("long").select("row_key", "line")
    copies = stage(long.groupBy("line").agg(F.min("row_key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "long-copies")
    later = long.join(copies, "line").where("row_key > first").drop("first")
    by_row = held.select("row_key", "line").join(dropped, "line").unionByName(later).groupBy("row_key").agg(F.collect_set("line").alias("lines"))
    joined = docs.join(by_row, "row_key", "left").select("doc_id", "text", "lines")

    def drop(texts: pa.Array, lines: pa.Array) -> pa.Array:
        found = parse_lines(texts, long_words)
        out: list[dict | None] = []
        cuts = np.searchsorted(found["row"], np.arange(len(texts) + 1))
        hashes = found["line"].view(np.int64)
        for i, (text, gone) in enumerate(zip(texts.to_pylist(), lines.to_pylist())):
            if text is None:
                out.append({"text": None, "n_lines": 0, "n_dropped": 0})
                continue
            rest, numbers = text.split("\n"), iter(np.isin(hashes[cuts[i]:cuts[i + 1]], gone or []).tolist())
            kept = [part for part in rest if not part.strip(" \t\r\v\f") or not next(numbers)]
            out.append({"text": "\n".join(kept), "n_lines": len(rest), "n_dropped": len(rest) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_dropped", pa.int32())]))

    return joined.select("doc_id", F.arrow_udf(drop, "struct<text:string,n_lines:int,n_dropped:int>")("text", "lines").alias("d")).select("doc_id", "d.*")
