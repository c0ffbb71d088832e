import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from tablekit.llm import jobs
from tablekit.llm.columns import stage
from tablekit.sources.tables import read_named


def test_stages_on_tables_with_missing_values(spark, odd_dir):
    docs = read_named(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = stage(function(spark, docs, odd_dir), "test-stage")
        assert docs.columns == columns
        after = docs.count()
        assert after == before if name == "secret scans" else 0 < after < before, name
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert docs.where("text like '%token = \"%'").count() == 0


def test_repeated_rows_leave_one_document(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "x"), (3, "c", None), (None, "d", "x"), (None, "e", "x")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "d"), (0, "e"), (1, "a b"), (3, "c")]


def test_copies_go_also_where_ids_are_missing_or_repeated(spark):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(None, long), (None, long + " end"), (None, "other"), (5, long + " end"), (5, "more"), (5, " other"), (4, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = stage(corpus_pipeline.drop_exact_copies(spark, docs, ""), "test-stage")
    assert sorted((r.doc_id or 0, r.text) for r in exact.collect()) == [(4, long), (5, " other"), (5, "more"), (5, long + " end")]
    near = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert sorted((r.doc_id or 0, r.text) for r in near.collect()) == [(4, long), (5, " other"), (5, "more")]


def test_pipeline_and_quality_job_agree_on_good_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "0.4"), (2, "0.6"), (3, "0.8")], "doc_id long, text string")
    for module in (corpus_pipeline, jobs):
        monkeypatch.setattr(module, "read_named", lambda *_: docs)
        monkeypatch.setattr(module, "fit_quality", lambda *_: None)
        monkeypatch.setattr(module, "quality_score", lambda text, _: text.cast("double"))
    good = {r.doc_id for r in jobs.quality_scores(spark, "").where("predicted = 1").collect()}
    assert {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, "").collect()} == good == {3}


def test_folds_are_checksums_of_the_id(spark, odd_dir):
    scored = jobs.quality_scores(spark, odd_dir)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored.collect())
    assert scored.where(F.col("score").isNull()).count() == 0


def test_jobs_return_every_row(spark, odd_dir):
    documents, pages = read_named(spark, odd_dir, "documents").count(), read_named(spark, odd_dir, "pages").count()
    for job in (jobs.token_round_trip, jobs.toxicity_scores, jobs.edited_text_likeness, jobs.secret_report, jobs.exact_duplicate_groups,
                jobs.near_duplicate_groups, jobs.recurring_lines_dropped):
        assert job(spark, odd_dir).count() == documents, job.__name__
    assert jobs.warc_archive(spark, odd_dir).count() == pages
    assert jobs.packed_sequences(spark, odd_dir).count() >= documents


def test_stages_keep_further_columns_and_take_empty_tables(spark, odd_dir):
    docs = read_named(spark, odd_dir, "documents").withColumns({"row_key": F.lit("mine"), "kept": F.lit(1), "tokens": F.lit(None).cast("int")})
    for name, function in corpus_pipeline.STAGES[:-1]:
        few = function(spark, docs.where("doc_id < 40"), odd_dir)
        assert few.columns == docs.columns and {r.row_key for r in few.select("row_key").collect()} == {"mine"}, name
        assert function(spark, docs.limit(0), odd_dir).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), odd_dir).count() == 0

