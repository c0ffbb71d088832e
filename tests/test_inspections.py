import os

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, duck_rows
from tablekit.plans import inspections as insp

QUERIES = [
    (insp.inspection_cohort_features, insp.INSPECTION_COHORT_FEATURES_SQL),
    (insp.inspection_numeric_cast, insp.INSPECTION_NUMERIC_CAST_SQL),
    (insp.inspection_quarantine, insp.INSPECTION_QUARANTINE_SQL),
    (insp.vehicle_test_history, insp.VEHICLE_TEST_HISTORY_SQL),
    (insp.inspection_failure_rates, insp.INSPECTION_FAILURE_RATES_SQL),
    (insp.prediction_accuracy, insp.PREDICTION_ACCURACY_SQL),
    (insp.category_string_index, insp.CATEGORY_STRING_INDEX_SQL),
    (insp.label_decode, insp.LABEL_DECODE_SQL),
    (insp.inspection_mileage_rollbacks, insp.INSPECTION_MILEAGE_ROLLBACKS_SQL),
    (insp.inspection_model_reliability, insp.INSPECTION_MODEL_RELIABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_inspection_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_int_cast_hand_cases(spark):
    df = spark.createDataFrame([("12",), ("12.7",), ("x",), (None,), ("",), ("-3.9",), ("1e3",)], "t string")
    got = [r[0] for r in df.select(insp.to_int(F.col("t"))).collect()]
    assert got == [12, 12, None, None, None, -3, 1000]


def test_split_is_repeatable_and_near_share(spark, small_dir):
    a = {r.test_id: r.is_test for r in insp.inspection_train_test_split(spark, small_dir).collect()}
    df = insp.inspection_cohort_features(spark, small_dir).repartition(7)
    from tablekit.operators.ml import hash_split_flag

    b = {r.test_id: r.f for r in df.select("test_id", hash_split_flag(F.col("test_id")).alias("f")).collect()}
    assert a == b
    many = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    share = many.where(hash_split_flag(F.col("k"))).count() / 20000
    assert 0.29 <= share <= 0.31


def test_feature_vector_index_orders_categories(spark, small_dir):
    rows = {r.feature: r for r in insp.feature_vector_index(spark, small_dir).collect()}
    assert list(rows) == insp.FEATURES
    for r in rows.values():
        assert r.categorical == (r.n_distinct <= 4)
        if r.categorical:
            cats = r.categories
            assert len(cats) == r.n_distinct
            rest = cats[1:] if cats and cats[0] == 0.0 else cats
            assert rest == sorted(rest) and 0.0 not in rest


def test_distinct_vehicles_within_five_percent(spark, small_dir):
    approx = {r.make: r.n_vehicles for r in insp.distinct_vehicles_approx(spark, small_dir).collect()}
    _, exact = duck_rows(small_dir, "SELECT make, count(DISTINCT vehicle_id) FROM inspections GROUP BY make")
    assert set(approx) == {m for m, _ in exact}
    for make, n in exact:
        assert abs(approx[make] - n) <= 0.05 * n


def test_gbt_scores_held_out_tests(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    export = str(tmp_path / "pred")
    preds = insp.inspection_gbt_train_score(spark, data_dir, model_path=str(tmp_path / "m"), export_path=export)
    features = insp.inspection_cohort_features(spark, data_dir)
    from tablekit.operators.ml import hash_split_flag

    held = {r.test_id for r in features.where(hash_split_flag(F.col("test_id"))).collect()}
    rows = preds.collect()
    assert {r.test_id for r in rows} == held and len(rows) == len(held)
    acc = sum(r.predictedTestResult == r.test_result for r in rows) / len(rows)
    if features.count() >= 1000:
        assert acc >= 0.85
    files = [f for f in os.listdir(export) if f.startswith("part-")]
    assert len(files) == 1
    exported = spark.read.csv(export)
    assert exported.count() == len(rows) and len(exported.columns) == 6
    again = insp.inspection_gbt_train_score(spark, data_dir, model_path=str(tmp_path / "m"), reuse=True,
                                            export_path=str(tmp_path / "pred2"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_model_round_trip_agrees(spark, small_dir, tmp_path):
    out = insp.model_round_trip(spark, small_dir, model_path=str(tmp_path / "m"))
    assert out.where(F.col("prediction_fitted") != F.col("prediction_loaded")).count() == 0
    assert out.count() > 0


def test_quarantine_is_kept_apart_from_clean_tests(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/inspections.parquet")
    clean, problems = insp.split_quarantine(raw)
    bad = {r.test_id for r in problems.select("test_id").distinct().collect()}
    good = {r.test_id for r in clean.select("test_id").distinct().collect()}
    assert bad and good and not (bad & good)
    assert bad | good == {r.test_id for r in raw.select("test_id").distinct().collect()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_vehicle_counts_of_stored_months(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    _, expected = duck_rows(data_dir, """
        WITH tests AS (SELECT DISTINCT make, CAST(date_trunc('month', try_strptime(test_date, '%Y-%m-%d')) AS DATE) AS month, vehicle_id
                       FROM inspections WHERE regexp_full_match(test_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(test_date, '%Y-%m-%d') IS NOT NULL),
        months AS (SELECT make, month, count(*) AS n FROM tests GROUP BY ALL)
        SELECT m.make, m.month, m.n, count(DISTINCT t.vehicle_id)
        FROM months m JOIN tests t ON t.make IS NOT DISTINCT FROM m.make AND t.month BETWEEN m.month - INTERVAL 11 MONTHS AND m.month GROUP BY ALL""")
    exact = {(make, str(month)[:10]): counts for make, month, *counts in expected}
    got = {(r.make, str(r.month)): (r.n_month, r.n_year) for r in insp.active_vehicles_by_period(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for key, counts in got.items():
        assert all(abs(n - true) <= 0.05 * true for n, true in zip(counts, exact[key]))


def test_an_empty_cohort(spark, small_dir, monkeypatch):
    tests = spark.read.parquet(f"{small_dir}/inspections.parquet").where("make = 'no such make'")
    monkeypatch.setattr(insp, "read_named", lambda *_: tests)
    assert [(r.feature, r.n_distinct, r.categories) for r in insp.feature_vector_index(spark, small_dir).collect()] == [(f, 0, []) for f in insp.FEATURES]
    with pytest.raises(ValueError, match="no test to learn from"):
        insp.train_inspection_model(insp.cohort_features(tests), "unused")


def test_the_newest_saved_model_is_found_again(spark):
    from tablekit.session import fresh_path, latest_path

    assert latest_path(spark, "test-none") is None
    path = fresh_path(spark, "test-model")
    spark.range(1).write.parquet(path)
    assert latest_path(spark, "test-model").endswith(path.rsplit("/", 1)[1])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_mileage_estimates_cover_the_right_tests_and_beat_the_median(spark, small_dir, odd_dir, which):
    from statistics import median

    from tablekit.operators.ml import hash_split_flag

    data_dir = small_dir if which == "small" else odd_dir
    tests = insp.inspection_numeric_cast(spark, data_dir)
    expected = {r.test_id: r.mileage for r in tests.where(F.col("mileage").isNull() | hash_split_flag(F.col("test_id"))).collect()}
    rows = insp.inspection_mileage_estimate(spark, data_dir).collect()
    assert len(rows) == len(expected) and {r.test_id: r.mileage for r in rows} == expected
    assert all(r.estimate >= 0 for r in rows)
    held_out = [r for r in rows if r.mileage is not None]
    middle = median(r.mileage for r in held_out)
    assert sum(abs(r.mileage - r.estimate) for r in held_out) <= 0.6 * sum(abs(r.mileage - middle) for r in held_out)


def test_mileage_estimates_without_anything_to_learn_from(spark):
    tests = spark.createDataFrame([("1", None, None), ("2", 3, None)], "test_id string, age int, mileage int")
    assert [r.estimate for r in insp.estimate_mileage(tests).collect()] == [0.0, 0.0]


def test_model_accuracy_report(spark):
    report = insp.inspection_model_accuracy(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).first()
    assert report.n > 0 and report.accuracy >= 0.85 and report.accuracy == report.n_correct / report.n
