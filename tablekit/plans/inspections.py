"""Vehicle inspection jobs: typing the all-text export, cohort features, quality checks and a pass/fail model.

The export has one row per test, every column as text; a test exported twice
appears as identical rows. Mileage and engine size are decimal text truncated
toward zero to integers, and the first-use year comes from a real
``yyyy-MM-dd`` day; anything unreadable becomes NULL instead of failing the job.

The model cohort is first inspections (``test_type`` 'NT') with a pass or fail
result for one make and model. Boosted trees predict the result from mileage,
fuel type, first-use year and engine size; about 30% of tests, chosen by
``test_id`` alone, are held out for scoring.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.dates import parse_iso_day, year_of_iso_day
from tablekit.functions.numbers import to_int
from tablekit.operators.clean import cohort, drop_incomplete
from tablekit.operators.ml import TreeClassifierJob, accuracy, fit_or_load, hash_split_flag, split, string_indexer
from tablekit.session import fresh_path, latest_path
from tablekit.sources.files import NULL_MARKER, write_clustered, write_csv
from tablekit.sources.tables import read_named

log = logging.getLogger(__name__)

TEXT_COLUMNS = ["test_id", "vehicle_id", "test_date", "test_class_id", "test_type", "test_result", "test_mileage",
                "postcode_area", "make", "model", "colour", "fuel_type", "cylinder_capacity", "first_use_date"]
# Declared layout of the inspection CSV export: every column is text.
INSPECTION_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_COLUMNS])
FEATURES = ["test_mileage", "fuel_type", "year", "cylinder_capacity"]
CLUSTER_BY = ["year", "make", "model"]
DEFAULT_MAKE, DEFAULT_MODEL = "VELLORA", "STRIDE"
UNREGISTERED = "100000000"  # the vehicle_id that all unregistered vehicles share


def distinct_tests(inspections: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per test_id, keeping ``columns`` (all by default).

    A test exported twice gives identical rows, so a plain ``distinct`` over the
    needed columns is a per-test deduplication: a hash aggregation on those
    columns only, instead of keeping the first of every column.
    """
    return (inspections.select(*columns) if columns else inspections).distinct()


def with_year(inspections: DataFrame) -> DataFrame:
    """Add ``year``, the calendar year of ``first_use_date`` when it is a real day."""
    return inspections.withColumn("year", year_of_iso_day(F.col("first_use_date")))


def cohort_features(inspections: DataFrame, make: str = DEFAULT_MAKE, model: str = DEFAULT_MODEL,
                    distinct: bool = True) -> DataFrame:
    """Typed, complete features of the first pass/fail inspections of one make and model, one row per test.

    The cohort filter runs before the per-test deduplication, so only cohort
    rows are shuffled. ``distinct=False`` keeps repeated exports (for streams,
    which deduplicate where they are read).
    """
    chosen = cohort(inspections, {"test_type": "NT", "test_result": ["F", "P"], "make": make, "model": model})
    needed = ["test_id", "test_result", "test_mileage", "fuel_type", "first_use_date", "cylinder_capacity"]
    typed = (distinct_tests(chosen, needed) if distinct else chosen).select(
        "test_id", "test_result",
        to_int(F.col("test_mileage")).alias("test_mileage"),
        "fuel_type",
        year_of_iso_day(F.col("first_use_date")).alias("year"),
        to_int(F.col("cylinder_capacity")).alias("cylinder_capacity"),
    )
    return drop_incomplete(typed, FEATURES)


def read_inspection_csv(spark: SparkSession, path: str, null_value: str | None = NULL_MARKER) -> DataFrame:
    """Read the CSV export with its header, every column as text, whitespace and empty text kept.

    ``null_value`` is the export's NULL marker, so empty text is not mistaken for NULL.
    """
    reader = spark.read.schema(INSPECTION_CSV_SCHEMA)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return (reader.option("header", True).option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def stage_inspections(inspections: DataFrame, out_path: str) -> None:
    """Write the export as Parquet with ``year``, rows of one (year, make, model) in one file, replacing earlier output.

    Hash-partitioning on the three columns sends each group to one writer task;
    sorting within the task keeps the file's row groups prunable by those columns.
    """
    write_clustered(with_year(inspections.select(*TEXT_COLUMNS)), out_path, CLUSTER_BY)


def inspection_problems(inspections: DataFrame) -> DataFrame:
    """One row per (test_id, reason) for every problem of a test; tests without problems are absent.

    Reasons: 'repeated', 'bad_mileage', 'bad_first_use_date', 'bad_cylinder', 'missing_fuel_type'.
    Copies of a test are identical rows, so one count grouped by the test and
    its checked columns finds repeats and keeps the values to check.
    """
    checked = ["test_id", "test_mileage", "first_use_date", "cylinder_capacity", "fuel_type"]
    per = inspections.groupBy(*checked).agg(F.count(F.lit(1)).alias("_rows"))
    checks = [
        ("repeated", F.col("_rows") > 1),
        ("bad_mileage", to_int(F.col("test_mileage")).isNull()),
        ("bad_first_use_date", year_of_iso_day(F.col("first_use_date")).isNull()),
        ("bad_cylinder", to_int(F.col("cylinder_capacity")).isNull()),
        ("missing_fuel_type", F.col("fuel_type").isNull() | (F.col("fuel_type") == "")),
    ]
    reasons = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda r: r.isNotNull())
    return per.select("test_id", F.explode(reasons).alias("reason"))


def split_quarantine(inspections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of tests without problems, problem rows): the quarantine is kept apart from the staged data."""
    problems = inspection_problems(inspections)
    clean = inspections.join(problems.select("test_id").distinct(), "test_id", "left_anti")
    return clean, problems


# --------------------------------------------------------------------------- model

def classifier_job() -> TreeClassifierJob:
    return TreeClassifierJob(numeric=["test_mileage", "year", "cylinder_capacity"], categorical=["fuel_type"],
                             label="test_result", prediction="predictedTestResult", rounds=10, max_categories=4)


@dataclass
class InspectionModelRun:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    predictions: DataFrame
    model_path: str
    export_path: str | None

    def report(self) -> DataFrame:
        """Accuracy and error over the held-out tests."""
        return accuracy(self.predictions, "test_result", "predictedTestResult")


def train_inspection_model(features: DataFrame, model_path: str, reuse: bool = False,
                           export_path: str | None = None, test_share: float = 0.3,
                           seed: int = 42) -> InspectionModelRun:
    """Split by test_id, fit (or load) the boosted-tree pipeline, score held-out tests, optionally export them.

    The training rows are persisted while the indexers and the trees make
    their passes over them (recomputed from their source if an executor is lost).

    The export is one headerless CSV file: only the final write runs in a
    single task, the scoring before it stays parallel.
    """
    job = classifier_job()
    train, test = split(features, "test_id", test_share, seed)
    if not reuse:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        if train.isEmpty():
            raise ValueError("no test to learn from: the cohort has no complete first inspections with a result")
    model = fit_or_load(lambda: job.fit(train, FEATURES), model_path, reuse)
    if not reuse:
        train.unpersist()
    predictions = model.transform(test).select("test_id", "predictedTestResult", "test_result", *FEATURES)
    if export_path:
        write_csv(predictions.drop("test_id"), export_path, header=False, single_file=True)
    return InspectionModelRun(model, train, test, predictions, model_path, export_path)


def _model_path(spark: SparkSession, reuse: bool) -> str:
    """Where a job without a ``model_path`` saves its model; with ``reuse`` the newest one in the work folder, if any."""
    return (reuse and latest_path(spark, "inspection-model")) or fresh_path(spark, "inspection-model")


def _staged_features(spark: SparkSession, data_dir: str, make: str, model: str) -> DataFrame:
    # One cohort is read once, so the copy isn't clustered: a model with many tests stays spread over tasks.
    staged_path = fresh_path(spark, "inspection-staging")
    with_year(read_named(spark, data_dir, "inspections").select(*TEXT_COLUMNS)).write.parquet(staged_path)
    return cohort_features(spark.read.parquet(staged_path), make, model)


# --------------------------------------------------------------------------- jobs

def inspection_cohort_features(spark: SparkSession, data_dir: str, make: str = DEFAULT_MAKE,
                               model: str = DEFAULT_MODEL) -> DataFrame:
    """Typed, complete features of one make and model's first pass/fail inspections."""
    return cohort_features(read_named(spark, data_dir, "inspections"), make, model)


def inspection_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mileage, engine size and first-use year of every test, NULL where the text is unusable."""
    tests = distinct_tests(read_named(spark, data_dir, "inspections"),
                           ["test_id", "test_mileage", "cylinder_capacity", "first_use_date"])
    return tests.select("test_id", to_int(F.col("test_mileage")).alias("mileage"),
                        to_int(F.col("cylinder_capacity")).alias("cylinder"),
                        year_of_iso_day(F.col("first_use_date")).alias("year"))


def inspection_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every test, with its reason, kept in a quarantine table of its own."""
    quarantine_path = fresh_path(spark, "inspection-quarantine")
    inspection_problems(read_named(spark, data_dir, "inspections")).write.parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def vehicle_test_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: tests, failures, first and last test date, and the latest result.

    One aggregation per vehicle with a partial step, so the placeholder vehicle
    id that holds many rows is reduced before the shuffle.
    """
    tests = distinct_tests(read_named(spark, data_dir, "inspections"),
                           ["vehicle_id", "test_id", "test_date", "test_result"])
    latest = F.max(F.struct("test_date", F.col("test_id").try_cast("long"), "test_result"))
    out = tests.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count_if(F.col("test_result") == "F").alias("n_fail"),
        F.min("test_date").alias("first_test"),
        F.max("test_date").alias("last_test"),
        latest.alias("_latest"),
    )
    return out.select("vehicle_id", "n_tests", "n_fail", "first_test", "last_test",
                      F.col("_latest.test_result").alias("last_result"))


def inspection_mileage_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests with a lower mileage than the vehicle's last readable one, and how many miles are missing.

    A vehicle has a few tests; the id that unregistered vehicles share is left out.
    """
    tests = read_named(spark, data_dir, "inspections").where(F.col("vehicle_id") != UNREGISTERED)
    tests = distinct_tests(tests, ["vehicle_id", "test_id", "test_date", "test_mileage"]).withColumn("mileage", to_int(F.col("test_mileage")))
    order = Window.partitionBy("vehicle_id").orderBy("test_date", F.col("test_id").try_cast("long"))
    columns = ["test_id", "test_date", "mileage"]
    read = tests.where("mileage is not null").select("vehicle_id", *columns, *(F.lag(c).over(order).alias(f"prev_{c}") for c in columns))
    return read.where("mileage < prev_mileage").withColumn("miles_lost", F.col("prev_mileage") - F.col("mileage"))


def monthly_vehicle_sketches(inspections: DataFrame) -> DataFrame:
    """(make, month, vehicles): a mergeable sketch of the vehicles of each make tested in each month.

    Sketches have a relative standard deviation of 0.8 % and are exact while they hold few vehicles.
    """
    day = parse_iso_day(F.col("test_date"))
    tests = inspections.select("make", F.trunc(day, "month").alias("month"), "vehicle_id").where("month is not null")
    return tests.groupBy("make", "month").agg(F.hll_sketch_agg("vehicle_id", 14).alias("vehicles"))


def vehicles_of_periods(sketches: DataFrame, months: int) -> DataFrame:
    """(make, month, n): different vehicles in the ``months`` months that end with each stored month, from sketches alone."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k))
    reached = sketches.select("make", F.explode(ends).alias("month"), "vehicles", F.col("month").alias("own"))
    united = reached.groupBy("make", "month").agg(F.hll_union_agg("vehicles").alias("vehicles"), F.max("own").alias("last"))
    return united.where("last = month").select("make", "month", F.hll_sketch_estimate("vehicles").alias("n"))


def active_vehicles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different vehicles tested per make in each month and in the year that ends with it, from stored monthly sketches."""
    path = fresh_path(spark, "vehicle-sketches")
    monthly_vehicle_sketches(read_named(spark, data_dir, "inspections")).write.parquet(path)
    sketches = spark.read.parquet(path)
    year = vehicles_of_periods(sketches, 12).select(F.col("make").alias("of"), F.col("month").alias("end"), F.col("n").alias("n_year"))
    months = sketches.select("make", "month", F.hll_sketch_estimate("vehicles").alias("n_month"))
    return months.join(year, F.col("make").eqNullSafe(F.col("of")) & (F.col("month") == F.col("end"))).select("make", "month", "n_month", "n_year")


def inspection_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate of first pass/fail inspections per make, model and first-use year."""
    chosen = cohort(read_named(spark, data_dir, "inspections"), {"test_type": "NT", "test_result": ["F", "P"]})
    tests = with_year(distinct_tests(chosen, ["test_id", "make", "model", "first_use_date", "test_result"]))
    out = tests.groupBy("make", "model", "year").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count_if(F.col("test_result") == "F").alias("n_fail"),
    )
    return out.withColumn("fail_rate", F.col("n_fail") / F.col("n_tests"))


def _age() -> Column:
    """Calendar years from a test's first-use date to the test."""
    return year_of_iso_day(F.col("test_date")) - year_of_iso_day(F.col("first_use_date"))


def inspection_model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per make and model against those expected from all vehicles of the same age and mileage.

    Tests are counted by age, mileage band, make and model once; peers and models are both summed up from these counts.
    """
    chosen = cohort(read_named(spark, data_dir, "inspections"), {"test_type": "NT", "test_result": ["F", "P"]})
    tests = distinct_tests(chosen, ["test_id", "make", "model", "test_date", "first_use_date", "test_mileage", "test_result"])
    band = F.floor(to_int(F.col("test_mileage")) / 10_000)
    counted = tests.select("make", "model", _age().alias("age"), band.alias("band"), (F.col("test_result") == "F").cast("long").alias("failed"))
    sums = [F.sum("n").alias("n"), F.sum("f").alias("f")]
    cells = counted.where("age is not null and band is not null").groupBy("age", "band", "make", "model").agg(
        F.count("*").alias("n"), F.sum("failed").alias("f"))
    peers = cells.groupBy("age", "band").agg(*sums).select("age", "band", (F.col("f") / F.col("n")).alias("share"))
    out = cells.join(peers, ["age", "band"]).groupBy("make", "model").agg(
        F.sum("n").alias("n_tests"), F.sum("f").alias("n_fail"), F.sum(F.col("n") * F.col("share")).alias("expected_fail"))
    return out.withColumn("ratio", F.try_divide(F.col("n_fail").cast("double"), "expected_fail"))


def estimate_mileage(tests: DataFrame, least: int = 20, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """(test_id, mileage, estimate) of the tests held out or without a mileage; ``tests`` has test_id, age and mileage.

    The estimate is the median mileage of the other tests of vehicles of that age. Ages that are unknown or have
    fewer than ``least`` such tests take the median of all, 0 if there is none.
    """
    wanted = F.col("mileage").isNull() | hash_split_flag(F.col("test_id"), test_share, seed)
    known = tests.where(~wanted)
    median = F.greatest(F.percentile_approx("mileage", 0.5), F.lit(0)).cast("double")
    overall = known.agg(median).first()[0] or 0.0
    by_age = known.groupBy("age").agg(median.alias("typical"), F.count("*").alias("n")).where(F.col("n") >= least)
    return tests.where(wanted).join(by_age, "age", "left").select("test_id", "mileage", F.coalesce("typical", F.lit(overall)).alias("estimate"))


def inspection_mileage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated mileage of tests without a readable one, and of held-out tests, whose mean absolute error is logged."""
    tests = distinct_tests(read_named(spark, data_dir, "inspections"), ["test_id", "test_date", "first_use_date", "test_mileage"])
    path = fresh_path(spark, "mileage-estimates")
    estimate_mileage(tests.select("test_id", _age().alias("age"), to_int(F.col("test_mileage")).alias("mileage"))).write.parquet(path)
    estimates = spark.read.parquet(path)
    report = estimates.agg(F.count("mileage").alias("n"), F.avg(F.abs(F.col("mileage") - F.col("estimate"))).alias("error")).first()
    log.info("mean absolute error of estimated mileages %s over %s held-out tests", report["error"], report["n"])
    return estimates


def distinct_vehicles_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per make (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = read_named(spark, data_dir, "inspections")
    return rows.groupBy("make").agg(F.approx_count_distinct("vehicle_id", rsd).alias("n_vehicles"))


def inspection_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42,
                                test_share: float = 0.3) -> DataFrame:
    """Held-out flag per cohort test, decided by seed and test_id alone."""
    features = cohort_features(read_named(spark, data_dir, "inspections"))
    return features.select("test_id", hash_split_flag(F.col("test_id"), test_share, seed).alias("is_test"))


def category_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes the model's indexers give fuel type and test result, with each value's row count.

    One multi-column indexer fit gives both code lists; the row counts come
    from one aggregation over (column, value) pairs.
    """
    columns = ["fuel_type", "test_result"]
    features = cohort_features(read_named(spark, data_dir, "inspections"))
    fitted = StringIndexer(inputCols=columns, outputCols=[f"{c}_code" for c in columns],
                           stringOrderType="frequencyDesc").fit(features)
    codes = spark.createDataFrame(
        [(c, v, float(i)) for c, labels in zip(columns, fitted.labelsArray) for i, v in enumerate(labels)],
        "column_name string, value string, code double")
    pairs = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p"))
    counts = pairs.groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    return codes.join(counts, ["column_name", "value"]).select("column_name", "value", "code", "n")


def feature_vector_index(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Which features the vector indexer treats as categorical, and their category order."""
    features = cohort_features(read_named(spark, data_dir, "inspections"))
    schema = "position int, feature string, n_distinct bigint, categorical boolean, categories array<double>"
    if features.isEmpty():
        return spark.createDataFrame([(i, feature, 0, True, []) for i, feature in enumerate(FEATURES)], schema)
    coded = string_indexer("fuel_type", "fuel_type_code").fit(features).transform(features)
    order = ["test_mileage", "fuel_type_code", "year", "cylinder_capacity"]
    vectors = VectorAssembler(inputCols=order, outputCol="v").transform(coded)
    category_maps = VectorIndexer(inputCol="v", outputCol="vi", maxCategories=max_categories).fit(vectors).categoryMaps
    distinct = coded.agg(*[F.countDistinct(c).alias(c) for c in order]).first()
    rows = []
    for position, column in enumerate(order):
        mapping = category_maps.get(position)
        categories = [float(v) for v, _ in sorted(mapping.items(), key=lambda kv: kv[1])] if mapping else []
        rows.append((position, FEATURES[position], int(distinct[column]), mapping is not None, categories))
    return spark.createDataFrame(rows, schema)


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test's result code and the label decoded from that code (always equal to the result)."""
    features = cohort_features(read_named(spark, data_dir, "inspections"))
    indexer = string_indexer("test_result", "code").fit(features)
    coded = indexer.transform(features)
    decoder = IndexToString(inputCol="code", outputCol="decoded", labels=list(indexer.labelsArray[0]))
    return decoder.transform(coded).select("test_id", "code", "decoded")


def prediction_accuracy(spark: SparkSession, data_dir: str, mileage_limit: int = 100_000) -> DataFrame:
    """Accuracy and error of a mileage rule (fail above ``mileage_limit``) on the cohort."""
    features = cohort_features(read_named(spark, data_dir, "inspections"))
    scored = features.withColumn(
        "prediction", F.when(F.col("test_mileage") > mileage_limit, F.lit("F")).otherwise(F.lit("P")))
    return accuracy(scored, "test_result", "prediction")


def inspection_gbt_train_score(spark: SparkSession, data_dir: str, make: str = DEFAULT_MAKE,
                               model: str = DEFAULT_MODEL, reuse: bool = False,
                               model_path: str | None = None, export_path: str | None = None) -> DataFrame:
    """Stage the export, train boosted trees on the cohort, score and export held-out tests, log accuracy.

    Held-out tests are scored once into a table in the work folder; the CSV
    export, the accuracy report and the returned rows all read that table.
    """
    features = _staged_features(spark, data_dir, make, model)
    run = train_inspection_model(features, model_path or _model_path(spark, reuse), reuse)
    scored_path = fresh_path(spark, "inspection-scores")
    run.predictions.write.parquet(scored_path)
    predictions = spark.read.parquet(scored_path)
    write_csv(predictions.drop("test_id"), export_path or fresh_path(spark, "inspection-predictions"),
              header=False, single_file=True)
    report = accuracy(predictions, "test_result", "predictedTestResult").first()
    log.info("held-out accuracy %s, error %s over %s tests", report["accuracy"], report["error"], report["n"])
    return predictions


def inspection_model_accuracy(spark: SparkSession, data_dir: str, make: str = DEFAULT_MAKE,
                              model: str = DEFAULT_MODEL) -> DataFrame:
    """Held-out accuracy and error of the pass/fail boosted trees for one make and model."""
    features = cohort_features(read_named(spark, data_dir, "inspections"), make, model)
    run = train_inspection_model(features, fresh_path(spark, "inspection-model"))
    return run.report()


def model_round_trip(spark: SparkSession, data_dir: str, reuse: bool = False,
                     model_path: str | None = None) -> DataFrame:
    """Predictions of the fitted model and of the same model saved and loaded back, per held-out test."""
    features = cohort_features(read_named(spark, data_dir, "inspections"))
    path = model_path or _model_path(spark, reuse)
    run = train_inspection_model(features, path, reuse)
    loaded = PipelineModel.load(path)
    fitted = run.predictions.select("test_id", *FEATURES, "test_result",
                                    F.col("predictedTestResult").alias("prediction_fitted"))
    both = loaded.transform(fitted)
    return both.select("test_id", "prediction_fitted", F.col("predictedTestResult").alias("prediction_loaded"))


# --------------------------------------------------------------------------- SQL statements of the results

def _int_sql(text: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,10))) AS INTEGER)"


def _year_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(year(try_strptime({text}, '%Y-%m-%d')) AS INTEGER) END")


_TESTS = "(SELECT DISTINCT ON (test_id) * FROM inspections)"

INSPECTION_COHORT_FEATURES_SQL = f"""
WITH typed AS (
    SELECT test_id, test_result, {_int_sql('test_mileage')} AS test_mileage, fuel_type,
           {_year_sql('first_use_date')} AS year, {_int_sql('cylinder_capacity')} AS cylinder_capacity
    FROM {_TESTS}
    WHERE test_type = 'NT' AND test_result IN ('F', 'P') AND make = 'VELLORA' AND model = 'STRIDE')
SELECT * FROM typed
WHERE test_mileage IS NOT NULL AND fuel_type IS NOT NULL AND year IS NOT NULL AND cylinder_capacity IS NOT NULL
"""

INSPECTION_NUMERIC_CAST_SQL = f"""
SELECT test_id, {_int_sql('test_mileage')} AS mileage, {_int_sql('cylinder_capacity')} AS cylinder,
       {_year_sql('first_use_date')} AS year
FROM {_TESTS}
"""

INSPECTION_QUARANTINE_SQL = f"""
WITH per AS (
    SELECT test_id, count(*) AS n, any_value(test_mileage) AS m, any_value(first_use_date) AS f,
           any_value(cylinder_capacity) AS c, any_value(fuel_type) AS fuel
    FROM inspections GROUP BY test_id)
SELECT test_id, 'repeated' AS reason FROM per WHERE n > 1
UNION ALL SELECT test_id, 'bad_mileage' FROM per WHERE {_int_sql('m')} IS NULL
UNION ALL SELECT test_id, 'bad_first_use_date' FROM per WHERE {_year_sql('f')} IS NULL
UNION ALL SELECT test_id, 'bad_cylinder' FROM per WHERE {_int_sql('c')} IS NULL
UNION ALL SELECT test_id, 'missing_fuel_type' FROM per WHERE fuel IS NULL OR fuel = ''
"""

VEHICLE_TEST_HISTORY_SQL = f"""
SELECT vehicle_id, count(*) AS n_tests, count(*) FILTER (WHERE test_result = 'F') AS n_fail,
       min(test_date) AS first_test, max(test_date) AS last_test,
       arg_max(test_result, (test_date, TRY_CAST(test_id AS BIGINT))) AS last_result
FROM {_TESTS} GROUP BY vehicle_id
"""

INSPECTION_FAILURE_RATES_SQL = f"""
SELECT make, model, {_year_sql('first_use_date')} AS year, count(*) AS n_tests,
       count(*) FILTER (WHERE test_result = 'F') AS n_fail,
       count(*) FILTER (WHERE test_result = 'F') / count(*) AS fail_rate
FROM {_TESTS} WHERE test_type = 'NT' AND test_result IN ('F', 'P')
GROUP BY make, model, year
"""

PREDICTION_ACCURACY_SQL = f"""
WITH f AS ({INSPECTION_COHORT_FEATURES_SQL}),
s AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE (CASE WHEN test_mileage > 100000 THEN 'F' ELSE 'P' END) = test_result) AS n_correct
      FROM f)
SELECT n, n_correct, CASE WHEN n > 0 THEN n_correct / n END AS accuracy,
       CASE WHEN n > 0 THEN 1.0 - n_correct / n END AS error
FROM s
"""

CATEGORY_STRING_INDEX_SQL = f"""
WITH f AS ({INSPECTION_COHORT_FEATURES_SQL}),
counts AS (
    SELECT 'fuel_type' AS column_name, fuel_type AS value, count(*) AS n FROM f GROUP BY fuel_type
    UNION ALL SELECT 'test_result', test_result, count(*) FROM f GROUP BY test_result)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS code, n
FROM counts
"""

LABEL_DECODE_SQL = f"""
WITH f AS ({INSPECTION_COHORT_FEATURES_SQL}),
codes AS (
    SELECT test_result, CAST(row_number() OVER (ORDER BY count(*) DESC, test_result) - 1 AS DOUBLE) AS code
    FROM f GROUP BY test_result)
SELECT f.test_id, codes.code, f.test_result AS decoded FROM f JOIN codes USING (test_result)
"""

INSPECTION_MILEAGE_ROLLBACKS_SQL = f"""
WITH read AS (
    SELECT vehicle_id, test_id, test_date, {_int_sql('test_mileage')} AS mileage FROM {_TESTS} WHERE vehicle_id <> '{UNREGISTERED}'),
pairs AS (
    SELECT *, lag(test_id) OVER w AS prev_test_id, lag(test_date) OVER w AS prev_test_date, lag(mileage) OVER w AS prev_mileage
    FROM read WHERE mileage IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY test_date, CAST(test_id AS BIGINT)))
SELECT *, prev_mileage - mileage AS miles_lost FROM pairs WHERE mileage < prev_mileage
"""

INSPECTION_MODEL_RELIABILITY_SQL = f"""
WITH tests AS (
    SELECT make, model, CAST(test_result = 'F' AS INTEGER) AS failed, {_year_sql('test_date')} - {_year_sql('first_use_date')} AS age,
           floor({_int_sql('test_mileage')} / 10000) AS band
    FROM {_TESTS} WHERE test_type = 'NT' AND test_result IN ('F', 'P')),
expected AS (
    SELECT *, avg(failed) OVER (PARTITION BY age, band) AS share FROM tests WHERE age IS NOT NULL AND band IS NOT NULL)
SELECT make, model, count(*) AS n_tests, CAST(sum(failed) AS BIGINT) AS n_fail, sum(share) AS expected_fail,
       CASE WHEN sum(share) > 0 THEN sum(failed) / sum(share) END AS ratio
FROM expected GROUP BY make, model
"""
