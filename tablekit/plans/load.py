"""Service load jobs: capacity classes from load readings, their distribution, and a capacity forest.

A reading carries a centred load signal. Its demand is the signal squared,
rounded half to even, times 2; its capacity size class is the square root of
demand plus one, rounded half to even. The hour of day (UTC) of the reading and
its demand predict the size class.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.numbers import capacity_demand, capacity_size, magnitude
from tablekit.operators.histogram import density_histogram, density_histogram_sql
from tablekit.operators.ml import accuracy, forest_pipeline, split
from tablekit.session import fresh_path
from tablekit.sources.tables import read_named

log = logging.getLogger(__name__)

MICROS_PER_HOUR = 3_600_000_000
FRESH_CUT = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def hour_of_day(ts: str) -> Column:
    """Hour of day 0 to 23 of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.expr(f"unix_micros({ts}) div {MICROS_PER_HOUR}"), F.lit(24)).cast("int")


def hour_start(ts: str) -> Column:
    """Start of the UTC clock hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.expr(f"unix_micros({ts}) div {MICROS_PER_HOUR} * {MICROS_PER_HOUR}"))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id: repeated deliveries of a reading are identical rows, so a
    plain ``distinct`` (a hash aggregation) removes them."""
    return readings.distinct()


def label_capacity(readings: DataFrame) -> DataFrame:
    """Add hour, demand and size to readings; NULL signal gives NULL demand and size."""
    return (readings.withColumn("hour", hour_of_day("ts"))
            .withColumn("demand", capacity_demand(F.col("signal")))
            .withColumn("size", capacity_size(F.col("demand"))))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_capacity(distinct_readings(read_named(spark, data_dir, "load_readings")))


def _staged_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings with a signal, written once for the several passes of training and scoring."""
    readings = distinct_readings(read_named(spark, data_dir, "load_readings").select("reading_id", "ts", "signal"))
    path = fresh_path(spark, "capacity-labels")
    label_capacity(readings.where(F.col("signal").isNotNull())).write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- jobs

def capacity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day, demand and capacity size class of every distinct reading."""
    return _labelled(spark, data_dir).select("reading_id", "service_id", "ts", "hour", "demand", "size")


def scaling_plan(labelled: DataFrame, percent: float = 95) -> DataFrame:
    """Per service and hour of day: the size that covers ``percent`` % of its readings, and the step from the hour before.

    Readings are first counted by size, so a service of any weight comes down to a few counts per hour, from
    which the exact quantile is taken. Hours without readings have no size; hour 23 comes before hour 0.
    """
    counts = labelled.groupBy("service_id", "hour", "size").agg(F.count("*").alias("n"))
    sizes = F.sort_array(F.collect_list(F.when(F.col("size").isNotNull(), F.struct("size", "n"))))
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda t, s: t + s["n"])
    hours = counts.groupBy("service_id", "hour").agg(sizes.alias("sizes")).withColumn("n_readings", total(F.col("sizes")))
    enough = F.filter(F.sequence(F.lit(1), F.size("sizes")), lambda k: total(F.slice("sizes", 1, k)) * 100 >= F.col("n_readings") * percent)
    size = F.when(F.size("sizes") > 0, F.get("sizes", F.get(enough, F.lit(0)) - 1)["size"])
    day = hours.groupBy("service_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("n_readings", size.alias("size"))))).alias("day"))
    day = day.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    now, before = F.try_element_at("day", "hour"), F.try_element_at("day", F.pmod(F.col("hour") - 1, F.lit(24)))
    return day.select("service_id", "hour", F.coalesce(now["n_readings"], F.lit(0)).alias("n_readings"), now["size"].alias("size"),
                      (now["size"] - before["size"]).alias("step"))


def service_scaling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to scale each service up or down over the day."""
    return scaling_plan(_labelled(spark, data_dir))


def plan_backtest(labelled: DataFrame, cut: dt.datetime = FRESH_CUT, percent: float = 95) -> DataFrame:
    """Per service, how the plan made from the readings before ``cut`` fits the later ones.

    Of the readings judged (those with a size), ``n_unplanned`` have no planned size, ``n_short`` need more than was
    planned, and ``idle`` adds up the capacity planned beyond need. Readings are counted by size before they meet the plan.
    """
    late = F.col("ts") >= F.lit(cut).cast("timestamp")
    plan = scaling_plan(labelled.where(~late), percent).select("service_id", "hour", F.col("size").alias("planned"))
    judged = labelled.where(late & F.col("size").isNotNull()).groupBy("service_id", "hour", "size").agg(F.count("*").alias("n"))
    total = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    spare = F.greatest(F.col("planned") - F.col("size"), F.lit(0.0)) * F.col("n")
    out = judged.join(plan, ["service_id", "hour"], "left").groupBy("service_id").agg(
        F.sum("n").alias("n_readings"), total(F.col("planned").isNull()).alias("n_unplanned"),
        total(F.col("size") > F.col("planned")).alias("n_short"),
        F.sum(F.when(F.col("planned").isNotNull(), spare).otherwise(0.0)).alias("idle"))
    share = F.try_divide(F.col("n_short").cast("double"), F.col("n_readings") - F.col("n_unplanned"))
    return out.select("service_id", "n_readings", "n_unplanned", "n_short", share.alias("short_share"), "idle")


def service_plan_backtest(spark: SparkSession, data_dir: str, cut: dt.datetime = FRESH_CUT, percent: float = 95) -> DataFrame:
    """How often the hourly scaling plan was too small for the load after it, and how much capacity stood idle."""
    return plan_backtest(_labelled(spark, data_dir), cut, percent)


def signal_magnitude(spark: SparkSession, data_dir: str, digits: int = 2) -> DataFrame:
    """Absolute signal rounded half to even at ``digits`` places, per distinct reading."""
    readings = distinct_readings(read_named(spark, data_dir, "load_readings").select("reading_id", "signal"))
    return readings.select("reading_id", magnitude(F.col("signal"), digits).alias("magnitude"))


def signal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram, 30 equal-width bins, of the load signal of distinct readings."""
    readings = distinct_readings(read_named(spark, data_dir, "load_readings").select("reading_id", "signal"))
    return density_histogram(readings, "signal", 30)


def train_capacity_forest(train: DataFrame, trees: int = 100, depth: int = 12, seed: int = 42):
    """Fit a forest of ``trees`` trees predicting size from (hour, demand).

    Only the three columns the forest needs are persisted during the fit.
    """
    rows = train.select("hour", "demand", "size").persist(StorageLevel.MEMORY_AND_DISK)
    if rows.isEmpty():
        raise ValueError("no load reading to learn from")
    model = forest_pipeline(["hour", "demand"], "size", trees, depth, seed).fit(rows)
    rows.unpersist()
    return model


def score_capacity(model, rows: DataFrame) -> DataFrame:
    """Predicted size beside each reading."""
    scored = model.transform(rows)
    return scored.select("reading_id", "hour", "demand", "size", F.col("prediction").alias("predicted_size"))


def capacity_forest_train_score(spark: SparkSession, data_dir: str, test_share: float = 0.3,
                                seed: int = 42) -> DataFrame:
    """Train the capacity forest on about 70% of readings (by reading_id) and score the rest.

    The held-out readings are scored once into a table in the work folder; the
    accuracy report and the returned rows read that table.
    """
    rows = _staged_labels(spark, data_dir)
    train, test = split(rows, "reading_id", test_share, seed)
    model = train_capacity_forest(train)
    scored_path = fresh_path(spark, "capacity-scores")
    score_capacity(model, test).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    report = capacity_accuracy(scored).first()
    log.info("capacity forest held-out accuracy %s over %s readings", report["accuracy"], report["n"])
    return scored


def capacity_fresh_score(spark: SparkSession, data_dir: str, cut: dt.datetime = FRESH_CUT) -> DataFrame:
    """Train on readings before ``cut`` and score the later, unseen period."""
    rows = _staged_labels(spark, data_dir)
    cut_ts = F.lit(cut).cast("timestamp")
    model = train_capacity_forest(rows.where(F.col("ts") < cut_ts))
    return score_capacity(model, rows.where(F.col("ts") >= cut_ts))


def capacity_accuracy(scored: DataFrame) -> DataFrame:
    """Share of scored readings whose predicted size equals the size."""
    return accuracy(scored, "size", "predicted_size")


def capacity_forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error of the capacity forest (70/30 split by reading_id)."""
    return capacity_accuracy(capacity_forest_train_score(spark, data_dir))


# --------------------------------------------------------------------------- SQL statements of the results

_DISTINCT = "SELECT DISTINCT ON (reading_id) * FROM load_readings"

CAPACITY_LABEL_SQL = f"""
WITH r AS ({_DISTINCT}),
d AS (SELECT reading_id, service_id, ts, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
             round_even(signal * signal, 0) * 2.0 AS demand FROM r)
SELECT reading_id, service_id, ts, hour, demand, round_even(sqrt(demand) + 1.0, 0) AS size FROM d
"""

SIGNAL_MAGNITUDE_SQL = f"""
WITH r AS ({_DISTINCT})
SELECT reading_id, round_even(abs(signal) * 100.0, 0) / 100.0 AS magnitude FROM r
"""

SIGNAL_HISTOGRAM_SQL = density_histogram_sql(f"SELECT signal AS x FROM ({_DISTINCT})")

SERVICE_SCALING_PLAN_SQL = f"""
WITH labelled AS ({CAPACITY_LABEL_SQL}),
hours AS (SELECT service_id, CAST(unnest(range(24)) AS INTEGER) AS hour FROM (SELECT DISTINCT service_id FROM labelled)),
plan AS (
    SELECT h.service_id, h.hour, count(l.size) AS n_readings, quantile_disc(l.size, 0.95) AS size
    FROM hours h LEFT JOIN labelled l ON l.service_id = h.service_id AND l.hour = h.hour GROUP BY ALL)
SELECT p.service_id, p.hour, p.n_readings, p.size, p.size - b.size AS step
FROM plan p JOIN plan b ON b.service_id = p.service_id AND b.hour = (p.hour + 23) % 24
"""

SERVICE_PLAN_BACKTEST_SQL = f"""
WITH labelled AS ({CAPACITY_LABEL_SQL}),
plan AS (
    SELECT service_id, hour, quantile_disc(size, 0.95) AS planned FROM labelled
    WHERE ts < TIMESTAMPTZ '2023-07-01 00:00:00+00' GROUP BY ALL),
judged AS (
    SELECT l.service_id, l.size, p.planned FROM labelled l LEFT JOIN plan p USING (service_id, hour)
    WHERE l.ts >= TIMESTAMPTZ '2023-07-01 00:00:00+00' AND l.size IS NOT NULL)
SELECT service_id, count(*) AS n_readings, count(*) FILTER (planned IS NULL) AS n_unplanned, count(*) FILTER (size > planned) AS n_short,
       CASE WHEN count(planned) > 0 THEN count(*) FILTER (size > planned) / count(planned) END AS short_share,
       coalesce(sum(planned - size) FILTER (planned > size), 0) AS idle
FROM judged GROUP BY service_id
"""
