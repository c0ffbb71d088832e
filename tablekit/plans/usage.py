"""Storage usage and cost jobs over daily usage reports.

Accounts report their stored row count and average row size per day. Reports
can arrive weeks late, be repeated exactly, or be corrected by a later report
for the same account and day; the report with the latest ``reported_at``
counts, even when its figures are NULL. From the current report of each day:

* volume in GB = rows × KB per row / 1024 / 1024, rounded half to even;
* cost = GB × price per GB (0.15214); cost_log = natural log of a positive cost.

Totals multiply the summed whole GB by the price, which equals the sum of the
daily costs and does not depend on the order in which partitions are added.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.numbers import PRICE_PER_GB, safe_log, storage_cost, storage_gb
from tablekit.operators.growth import successive_ratio
from tablekit.operators.histogram import density_histogram, density_histogram_sql
from tablekit.operators.merge import latest_per_key
from tablekit.session import fresh_path
from tablekit.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot
from tablekit.sources.tables import read_named

DAY_KEY = ["account_id", "usage_day"]
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def current_reports(reports: DataFrame) -> DataFrame:
    """The latest report per account and day (rows, size_kb).

    ``reported_at`` is never NULL and reports equal in it are copies, so this is a hash aggregation.
    """
    return latest_per_key(reports, DAY_KEY, ["reported_at"], ["rows", "size_kb"], order_is_total=True)


def daily_cost(current: DataFrame, price_per_gb: float = PRICE_PER_GB) -> DataFrame:
    """Add total_size_gb, cost and cost_log to current daily reports."""
    gb = storage_gb(F.col("rows"), F.col("size_kb"))
    return (current.withColumn("total_size_gb", gb)
            .withColumn("cost", storage_cost(F.col("total_size_gb"), price_per_gb))
            .withColumn("cost_log", safe_log(F.col("cost"))))


def cost_totals(daily: DataFrame, by: list[str], price_per_gb: float = PRICE_PER_GB) -> DataFrame:
    """Days with a cost, summed GB and cost per group; sums are NULL when no day has a cost."""
    return daily.groupBy(*by).agg(
        F.count("cost").alias("n_days"),
        F.sum("total_size_gb").alias("total_size_gb"),
        (F.sum("total_size_gb") * F.lit(price_per_gb)).alias("total_cost"),
    )


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_cost(current_reports(read_named(spark, data_dir, "usage_daily")))


# --------------------------------------------------------------------------- jobs

MERGED_SCHEMA = ("account_id bigint, usage_day date, rows double, size_kb double, reported_at timestamp, "
                 "report_times array<timestamp>")


def merge_into_usage_table(snapshot_root: str, reports: DataFrame) -> int:
    """Upsert a batch of reports into the merged usage table and publish it as the next snapshot.

    The table holds one row per (account_id, usage_day): the figures of the
    latest report and the distinct report times seen so far (a handful per day:
    the report and its corrections). Keys of the batch are merged with their
    stored row, keys without new reports are carried over, and merging the same
    reports again changes nothing. Returns the new snapshot number.
    """
    spark = reports.sparkSession
    batch = reports.groupBy(*DAY_KEY).agg(
        F.max_by("rows", "reported_at").alias("rows"),
        F.max_by("size_kb", "reported_at").alias("size_kb"),
        F.max("reported_at").alias("reported_at"),
        F.collect_set("reported_at").alias("report_times"),
    )
    previous = (read_snapshot(spark, snapshot_root) if latest_snapshot(spark, snapshot_root) is not None
                else spark.createDataFrame([], MERGED_SCHEMA))
    both = previous.select(*batch.columns).unionByName(batch)
    merged = both.groupBy(*DAY_KEY).agg(
        F.max_by("rows", "reported_at").alias("rows"),
        F.max_by("size_kb", "reported_at").alias("size_kb"),
        F.max("reported_at").alias("reported_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("report_times")))).alias("report_times"),
    )
    return write_snapshot(merged, snapshot_root)


def read_merged_usage(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The current merged usage table with n_reports, the number of distinct report times per day."""
    table = read_snapshot(spark, snapshot_root)
    return table.select(*DAY_KEY, "rows", "size_kb", "reported_at",
                        F.size("report_times").cast("long").alias("n_reports"))


def usage_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per account and day, upserted into the merged usage table; later corrections win."""
    root = fresh_path(spark, "usage-merged")
    merge_into_usage_table(root, read_named(spark, data_dir, "usage_daily"))
    return read_merged_usage(spark, root)


def daily_storage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: rows, size_kb, volume in GB, cost and log cost."""
    return _daily(spark, data_dir).select(*DAY_KEY, "rows", "size_kb", "total_size_gb", "cost", "cost_log")


def account_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: days with a cost, total GB and total cost."""
    return cost_totals(_daily(spark, data_dir), ["account_id"])


def monthly_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: accounts with any row, total GB and total cost."""
    daily = _daily(spark, data_dir).withColumn("month", F.trunc("usage_day", "month"))
    return daily.groupBy("month").agg(
        F.countDistinct("account_id").alias("n_accounts"),
        F.sum("total_size_gb").alias("total_size_gb"),
        (F.sum("total_size_gb") * F.lit(PRICE_PER_GB)).alias("total_cost"),
    )


def cost_total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram, 30 equal-width bins, of the total cost per account."""
    return density_histogram(account_cost_totals(spark, data_dir), "total_cost", 30)


def cost_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily cost per account.

    ``percentile_approx`` keeps a mergeable quantile sketch per account, so
    partial sketches are built before the shuffle; the rank error is at most
    n / accuracy.
    """
    daily = _daily(spark, data_dir).where(F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy)
    out = daily.groupBy("account_id").agg(q.alias("q"))
    return out.select("account_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def volume_jumps(daily: DataFrame, factor: float = 3, window: int = 28, least: int = 7) -> DataFrame:
    """Days whose volume is more than ``factor`` times the account's median over the ``window`` days before.

    The median is exact and counts calendar days, so gaps shorten it; a day with fewer than ``least`` volumes
    before it is not judged. A window holds at most one value per day of an account.
    """
    before = Window.partitionBy("account_id").orderBy(F.unix_date("usage_day")).rangeBetween(-window, -1)
    known = F.sort_array(F.collect_list("total_size_gb").over(before))
    middle = lambda k: F.get("known", F.floor((F.size("known") - k) / 2).cast("int"))
    judged = daily.where("total_size_gb is not null").select(*DAY_KEY, "total_size_gb", known.alias("known")).where(F.size("known") >= least)
    judged = judged.withColumn("median_gb", (middle(1) + middle(0)) / 2).where(F.col("total_size_gb") > factor * F.col("median_gb"))
    return judged.select(*DAY_KEY, "total_size_gb", "median_gb", F.try_divide("total_size_gb", "median_gb").alias("ratio"))


def usage_account_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and days whose stored volume jumped against the account's own recent median."""
    return volume_jumps(_daily(spark, data_dir))


def year_cost_forecast(daily: DataFrame, days: int = 365, years: int = 10_000, price_per_gb: float = PRICE_PER_GB) -> DataFrame:
    """Per account: the mean and the 5, 50 and 95 % quantiles of the cost of ``days`` days drawn from its known ones.

    The mean is exact. Quantiles come from ``years`` simulated totals, whose seed is the account, so a run can be
    repeated. With 10,000 of them, a quantile's share is off by 0.005 (one standard error) at most. Volumes are whole
    GB and are added up before they are priced, so equal days give equal figures. One account has a volume per day.
    """

    def draw(batches):
        for batch in batches:
            rows = []
            for account, volumes in zip(batch["account_id"], batch["volumes"]):
                picks = np.random.default_rng(account % 2**64).integers(0, len(volumes), (years, days), dtype=np.uint32)
                low, middle, high = np.quantile(volumes[picks].sum(axis=1), [0.05, 0.5, 0.95], method="inverted_cdf") * price_per_gb
                rows.append((account, len(volumes), volumes.sum() / len(volumes) * days * price_per_gb, low, middle, high))
            yield pd.DataFrame(rows, columns=["account_id", "n_days", "expected_cost", "p05", "p50", "p95"])

    # A fixed number of partitions: accounts are small rows but take long, so they must not be merged into few tasks.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = daily.where("total_size_gb is not null").select("account_id", "total_size_gb").repartition(tasks, "account_id")
    volumes = known.groupBy("account_id").agg(F.sort_array(F.collect_list("total_size_gb")).alias("volumes"))
    return volumes.mapInPandas(draw, "account_id bigint, n_days bigint, expected_cost double, p05 double, p50 double, p95 double")


def account_year_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account's storage will cost over a year, and the range the total will likely stay in."""
    return year_cost_forecast(_daily(spark, data_dir))


def usage_growth_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, each day's row count over the previous reported day's, rounded, and its log.

    The window is keyed by account over at most one row per calendar day.
    """
    current = current_reports(read_named(spark, data_dir, "usage_daily"))
    return successive_ratio(current, "rows", ["account_id"], [F.col("usage_day")], carry=["usage_day"],
                            previous=[("usage_day", "prev_day")])


def late_report_audit(reports: DataFrame, days: int = 7) -> DataFrame:
    """Per account: distinct reports, those later than ``days`` × 24 h after their day began, and the largest delay in hours."""
    distinct = reports.select("account_id", "usage_day", "reported_at").distinct()
    delay = F.unix_micros("reported_at") - F.unix_date("usage_day").cast("long") * F.lit(MICROS_PER_DAY)
    return distinct.withColumn("_delay", delay).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(F.col("_delay") > F.lit(days * MICROS_PER_DAY)).alias("n_late"),
        F.floor(F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).cast("long").alias("max_delay_hours"),
    )


def usage_late_report_audit(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per account, how many reports arrived late and how late the latest arrival was."""
    return late_report_audit(read_named(spark, data_dir, "usage_daily"), days)


# --------------------------------------------------------------------------- SQL statements of the results

_DAILY_CTE = """
current_reports AS (
    SELECT account_id, usage_day, rows, size_kb FROM usage_daily
    QUALIFY row_number() OVER (PARTITION BY account_id, usage_day ORDER BY reported_at DESC) = 1),
daily AS (
    SELECT account_id, usage_day, rows, size_kb, round_even(rows * size_kb / 1024.0 / 1024.0, 0) AS total_size_gb
    FROM current_reports),
costed AS (
    SELECT *, total_size_gb * 0.15214 AS cost FROM daily)
"""

USAGE_REPORT_MERGE_SQL = """
SELECT account_id, usage_day, rows, size_kb, reported_at,
       count(DISTINCT reported_at) OVER (PARTITION BY account_id, usage_day) AS n_reports
FROM usage_daily
QUALIFY row_number() OVER (PARTITION BY account_id, usage_day ORDER BY reported_at DESC) = 1
"""

DAILY_STORAGE_COST_SQL = "WITH " + _DAILY_CTE + """
SELECT account_id, usage_day, rows, size_kb, total_size_gb, cost, CASE WHEN cost > 0 THEN ln(cost) END AS cost_log
FROM costed
"""

ACCOUNT_COST_TOTALS_SQL = "WITH " + _DAILY_CTE + """
SELECT account_id, count(cost) AS n_days, sum(total_size_gb) AS total_size_gb,
       sum(total_size_gb) * 0.15214 AS total_cost
FROM costed GROUP BY account_id
"""

MONTHLY_COST_TOTALS_SQL = "WITH " + _DAILY_CTE + """
SELECT CAST(date_trunc('month', usage_day) AS DATE) AS month, count(DISTINCT account_id) AS n_accounts,
       sum(total_size_gb) AS total_size_gb, sum(total_size_gb) * 0.15214 AS total_cost
FROM costed GROUP BY 1
"""

COST_TOTAL_HISTOGRAM_SQL = density_histogram_sql(
    "WITH " + _DAILY_CTE + " SELECT sum(total_size_gb) * 0.15214 AS x FROM costed GROUP BY account_id")

USAGE_GROWTH_RATIO_SQL = "WITH " + _DAILY_CTE + """,
ordered AS (
    SELECT account_id, usage_day, rows, lag(usage_day) OVER w AS prev_day, lag(rows) OVER w AS prev_rows,
           row_number() OVER w AS pos
    FROM current_reports WINDOW w AS (PARTITION BY account_id ORDER BY usage_day)),
ratios AS (
    SELECT account_id, usage_day, prev_day, CASE WHEN prev_rows <> 0 THEN rows / prev_rows END AS ratio
    FROM ordered WHERE pos > 1)
SELECT account_id, usage_day, prev_day, ratio, round_even(ratio * 10000, 0) / 10000 AS ratio_4,
       CASE WHEN ratio > 0 THEN ln(ratio) END AS log_ratio
FROM ratios
"""

USAGE_LATE_REPORT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT account_id, usage_day, reported_at FROM usage_daily),
delays AS (SELECT account_id, epoch_us(reported_at) - (usage_day - DATE '1970-01-01') * 86400000000 AS delay FROM d)
SELECT account_id, count(*) AS n_reports, count(*) FILTER (WHERE delay > 7 * 86400000000) AS n_late,
       CAST(floor(max(delay) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM delays GROUP BY account_id
"""

USAGE_ACCOUNT_ANOMALIES_SQL = "WITH " + _DAILY_CTE + """,
known AS (SELECT account_id, usage_day, total_size_gb FROM daily WHERE total_size_gb IS NOT NULL),
medians AS (
    SELECT account_id, usage_day, total_size_gb, count(*) OVER w AS n, median(total_size_gb) OVER w AS median_gb FROM known
    WINDOW w AS (PARTITION BY account_id ORDER BY usage_day
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT account_id, usage_day, total_size_gb, median_gb, CASE WHEN median_gb <> 0 THEN total_size_gb / median_gb END AS ratio
FROM medians WHERE n >= 7 AND total_size_gb > 3 * median_gb
"""
