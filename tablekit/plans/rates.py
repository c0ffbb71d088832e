"""Daily exchange-rate jobs: clean delivered rate lines and load them into the stored rate table.

The feed arrives as CSV lines (``Date``, ``Country``, ``Value`` as raw text,
with the delivering file, its line number and load time). A line is usable
when ``Date`` is a real day written exactly ``yyyy-MM-dd``; other lines are
quarantined with a reason. ``Value`` is read as a decimal (plain or exponent
form) rounded half up to 6 places, and unreadable or missing values become 0.
``Country`` is kept exactly as delivered.

Per key ``(RateDate, Country)`` the winning line has the latest ``loaded_at``,
then the greatest ``source_file``, then the greatest ``line_no``. Loading
replaces the stored value of every key that has a winner, appends the keys the
store lacks and deletes nothing.

Each ``*_SQL`` constant states the same result in SQL over tables named
``rate_feed`` and ``daily_rates``; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.dates import parse_iso_day
from tablekit.functions.numbers import to_decimal
from tablekit.operators.calendar import fill_days
from tablekit.operators.clean import LabeledColumn, fill_missing, rename, select_labeled
from tablekit.operators.csv_files import column_types, csv_lines, open_csv_files
from tablekit.operators.growth import ratio_columns
from tablekit.operators.merge import (
    apply_updates,
    classify_changes,
    latest_per_key,
    lookup,
    new_keys,
    upsert,
)
from tablekit.operators.ranking import global_row_number, head, with_previous
from tablekit.session import fresh_path
from tablekit.sources.files import NULL_MARKER, scan_csv_folder
from tablekit.sources.partitions import upsert_partitions, write_partitions
from tablekit.sources.snapshots import read_history, read_snapshot, write_snapshot
from tablekit.sources.tables import read_named

KEYS = ["RateDate", "Country"]
WINNER_ORDER = ["loaded_at", "source_file", "line_no"]
DELIVERY = ["source_file", "loaded_at"]
RAW_COLUMNS = ["Date", "Country", "Value"]
VALUE_TYPE = T.DecimalType(18, 6)

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- cleaning

def tag_rate_lines(feed: DataFrame) -> DataFrame:
    """Add the parsed ``RateDate`` and ``parsed_value`` and a quarantine ``reason`` to each raw line.

    ``reason`` is NULL for a usable line, 'missing_date' for a NULL or empty
    ``Date`` and 'bad_date' for any other text that is not a real ``yyyy-MM-dd`` day.
    """
    day = parse_iso_day(F.col("Date"))
    reason = (F.when(F.col("Date").isNull() | (F.col("Date") == ""), F.lit("missing_date"))
              .when(day.isNull(), F.lit("bad_date")))
    return feed.select(
        "*",
        day.alias("RateDate"),
        to_decimal(F.col("Value")).alias("parsed_value"),
        reason.alias("reason"),
    )


def clean_rate_lines(feed: DataFrame) -> DataFrame:
    """Usable lines, typed: source_file, line_no, loaded_at, RateDate, Country, Value. Repeats are kept."""
    tagged = tag_rate_lines(feed).where(F.col("reason").isNull())
    typed = rename(tagged.drop("Value", "Date"), {"parsed_value": "Value"})
    typed = fill_missing(typed, 0, subset=["Value"])
    return typed.select("source_file", "line_no", "loaded_at", "RateDate", "Country",
                        F.col("Value").cast(VALUE_TYPE).alias("Value"))


def quarantine_rate_lines(feed: DataFrame) -> DataFrame:
    """Unusable lines with their raw text and the reason they were set aside."""
    return (tag_rate_lines(feed).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "loaded_at", "Date", "Country", "Value", "reason"))


def winning_rates(clean: DataFrame) -> DataFrame:
    """One row per key: the value of its winning line."""
    return latest_per_key(clean, KEYS, WINNER_ORDER, ["Value"])


def load_rates(stored: DataFrame, feed: DataFrame, action: str | None = "action") -> DataFrame:
    """The stored table after loading a feed (see the module description)."""
    return upsert(stored.select(*KEYS, "Value"), winning_rates(clean_rate_lines(feed)), KEYS, ["Value"], action,
                  check_unique=False)


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_named(spark, data_dir, "daily_rates"), read_named(spark, data_dir, "rate_feed")


def load_and_publish(stored: DataFrame, lines: DataFrame, root: str, rejected: DataFrame | None = None) -> DataFrame:
    """Load delivered lines into the stored rates and publish the table below ``root``.

    Writes ``quarantine`` (unusable lines with their reason, plus ``rejected`` ones of the same columns),
    stages the winning value of every key, and publishes the loaded table as the next snapshot of ``rates``.
    Logs how many rows were inserted, updated and kept, and returns the published rows with their action.

    ``stored`` is only read, and a snapshot counts once it is complete, so after a stop half way the same
    call ends in the same table.
    """
    spark = stored.sparkSession
    quarantine = quarantine_rate_lines(lines)
    quarantine = quarantine if rejected is None else quarantine.unionByName(rejected)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    winning_rates(clean_rate_lines(lines)).write.mode("overwrite").parquet(f"{root}/winners")
    winners = spark.read.parquet(f"{root}/winners")
    number = write_snapshot(upsert(stored.select(*KEYS, "Value"), winners, KEYS, ["Value"], "action", check_unique=False), f"{root}/rates")
    loaded = read_snapshot(spark, f"{root}/rates", number)
    counts = {r["action"]: r["count"] for r in loaded.groupBy("action").count().collect()}
    log.info("rates snapshot %d: %d inserted, %d updated, %d kept", number, *(counts.get(a, 0) for a in ("insert", "update", "keep")))
    return loaded


# --------------------------------------------------------------------------- delivered files

def parse_rate_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines, rejected) of delivered CSV files, one file per row: path, modification_time, content.

    Columns are found by their names in the file's first line, in any order; empty fields are NULL. Files that
    are empty, not UTF-8 or lack a column are rejected whole. So are lines with more or fewer fields than the
    first line, and lines with a quote that isn't closed or is closed before the end of its field.
    """
    opened = open_csv_files(files.select(F.col("path").alias("source_file"), F.col("modification_time").alias("loaded_at"), "content"))
    lacks = F.lit(False)
    for name in RAW_COLUMNS:
        lacks = lacks | (F.array_position("names", name) == 0)
    opened = opened.withColumn("reason", F.coalesce("reason", F.when(lacks, "missing_column")))
    lines = csv_lines(opened)
    values = [F.nullif(F.get("fields", (F.array_position("names", name) - 1).cast("int")), F.lit("")).alias(name) for name in RAW_COLUMNS]
    whole_files = opened.where("reason is not null").select("source_file", F.lit(0).alias("line_no"), "loaded_at", "reason")
    bad_lines = lines.where("reason is not null").select("source_file", "line_no", "loaded_at", "reason")
    rejected = whole_files.union(bad_lines).select("source_file", "line_no", "loaded_at", *(F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS), "reason")
    return lines.where("reason is null").select("source_file", "line_no", "loaded_at", *values), rejected


def load_rate_months(store: str, feed: DataFrame, work: str) -> DataFrame:
    """Load a feed into rates stored by month; only months that change are rewritten.

    Writes unusable lines to ``quarantine`` below ``work``, a folder for this one load. Returns the months the
    feed has rates for, with n_inserts and n_changed. See ``upsert_partitions`` for what a restart does.
    """
    quarantine_rate_lines(feed).write.mode("overwrite").parquet(f"{work}/quarantine")
    winners = winning_rates(clean_rate_lines(feed)).withColumn("month", F.trunc("RateDate", "month"))
    return upsert_partitions(store, winners, KEYS, ["Value"], "month", work)


# --------------------------------------------------------------------------- jobs

def rate_feed_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rate table after loading the delivered CSV files, each row tagged insert, update or keep."""
    lines, rejected = parse_rate_files(read_named(spark, data_dir, "rate_files"))
    return load_and_publish(read_named(spark, data_dir, "daily_rates"), lines, fresh_path(spark, "rate-files-load"), rejected)


def rate_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column of every delivered CSV file, with its counts of values and missing fields."""
    return column_types(read_named(spark, data_dir, "rate_files"))


def rate_feed_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the rate table kept by month: per month, its rows before and after and what changed."""
    stored, feed = _tables(spark, data_dir)
    root = fresh_path(spark, "rate-months")
    store = f"{root}/rates"
    by_month = stored.select(*KEYS, "Value", F.trunc("RateDate", "month").alias("month"))
    write_partitions(by_month, store, "month", KEYS)
    changes = load_rate_months(store, feed, f"{root}/load")
    after = spark.read.schema(by_month.schema).parquet(store).groupBy("month").agg(F.count("*").alias("n_after"))
    return after.join(changes, "month", "left").fillna(0).select(
        "month", (F.col("n_after") - F.col("n_inserts")).alias("n_before"), "n_after", "n_inserts", "n_changed",
        (F.col("n_inserts") + F.col("n_changed") > 0).alias("rewritten"))


def country_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rate for every country and calendar day; days without one have the last known rate and its date."""
    return fill_days(read_named(spark, data_dir, "daily_rates"), "Country", "RateDate", "Value")


def monthly_changes(calendar: DataFrame) -> DataFrame:
    """(Country, day, change): log of each month's last rate over the one of the month before, both above 0.

    ``calendar`` has a row per country and day; ``day`` is the month's last.
    """
    ends = calendar.where("day = last_day(day)").select("Country", "day", F.col("Value").cast("double").alias("rate"))
    before = Window.partitionBy("Country").orderBy("day")
    steps = ends.withColumn("earlier", F.lag("rate").over(before))
    return steps.where("rate > 0 and earlier > 0").select("Country", "day", F.log(F.col("rate") / F.col("earlier")).alias("change"))


def correlate_countries(changes: DataFrame, least: int = 12) -> DataFrame:
    """Pearson correlation of the changes of every two countries over their common months, ``least`` or more.

    It is NULL when the changes of either country are all equal there.
    """
    a = changes.select("day", F.col("Country").alias("country_a"), F.col("change").alias("a"))
    b = changes.select("day", F.col("Country").alias("country_b"), F.col("change").alias("b"))
    pairs = a.join(b, "day").where("country_a < country_b").groupBy("country_a", "country_b").agg(
        F.count("*").alias("n_months"), F.covar_pop("a", "b").alias("shared"), (F.stddev_pop("a") * F.stddev_pop("b")).alias("own"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"))
    r = F.when(F.col("vary"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("shared", "own"))))
    return pairs.where(F.col("n_months") >= least).select("country_a", "country_b", "n_months", r.alias("correlation"))


def country_rate_correlation(spark: SparkSession, data_dir: str, least: int = 12) -> DataFrame:
    """Which countries' rates move together: the correlation of monthly changes for every pair of countries."""
    return correlate_countries(monthly_changes(country_rate_calendar(spark, data_dir)), least)


def rate_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, usable feed lines, repeats kept; unusable lines are written to a quarantine table."""
    feed = read_named(spark, data_dir, "rate_feed")
    quarantine_rate_lines(feed).write.parquet(fresh_path(spark, "rate-quarantine"))
    return clean_rate_lines(feed)


def rate_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose date cannot be used, with raw text and reason."""
    return quarantine_rate_lines(read_named(spark, data_dir, "rate_feed"))


def rate_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rate table after loading the feed, each row tagged insert, update or keep."""
    stored, feed = _tables(spark, data_dir)
    return load_and_publish(stored, feed, fresh_path(spark, "rate-load"))


def rate_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the loaded table were inserted, updated or kept: the load's report."""
    loaded = rate_feed_upsert(spark, data_dir)
    return loaded.groupBy("action").agg(F.count(F.lit(1)).alias("n_rows"))


def rate_feed_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning incoming keys split into inserts (new keys) and updates (keys already stored)."""
    stored, feed = _tables(spark, data_dir)
    return classify_changes(winning_rates(clean_rate_lines(feed)), stored, KEYS)


def rate_feed_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming keys delivered on more than one distinct line, with line, file and value counts."""
    # Lines equal in (source_file, line_no, loaded_at) are copies, so a distinct
    # over the columns used is the per-line deduplication (a hash aggregation).
    lines = clean_rate_lines(read_named(spark, data_dir, "rate_feed")).select(
        "source_file", "line_no", "loaded_at", *KEYS, "Value").distinct()
    stats = lines.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("source_file").alias("n_files"),
        F.countDistinct("Value").alias("n_values"),
    )
    return stats.where(F.col("n_lines") > 1)


def rate_feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: lines, rejected dates, values filled with 0, distinct keys, and whether it is a redelivery."""
    tagged = tag_rate_lines(read_named(spark, data_dir, "rate_feed"))
    valid = F.col("reason").isNull()
    per = tagged.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~valid).alias("n_bad_date"),
        F.count_if(valid & F.col("parsed_value").isNull()).alias("n_missing_value"),
        F.countDistinct(F.when(valid, F.struct(*KEYS))).alias("n_keys"),
    )
    first = F.min("loaded_at").over(Window.partitionBy("source_file"))
    return per.select("source_file", "loaded_at", "n_lines", "n_bad_date", "n_missing_value", "n_keys",
                      (F.col("loaded_at") > first).alias("redelivery"))


def rate_feed_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and update counts of loading each delivery in turn onto the table the previous one left.

    Deliveries are taken in (loaded_at, source_file) order. A key is an insert of
    the first delivery that holds it, unless the store has it; every other key of
    a delivery is an update. So one grouped minimum per key decides for all
    deliveries at once, and only the result per delivery is numbered. For the same
    reason the table after the last delivery is that of one load of all of them; it
    is published as well.
    """
    stored, feed = _tables(spark, data_dir)
    load_and_publish(stored, feed, fresh_path(spark, "rate-daily-loads"))
    tagged = tag_rate_lines(feed)
    valid = F.col("reason").isNull()
    per = tagged.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(~valid).alias("n_rejected"),
        F.countDistinct(F.when(valid, F.struct(*KEYS))).alias("n_keys"))
    first = tagged.where(valid).groupBy(*KEYS).agg(F.min(F.struct("loaded_at", "source_file")).alias("first"))
    inserts = new_keys(first, stored, KEYS).groupBy("first.loaded_at", "first.source_file").agg(F.count(F.lit(1)).alias("_new"))
    counted = per.join(inserts, DELIVERY, "left").withColumn("n_inserts", F.coalesce("_new", F.lit(0)))
    numbered = global_row_number(counted, ["loaded_at", "source_file"], "load_seq")
    return numbered.select(F.col("load_seq").cast("int").alias("load_seq"), "source_file", "loaded_at", "n_lines", "n_rejected",
                           "n_inserts", (F.col("n_keys") - F.col("n_inserts")).alias("n_updates"))


def delivery_numbers(feed: DataFrame) -> DataFrame:
    """(source_file, loaded_at, load_seq): deliveries numbered 1, 2, ... in (loaded_at, source_file) order."""
    deliveries = feed.select(*DELIVERY).distinct()
    numbered = global_row_number(deliveries, ["loaded_at", "source_file"], "load_seq")
    return numbered.withColumn("load_seq", F.col("load_seq").cast("int"))


def rate_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the value each delivery set (its last line for the key), in load order, beside the
    value the previous delivery set and whether it changed.

    The history window is keyed by rate key and holds one row per delivery of
    that key, so its size is bounded by how often one day's rate is redelivered.
    """
    feed = read_named(spark, data_dir, "rate_feed")
    per_delivery = latest_per_key(clean_rate_lines(feed), [*DELIVERY, *KEYS], ["line_no"], ["Value"],
                                  order_is_total=True)
    history = per_delivery.join(delivery_numbers(feed), DELIVERY)
    w = Window.partitionBy(*KEYS).orderBy("load_seq")
    previous = F.lag("Value").over(w)
    return history.select(*KEYS, "load_seq", "source_file", "loaded_at", "Value", previous.alias("previous_value"),
                          (previous.isNull() | (previous != F.col("Value"))).alias("changed"))


def rates_head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five clean lines in delivery order."""
    clean = clean_rate_lines(read_named(spark, data_dir, "rate_feed"))
    return head(clean, WINNER_ORDER, 5)


def rates_left_join_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean line beside the stored value(s) of its key, as ``Value_table``."""
    stored, feed = _tables(spark, data_dir)
    return lookup(clean_rate_lines(feed), stored.select(*KEYS, "Value"), KEYS, suffix="_table")


def stored_rate_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys with more than one row: row count, NULL values, distinct non-NULL values."""
    stored = read_named(spark, data_dir, "daily_rates")
    stats = stored.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Value").isNull()).alias("n_null_values"),
        F.countDistinct("Value").alias("n_values"),
    )
    return stats.where(F.col("n_rows") > 1)


# Read expressions and labels for the stored rate table: the day as yyyyMMdd text.
STORED_RATE_COLUMNS = [
    LabeledColumn("RateDate", "RateDate", "date_format(RateDate, 'yyyyMMdd')"),
    LabeledColumn("Country"),
    LabeledColumn("Value"),
]


def stored_rates_labeled_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table through its read expressions; only the listed columns are scanned."""
    return select_labeled(read_named(spark, data_dir, "daily_rates"), STORED_RATE_COLUMNS)


def latest_rate_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the latest day in the loaded table and its value (greatest value on a tie, NULL lowest)."""
    stored, feed = _tables(spark, data_dir)
    loaded = load_rates(stored, feed, action=None)
    best = loaded.groupBy("Country").agg(F.max(F.struct("RateDate", "Value")).alias("b"))
    return best.select("Country", F.col("b.RateDate").alias("RateDate"), F.col("b.Value").alias("Value"))


def rate_growth(rates: DataFrame) -> DataFrame:
    """Per country, each stored value over the previous one (by day, then value with NULL first).

    A country's series is spread over tasks by ranges of days, so a country with most of the rows is no hot spot.
    """
    rows = with_previous(rates.select("Country", "RateDate", "Value"), ["Country"], ["RateDate", "Value"])
    return rows.where("previous is not null").select(
        "Country", "RateDate", "Value", F.col("previous.RateDate").alias("prev_date"),
        *ratio_columns(F.col("Value"), F.col("previous.Value")))


def country_rate_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day ratio of stored rates per country, rounded to four places, and its log."""
    return rate_growth(read_named(spark, data_dir, "daily_rates"))


# --------------------------------------------------------------------------- writes

def append_new_rates(store_path: str, feed: DataFrame) -> int:
    """Append one row per winning key that the Parquet rate store lacks; return how many.

    Existing files are never rewritten. Nothing is written when there is no new key.
    """
    spark = feed.sparkSession
    stored = spark.read.parquet(store_path)
    inserts = new_keys(winning_rates(clean_rate_lines(feed)), stored, KEYS).select(*KEYS, "Value")
    staged_path = fresh_path(spark, "rate-inserts")
    inserts.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    count = staged.count()
    if count:
        staged.write.mode("append").parquet(store_path)
    return count


def rates_append_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after appending the new keys of the feed; stored rows stay as they are."""
    stored, feed = _tables(spark, data_dir)
    store_path = fresh_path(spark, "rate-store")
    stored.select(*KEYS, "Value").write.parquet(store_path)
    append_new_rates(store_path, feed)
    return spark.read.parquet(store_path)


def update_rates_by_key(snapshot_root: str, feed: DataFrame) -> int:
    """Stage the winning values, then replace the stored values of their keys in one set-based write.

    The result is published as the next snapshot of the rate table, so the
    snapshot being read is never overwritten. Returns the new snapshot number.
    """
    spark = feed.sparkSession
    staged_path = fresh_path(spark, "rate-updates")
    winning_rates(clean_rate_lines(feed)).write.parquet(staged_path)
    stored = read_snapshot(spark, snapshot_root)
    updated = apply_updates(stored, spark.read.parquet(staged_path), KEYS, ["Value"])
    return write_snapshot(updated, snapshot_root)


def rates_update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after overwriting the values of keys present in the feed; no row added or removed."""
    stored, feed = _tables(spark, data_dir)
    root = fresh_path(spark, "rate-snapshots")
    write_snapshot(stored.select(*KEYS, "Value"), root)
    update_rates_by_key(root, feed)
    return read_snapshot(spark, root)


def publish_rate_load(snapshot_root: str, feed: DataFrame) -> int:
    """Load a feed onto the latest rate snapshot and publish the result as the next snapshot."""
    spark = feed.sparkSession
    loaded = load_rates(read_snapshot(spark, snapshot_root), feed, action=None)
    return write_snapshot(loaded, snapshot_root)


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot 0 is the stored table, snapshot 1 the table after the feed load; both stay readable."""
    stored, feed = _tables(spark, data_dir)
    root = fresh_path(spark, "rate-snapshots")
    write_snapshot(stored.select(*KEYS, "Value"), root)
    publish_rate_load(root, feed)
    history = read_history(spark, root)
    return history.select(F.col("snapshot_id").cast("int").alias("snapshot_id"), *KEYS, "Value")


# --------------------------------------------------------------------------- SQL statements of the results

_CLEAN_CTE = """
tagged AS (
    SELECT source_file, line_no, loaded_at, Date, Country, Value,
           CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS RateDate,
           TRY_CAST(Value AS DECIMAL(18,6)) AS parsed_value
    FROM rate_feed),
clean AS (
    SELECT source_file, line_no, loaded_at, RateDate, Country,
           COALESCE(parsed_value, CAST(0 AS DECIMAL(18,6))) AS Value, parsed_value IS NULL AS value_missing
    FROM tagged WHERE RateDate IS NOT NULL),
winners AS (
    SELECT RateDate, Country, Value FROM clean
    QUALIFY row_number() OVER (PARTITION BY RateDate, Country
                               ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1)
"""

RATE_FEED_CLEAN_SQL = "WITH " + _CLEAN_CTE + """
SELECT source_file, line_no, loaded_at, RateDate, Country, Value FROM clean
"""

RATE_FEED_QUARANTINE_SQL = "WITH " + _CLEAN_CTE + """
SELECT source_file, line_no, loaded_at, Date, Country, Value,
       CASE WHEN Date IS NULL OR Date = '' THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM tagged WHERE RateDate IS NULL
"""

RATE_FEED_UPSERT_SQL = "WITH " + _CLEAN_CTE + """
SELECT s.RateDate, s.Country,
       CASE WHEN w.RateDate IS NOT NULL THEN w.Value ELSE s.Value END AS Value,
       CASE WHEN w.RateDate IS NOT NULL THEN 'update' ELSE 'keep' END AS action
FROM daily_rates s
LEFT JOIN winners w ON s.RateDate = w.RateDate AND s.Country IS NOT DISTINCT FROM w.Country
UNION ALL
SELECT w.RateDate, w.Country, w.Value, 'insert' FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM daily_rates s
                  WHERE s.RateDate = w.RateDate AND s.Country IS NOT DISTINCT FROM w.Country)
"""

RATE_LOAD_SUMMARY_SQL = "WITH loaded AS (" + RATE_FEED_UPSERT_SQL + """)
SELECT action, count(*) AS n_rows FROM loaded GROUP BY action
"""

RATE_FEED_CHANGE_SPLIT_SQL = "WITH " + _CLEAN_CTE + """
SELECT w.RateDate, w.Country, w.Value,
       CASE WHEN EXISTS (SELECT 1 FROM daily_rates s
                         WHERE s.RateDate = w.RateDate AND s.Country IS NOT DISTINCT FROM w.Country)
            THEN 'update' ELSE 'insert' END AS action
FROM winners w
"""

RATE_FEED_DUPLICATE_KEYS_SQL = "WITH " + _CLEAN_CTE + """,
lines AS (SELECT DISTINCT ON (source_file, line_no, loaded_at) * FROM clean)
SELECT RateDate, Country, count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
       count(DISTINCT Value) AS n_values
FROM lines GROUP BY RateDate, Country HAVING count(*) > 1
"""

RATE_FEED_FILE_AUDIT_SQL = "WITH " + _CLEAN_CTE + """,
per AS (
    SELECT source_file, loaded_at, count(*) AS n_lines,
           count(*) FILTER (WHERE RateDate IS NULL) AS n_bad_date,
           count(*) FILTER (WHERE RateDate IS NOT NULL AND parsed_value IS NULL) AS n_missing_value,
           count(DISTINCT CASE WHEN RateDate IS NOT NULL THEN {'d': RateDate, 'c': Country} END) AS n_keys
    FROM tagged GROUP BY source_file, loaded_at)
SELECT source_file, loaded_at, n_lines, n_bad_date, n_missing_value, n_keys,
       loaded_at > min(loaded_at) OVER (PARTITION BY source_file) AS redelivery
FROM per
"""

RATE_FEED_DAILY_LOADS_SQL = "WITH " + _CLEAN_CTE + """,
per AS (
    SELECT source_file, loaded_at, count(*) AS n_lines, count(*) FILTER (WHERE RateDate IS NULL) AS n_rejected
    FROM tagged GROUP BY source_file, loaded_at),
seq AS (SELECT *, CAST(row_number() OVER (ORDER BY loaded_at, source_file) AS INTEGER) AS load_seq FROM per),
dkeys AS (
    SELECT DISTINCT c.RateDate, c.Country, s.load_seq
    FROM clean c JOIN seq s ON c.source_file = s.source_file AND c.loaded_at = s.loaded_at),
holders AS (SELECT RateDate, Country, load_seq FROM dkeys
            UNION ALL SELECT RateDate, Country, 0 FROM daily_rates),
firsts AS (SELECT RateDate, Country, min(load_seq) AS first_seq FROM holders GROUP BY RateDate, Country),
counts AS (
    SELECT d.load_seq,
           count(*) FILTER (WHERE d.load_seq = f.first_seq) AS n_inserts,
           count(*) FILTER (WHERE d.load_seq > f.first_seq) AS n_updates
    FROM dkeys d JOIN firsts f ON d.RateDate = f.RateDate AND d.Country IS NOT DISTINCT FROM f.Country
    GROUP BY d.load_seq)
SELECT s.load_seq, s.source_file, s.loaded_at, s.n_lines, s.n_rejected,
       COALESCE(c.n_inserts, 0) AS n_inserts, COALESCE(c.n_updates, 0) AS n_updates
FROM seq s LEFT JOIN counts c ON s.load_seq = c.load_seq
"""

RATE_CHANGE_HISTORY_SQL = "WITH " + _CLEAN_CTE + """,
seq AS (SELECT source_file, loaded_at,
               CAST(row_number() OVER (ORDER BY loaded_at, source_file) AS INTEGER) AS load_seq
        FROM (SELECT DISTINCT source_file, loaded_at FROM rate_feed)),
per_delivery AS (
    SELECT source_file, loaded_at, RateDate, Country, Value FROM clean
    QUALIFY row_number() OVER (PARTITION BY source_file, loaded_at, RateDate, Country ORDER BY line_no DESC) = 1),
h AS (SELECT p.RateDate, p.Country, s.load_seq, p.source_file, p.loaded_at, p.Value,
             lag(p.Value) OVER (PARTITION BY p.RateDate, p.Country ORDER BY s.load_seq) AS previous_value
      FROM per_delivery p JOIN seq s ON p.source_file = s.source_file AND p.loaded_at = s.loaded_at)
SELECT *, previous_value IS NULL OR previous_value <> Value AS changed FROM h
"""

RATES_HEAD_PREVIEW_SQL = "WITH " + _CLEAN_CTE + """
SELECT source_file, line_no, loaded_at, RateDate, Country, Value FROM clean
ORDER BY loaded_at, source_file, line_no LIMIT 5
"""

RATES_LEFT_JOIN_SUFFIXED_SQL = "WITH " + _CLEAN_CTE + """
SELECT c.source_file, c.line_no, c.loaded_at, c.RateDate, c.Country, c.Value, s.Value AS Value_table
FROM clean c LEFT JOIN daily_rates s
  ON c.RateDate = s.RateDate AND c.Country IS NOT DISTINCT FROM s.Country
"""

RATES_APPEND_INSERTS_SQL = "WITH " + _CLEAN_CTE + """
SELECT RateDate, Country, Value FROM daily_rates
UNION ALL
SELECT w.RateDate, w.Country, w.Value FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM daily_rates s
                  WHERE s.RateDate = w.RateDate AND s.Country IS NOT DISTINCT FROM w.Country)
"""

RATES_UPDATE_BY_KEY_SQL = "WITH " + _CLEAN_CTE + """
SELECT s.RateDate, s.Country, CASE WHEN w.RateDate IS NOT NULL THEN w.Value ELSE s.Value END AS Value
FROM daily_rates s
LEFT JOIN winners w ON s.RateDate = w.RateDate AND s.Country IS NOT DISTINCT FROM w.Country
"""

STORED_RATE_DUPLICATE_KEYS_SQL = """
SELECT RateDate, Country, count(*) AS n_rows, count(*) FILTER (WHERE Value IS NULL) AS n_null_values,
       count(DISTINCT Value) AS n_values
FROM daily_rates GROUP BY RateDate, Country HAVING count(*) > 1
"""

STORED_RATES_LABELED_READ_SQL = """
SELECT strftime(RateDate, '%Y%m%d') AS RateDate, Country, Value FROM daily_rates
"""

LATEST_RATE_PER_COUNTRY_SQL = "WITH loaded AS (" + RATE_FEED_UPSERT_SQL + """)
SELECT Country, RateDate, Value FROM loaded
QUALIFY row_number() OVER (PARTITION BY Country ORDER BY RateDate DESC, Value DESC NULLS LAST) = 1
"""

COUNTRY_RATE_GROWTH_SQL = """
WITH ordered AS (
    SELECT Country, RateDate, Value,
           lag(RateDate) OVER w AS prev_date, lag(Value) OVER w AS prev_value, row_number() OVER w AS pos
    FROM daily_rates
    WINDOW w AS (PARTITION BY Country ORDER BY RateDate ASC, Value ASC NULLS FIRST)),
ratios AS (
    SELECT Country, RateDate, Value, prev_date,
           CASE WHEN prev_value <> 0 THEN CAST(Value AS DOUBLE) / CAST(prev_value AS DOUBLE) END AS ratio
    FROM ordered WHERE pos > 1)
SELECT Country, RateDate, Value, prev_date, ratio, round_even(ratio * 10000, 0) / 10000 AS ratio_4,
       CASE WHEN ratio > 0 THEN ln(ratio) END AS log_ratio
FROM ratios
"""

RATE_FEED_MONTH_LOAD_SQL = "WITH " + _CLEAN_CTE + """,
changes AS (
    SELECT date_trunc('month', s.RateDate) AS month, 1 AS before, 0 AS added,
           CAST(w.RateDate IS NOT NULL AND w.Value IS DISTINCT FROM s.Value AS BIGINT) AS changed
    FROM daily_rates s LEFT JOIN winners w ON s.RateDate = w.RateDate AND s.Country IS NOT DISTINCT FROM w.Country
    UNION ALL
    SELECT date_trunc('month', w.RateDate), 0, 1, 0 FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM daily_rates s
                      WHERE s.RateDate = w.RateDate AND s.Country IS NOT DISTINCT FROM w.Country))
SELECT CAST(month AS DATE) AS month, CAST(sum(before) AS BIGINT) AS n_before, CAST(sum(before + added) AS BIGINT) AS n_after,
       CAST(sum(added) AS BIGINT) AS n_inserts, CAST(sum(changed) AS BIGINT) AS n_changed, sum(added + changed) > 0 AS rewritten
FROM changes GROUP BY month
"""

COUNTRY_RATE_CALENDAR_SQL = """
WITH known AS (SELECT Country, RateDate, max(Value) AS Value FROM daily_rates GROUP BY ALL),
days AS (
    SELECT Country, CAST(unnest(generate_series(min(RateDate), max(RateDate), INTERVAL 1 DAY)) AS DATE) AS day
    FROM known GROUP BY Country)
SELECT d.Country, d.day, k.Value, k.RateDate AS value_date
FROM days d ASOF LEFT JOIN (SELECT * FROM known WHERE Value IS NOT NULL) k ON d.Country = k.Country AND d.day >= k.RateDate
"""

COUNTRY_RATE_CORRELATION_SQL = f"""
WITH ends AS (
    SELECT Country, day, CAST(Value AS DOUBLE) AS rate, lag(rate) OVER (PARTITION BY Country ORDER BY day) AS earlier
    FROM ({COUNTRY_RATE_CALENDAR_SQL}) WHERE day = last_day(day)),
changes AS (SELECT Country, day, ln(rate / earlier) AS change FROM ends WHERE rate > 0 AND earlier > 0)
SELECT a.Country AS country_a, b.Country AS country_b, count(*) AS n_months,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.day = b.day AND a.Country < b.Country
GROUP BY ALL HAVING count(*) >= 12
"""

SNAPSHOT_PUBLISH_SQL = """
SELECT 0 AS snapshot_id, RateDate, Country, Value FROM daily_rates
UNION ALL
SELECT 1 AS snapshot_id, RateDate, Country, Value FROM (""" + RATE_FEED_UPSERT_SQL + """)
"""


# --------------------------------------------------------------------------- folder of delivered CSV files

RATE_FILE_COLUMNS = ["line_no", "Date", "Country", "Value"]


def scan_rate_folder(spark: SparkSession, root: str, day: str = "1982-01-01",
                     null_value: str | None = NULL_MARKER) -> DataFrame:
    """Lines of one day from every delivered rate CSV file under ``root``, with the file each came from.

    Files live under ``source_file=<name>/loaded_at=<epoch microseconds>/`` and
    may order their columns differently; columns are bound by header name. The
    day is compared as text, so other spellings of the same day never match.
    """
    lines = scan_csv_folder(spark, root, RATE_FILE_COLUMNS, where=F.col("Date") == F.lit(day), null_value=null_value)
    source = F.regexp_extract("file_path", r"/source_file=([^/]*)/", 1)
    loaded = F.regexp_extract("file_path", r"/loaded_at=(-?[0-9]+)/", 1).cast("long")
    return lines.select(F.url_decode(source).alias("source_file"), F.col("line_no").cast("int").alias("line_no"),
                        F.timestamp_micros(loaded).alias("loaded_at"), "Date", "Country", "Value")
