"""Structured Streaming jobs: keep tables current from feeds that arrive over time.

Micro-batch sinks write each batch's result under ``<sink>/epoch=<id>`` with
overwrite, so replaying a batch after a restart replaces its own output and
never doubles it; the checkpoint records which input was processed, so nothing
is lost either. Readers merge the epochs with an associative rule (latest
wins for keyed tables, distinct rows for readings), so results do not depend on
how input was cut into batches or in what order late data arrived.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.operators.merge import latest_per_key, upsert
from tablekit.plans import inspections as insp
from tablekit.plans import load as load_plan
from tablekit.plans import rates as rate_plan
from tablekit.plans import usage as usage_plan
from tablekit.session import fresh_path


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or one Parquet file) as a stream with the schema of its current contents."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = _fs(spark, path)
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def epoch_sink(root: str) -> Callable[[str, DataFrame, int], None]:
    """A writer of ``df`` to ``<root>/<name>/epoch=<id>`` that replaces an earlier attempt at the same epoch."""
    def write(name: str, df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/epoch={epoch_id}")
    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _numbered_dirs(spark: SparkSession, path: str, prefix: str, complete_only: bool = False) -> list[int]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def read_epochs(spark: SparkSession, root: str, name: str, schema: str, after: int | None = None) -> DataFrame:
    """Completely written epochs under ``<root>/<name>`` (only those after ``after``).

    An epoch counts once its ``_SUCCESS`` marker exists; the partition filter
    prunes the others. Empty with ``schema`` when there is none.
    """
    path = f"{root.rstrip('/')}/{name}"
    epochs = [e for e in _numbered_dirs(spark, path, "epoch=", complete_only=True) if after is None or e > after]
    if not epochs:
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path).where(F.col("epoch").isin(epochs))
    return df.drop("epoch").select(*_columns(schema))


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _base_and_epochs(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Rows of the latest complete compacted base plus the epochs after it."""
    base_dir = f"{root.rstrip('/')}/{name}_compacted"
    bases = _numbered_dirs(spark, base_dir, "upto=", complete_only=True)
    rows = read_epochs(spark, root, name, schema, after=bases[-1] if bases else None)
    if bases:
        base = spark.read.parquet(f"{base_dir}/upto={bases[-1]}").select(*_columns(schema))
        rows = base.unionByName(rows)
    return rows


def read_merged(spark: SparkSession, root: str, name: str, schema: str, keys: list[str], order: list[str],
                values: list[str], order_is_total: bool = False) -> DataFrame:
    """The latest row per key over the compacted base (if any) and every later epoch."""
    return latest_per_key(_base_and_epochs(spark, root, name, schema), keys, order, values, order_is_total)


def compact(spark: SparkSession, root: str, name: str, schema: str, keys: list[str], order: list[str]) -> int | None:
    """Merge the base and the epochs written so far into a new base ``<name>_compacted/upto=<epoch>``.

    For keyed sinks whose rows are merged latest-wins: the rate winners, the usage
    reports and the load readings.

    The base keeps every column of ``schema``, one row per key. Readers switch
    to it only once its ``_SUCCESS`` marker exists and then read just the later
    epochs, so a stream may keep writing meanwhile. Nothing is deleted. Returns
    the last epoch included (None when there is none).
    """
    path = f"{root.rstrip('/')}/{name}"
    base_dir = f"{path}_compacted"
    bases = _numbered_dirs(spark, base_dir, "upto=", complete_only=True)
    epochs = [e for e in _numbered_dirs(spark, path, "epoch=", complete_only=True) if not bases or e > bases[-1]]
    if not epochs:
        return bases[-1] if bases else None
    upto = epochs[-1]
    columns = _columns(schema)
    rows = spark.read.parquet(path).where(F.col("epoch").isin(epochs)).select(*columns)
    if bases:
        rows = spark.read.parquet(f"{base_dir}/upto={bases[-1]}").select(*columns).unionByName(rows)
    values = [c for c in columns if c not in keys]
    latest_per_key(rows, keys, order, values).select(*columns).write.mode("overwrite").parquet(
        f"{base_dir}/upto={upto}")
    return upto


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present at its start."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --------------------------------------------------------------------------- rate feed → stored rates

RATE_WINNER_SCHEMA = ("RateDate date, Country string, loaded_at timestamp, source_file string, line_no int, "
                      "Value decimal(18,6)")
RATE_QUARANTINE_SCHEMA = ("source_file string, line_no int, loaded_at timestamp, Date string, Country string, "
                          "Value string, reason string")


def start_rate_feed_stream(feed: DataFrame, sink_root: str, checkpoint: str, available_now: bool = True,
                           processing_time: str = "1 minute") -> StreamingQuery:
    """Per batch: quarantine unusable lines and keep the batch's winning line per key, both by epoch."""
    write = epoch_sink(sink_root)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write("quarantine", rate_plan.quarantine_rate_lines(batch), epoch_id)
        clean = rate_plan.clean_rate_lines(batch)
        write("winners", latest_per_key(clean, rate_plan.KEYS, rate_plan.WINNER_ORDER,
                                        ["loaded_at", "source_file", "line_no", "Value"]), epoch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def quarantined_lines(spark: SparkSession, sink_root: str) -> DataFrame:
    """Feed lines the stream set aside, with their raw text and reason."""
    return read_epochs(spark, sink_root, "quarantine", RATE_QUARANTINE_SCHEMA)


def current_rates(stored: DataFrame, sink_root: str) -> DataFrame:
    """The stored table with every key's winner over all processed batches applied."""
    spark = stored.sparkSession
    best = read_merged(spark, sink_root, "winners", RATE_WINNER_SCHEMA, rate_plan.KEYS, rate_plan.WINNER_ORDER,
                       ["Value"])
    return upsert(stored.select(*rate_plan.KEYS, "Value"), best, rate_plan.KEYS, ["Value"], action=None,
                  check_unique=False)


def rate_feed_stream_upsert(spark: SparkSession, data_dir: str, sink_root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Keep the stored rate table current from the feed read as a stream; result after catching up."""
    sink_root = sink_root or fresh_path(spark, "rate-stream")
    checkpoint = checkpoint or f"{sink_root}/_checkpoint"
    feed = stream_parquet(spark, f"{data_dir.rstrip('/')}/rate_feed.parquet")
    run_until_caught_up(start_rate_feed_stream(feed, sink_root, checkpoint))
    return current_rates(spark.read.parquet(f"{data_dir.rstrip('/')}/daily_rates.parquet"), sink_root)


# --------------------------------------------------------------------------- usage reports → cost totals

USAGE_LATEST_SCHEMA = "account_id bigint, usage_day date, reported_at timestamp, rows double, size_kb double"


def start_usage_stream(reports: DataFrame, sink_root: str, checkpoint: str, available_now: bool = True,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Per batch: the latest report per account and day within the batch, by epoch."""
    write = epoch_sink(sink_root)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write("latest", latest_per_key(batch, usage_plan.DAY_KEY, ["reported_at"],
                                       ["reported_at", "rows", "size_kb"], order_is_total=True), epoch_id)

    writer = reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_cost_totals(spark: SparkSession, sink_root: str) -> DataFrame:
    """Per-account totals from the latest report of every account and day seen so far."""
    current = read_merged(spark, sink_root, "latest", USAGE_LATEST_SCHEMA, usage_plan.DAY_KEY, ["reported_at"],
                          ["rows", "size_kb"], order_is_total=True)
    return usage_plan.cost_totals(usage_plan.daily_cost(current), ["account_id"])


def usage_stream_cost_totals(spark: SparkSession, data_dir: str, sink_root: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Per-account storage cost totals kept current from usage reports read as a stream."""
    sink_root = sink_root or fresh_path(spark, "usage-stream")
    checkpoint = checkpoint or f"{sink_root}/_checkpoint"
    reports = stream_parquet(spark, f"{data_dir.rstrip('/')}/usage_daily.parquet")
    run_until_caught_up(start_usage_stream(reports, sink_root, checkpoint))
    return current_cost_totals(spark, sink_root)


# --------------------------------------------------------------------------- load readings → hourly load

READING_SCHEMA = "reading_id bigint, service_id bigint, window_start timestamp, demand double"


def start_hourly_load_stream(readings: DataFrame, sink_root: str, checkpoint: str,
                             available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Collect each distinct reading with its service, clock hour of ``ts`` and demand.

    A reading may arrive at any time and more than once. Each micro-batch writes
    its own distinct readings, and readers drop the copies that other batches
    hold, so nothing counts as too late and no state is kept between batches.
    """
    labelled = readings.select("reading_id", "service_id", load_plan.hour_start("ts").alias("window_start"),
                               load_plan.capacity_demand(F.col("signal")).alias("demand"))
    write = epoch_sink(sink_root)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write("readings", batch.distinct(), epoch_id)

    writer = labelled.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def compact_readings(spark: SparkSession, sink_root: str) -> int | None:
    """Fold the readings written so far into one base without copies (see ``compact``)."""
    return compact(spark, sink_root, "readings", READING_SCHEMA, ["reading_id"], ["window_start"])


def current_hourly_load(spark: SparkSession, sink_root: str) -> DataFrame:
    """Distinct readings and total demand per service and hour, over every batch written so far."""
    readings = _base_and_epochs(spark, sink_root, "readings", READING_SCHEMA).distinct()
    return readings.groupBy("service_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("demand").alias("total_demand"))


def service_hourly_load(spark: SparkSession, data_dir: str, sink_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Per service and clock hour, distinct readings and total demand, from readings read as a stream."""
    sink_root = sink_root or fresh_path(spark, "load-stream")
    checkpoint = checkpoint or f"{sink_root}/_checkpoint"
    readings = stream_parquet(spark, f"{data_dir.rstrip('/')}/load_readings.parquet")
    run_until_caught_up(start_hourly_load_stream(readings, sink_root, checkpoint))
    return current_hourly_load(spark, sink_root)


# --------------------------------------------------------------------------- inspections → scored tests

SCORED_SCHEMA = "test_id string, predictedTestResult string, test_result string"


def start_inspection_scoring(inspections: DataFrame, model: PipelineModel, sink_root: str, checkpoint: str,
                             make: str = insp.DEFAULT_MAKE, model_name: str = insp.DEFAULT_MODEL,
                             available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Score arriving cohort tests with a saved model; each batch's scores are written by epoch."""
    typed = insp.cohort_features(inspections, make, model_name, distinct=False)
    scored = model.transform(typed).select("test_id", "predictedTestResult", "test_result")
    write = epoch_sink(sink_root)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write("scored", batch, epoch_id)

    writer = scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def scored_tests(spark: SparkSession, sink_root: str) -> DataFrame:
    """Every scored test once: a test exported twice is scored alike both times, so its rows are copies."""
    return read_epochs(spark, sink_root, "scored", SCORED_SCHEMA).distinct()


def inspection_stream_scoring(spark: SparkSession, data_dir: str, sink_root: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Train and save the pass/fail model once, then score inspections read as a stream."""
    sink_root = sink_root or fresh_path(spark, "inspection-stream")
    checkpoint = checkpoint or f"{sink_root}/_checkpoint"
    model_path = f"{sink_root}/_model"
    features = insp.cohort_features(spark.read.parquet(f"{data_dir.rstrip('/')}/inspections.parquet"))
    insp.train_inspection_model(features, model_path)
    model = PipelineModel.load(model_path)
    stream = stream_parquet(spark, f"{data_dir.rstrip('/')}/inspections.parquet")
    run_until_caught_up(start_inspection_scoring(stream, model, sink_root, checkpoint))
    return scored_tests(spark, sink_root)


# --------------------------------------------------------------------------- SQL statement of the hourly result

SERVICE_HOURLY_LOAD_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM load_readings)
SELECT service_id, date_trunc('hour', ts) AS window_start, count(*) AS n_readings,
       sum(round_even(signal * signal, 0) * 2.0) AS total_demand
FROM r GROUP BY service_id, date_trunc('hour', ts)
"""

USAGE_STREAM_COST_TOTALS_SQL = usage_plan.ACCOUNT_COST_TOTALS_SQL
RATE_FEED_STREAM_UPSERT_SQL = "SELECT RateDate, Country, Value FROM (" + rate_plan.RATE_FEED_UPSERT_SQL + ")"
