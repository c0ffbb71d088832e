import math

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows
from tablekit.plans import usage

QUERIES = [
    (usage.usage_report_merge, usage.USAGE_REPORT_MERGE_SQL),
    (usage.daily_storage_cost, usage.DAILY_STORAGE_COST_SQL),
    (usage.account_cost_totals, usage.ACCOUNT_COST_TOTALS_SQL),
    (usage.monthly_cost_totals, usage.MONTHLY_COST_TOTALS_SQL),
    (usage.cost_total_histogram, usage.COST_TOTAL_HISTOGRAM_SQL),
    (usage.usage_growth_ratio, usage.USAGE_GROWTH_RATIO_SQL),
    (usage.usage_late_report_audit, usage.USAGE_LATE_REPORT_AUDIT_SQL),
    (usage.usage_account_anomalies, usage.USAGE_ACCOUNT_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_usage_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_storage_cost_hand_cases(spark):
    rows = [(1e11, 1.0), (1048576.0, 2.5), (1048576.0, 3.5), (0.0, 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "rows double, size_kb double")
    out = usage.daily_cost(df).orderBy(F.monotonically_increasing_id()).collect()
    assert [r.total_size_gb for r in out] == [95367.0, 2.0, 4.0, 0.0, None]
    assert [None if r.cost is None else round(r.cost, 5) for r in out] == [14509.13538, 0.30428, 0.60856, 0.0, None]
    assert out[3].cost_log is None and out[4].cost_log is None


def test_cost_quantiles_within_rank_error(spark, small_dir):
    approx = {r.account_id: r for r in usage.cost_quantiles_approx(spark, small_dir).collect()}
    daily = usage.daily_storage_cost(spark, small_dir).where("cost is not null")
    per = {}
    for r in daily.select("account_id", "cost").collect():
        per.setdefault(r.account_id, []).append(r.cost)
    assert set(per) == set(approx)
    for acc, values in per.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, approx[acc].p50), (0.9, approx[acc].p90), (0.99, approx[acc].p99)):
            exact = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rk - exact) <= tol for rk in ranks), (acc, q, got)


def test_histogram_matches_numpy_edges(spark):
    import numpy as np

    xs = [round(i * 0.01, 2) for i in range(301)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    from tablekit.operators.histogram import density_histogram

    out = density_histogram(df, "x", 30).orderBy("bin").collect()
    counts, _ = np.histogram(xs, 30)
    assert [r["count"] for r in out] == counts.tolist()
    width = out[0].upper - out[0].lower
    assert abs(sum(r.density for r in out) * width - 1.0) < 1e-9
    const = density_histogram(spark.createDataFrame([(1.0,), (1.0,)], "x double"), "x", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in const] == [(0.5, 1.0, 0), (1.0, 1.5, 2)]


def test_incremental_merge_equals_merging_at_once(spark, odd_dir, tmp_path):
    from rowcompare import assert_same_rows

    reports = spark.read.parquet(f"{odd_dir}/usage_daily.parquet")
    cut = reports.selectExpr("percentile_approx(unix_micros(reported_at), 0.5)").first()[0]
    root = str(tmp_path / "merged")
    early = reports.where(F.unix_micros("reported_at") <= cut)
    usage.merge_into_usage_table(root, early)
    usage.merge_into_usage_table(root, reports.where(F.unix_micros("reported_at") > cut))
    usage.merge_into_usage_table(root, early)
    assert_same_rows(usage.read_merged_usage(spark, root), odd_dir, usage.USAGE_REPORT_MERGE_SQL)


def test_volume_jumps_by_hand(spark):
    import datetime as dt

    day = lambda n: dt.date(2022, 1, 1) + dt.timedelta(n)
    steady = [(1, day(n), float(n)) for n in range(1, 9)]  # the median of eight days is 4.5
    rows = steady + [(1, day(9), 13.5), (1, day(10), 15.1), (1, day(60), 999.0), (2, day(0), None)]
    rows += [(2, day(n), 0.0) for n in range(1, 8)] + [(2, day(8), 1.0), (2, day(9), None)]
    got = usage.volume_jumps(spark.createDataFrame(rows, "account_id long, usage_day date, total_size_gb double"))
    assert sorted(map(tuple, got.collect())) == [(1, day(10), 15.1, 5.0, 15.1 / 5), (2, day(8), 1.0, 0.0, None)]


def test_year_forecast_quantiles_against_the_exact_distribution(spark):
    import numpy as np

    accounts = {1: [0, 1], 2: [5] * 9, 3: [0] * 199 + [40], 4: [0], 5: list(range(30)), -6: [3, 8, 8]}
    rows = [(a, float(v)) for a, values in accounts.items() for v in values] + [(1, None), (7, None)]
    got = {r.account_id: r for r in usage.year_cost_forecast(spark.createDataFrame(rows, "account_id long, total_size_gb double"), price_per_gb=0.5).collect()}
    assert got.keys() == accounts.keys()
    for account, values in accounts.items():
        year, power, left = np.ones(1), np.bincount(values) / len(values), 365
        while left:
            year = np.convolve(year, power) if left % 2 else year
            power, left = np.convolve(power, power), left // 2
        below = np.concatenate([[0], np.cumsum(year)])
        r = got[account]
        assert r.n_days == len(values) and r.expected_cost == pytest.approx(365 * np.mean(values) * 0.5)
        assert r.p05 <= r.p50 <= r.p95
        for q, x in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            total = round(x / 0.5)
            assert below[total] <= q + 0.03 and below[total + 1] >= q - 0.03
    assert got[2].expected_cost == got[2].p05 == got[2].p95 == 365 * 5 * 0.5


def test_year_forecast_covers_accounts_with_a_cost(spark, odd_dir):
    known = {r.account_id: r for r in usage.account_cost_totals(spark, odd_dir).where("n_days > 0").collect()}
    forecast = {r.account_id: r for r in usage.account_year_cost_forecast(spark, odd_dir).collect()}
    assert forecast.keys() == known.keys()
    assert all(r.n_days == known[a].n_days and r.expected_cost == pytest.approx(known[a].total_cost / r.n_days * 365) for a, r in forecast.items())
