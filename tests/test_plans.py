"""Plan properties: filters and column lists reach the Parquet scan, no nested-loop joins, no Python per row."""

import pytest

from tablekit.plans import documents, inspections, rates, usage, versioned


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_cohort_filter_is_pushed_into_the_scan(spark, small_dir, capsys):
    plan = formatted(inspections.inspection_cohort_features(spark, small_dir), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(test_type,NT)" in pushed and "EqualTo(make,VELLORA)" in pushed and "In(test_result" in pushed
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "colour" not in schema and "postcode_area" not in schema


def test_only_needed_columns_are_read(spark, small_dir):
    plan = usage.account_cost_totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<account_id:bigint,usage_day:date,rows:double,size_kb:double,reported_at:timestamp>" in scan


@pytest.mark.parametrize("job", [rates.rate_feed_upsert,
                                 versioned.version_row_counts, versioned.stale_file_report])
def test_no_nested_loop_or_cartesian_joins(spark, small_dir, job):
    plan = executed(job(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [rates.rate_feed_upsert, documents.word_count,
                                 inspections.vehicle_test_history])
def test_no_python_in_relational_jobs(spark, small_dir, job):
    plan = executed(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_arrow_mapping_is_the_python_step(spark, small_dir):
    plan = executed(versioned.arrow_batch_map(spark, small_dir))
    assert "PythonMapInArrow" in plan or "MapInArrow" in plan


@pytest.mark.parametrize("job", [usage.daily_storage_cost, documents.word_count, inspections.inspection_failure_rates])
def test_hot_paths_run_in_generated_code(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "*(" in plan


@pytest.mark.parametrize("job", [versioned.stale_file_report, versioned.versioned_table_raw_scan])
def test_file_audits_read_data_rows_once(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in plan.splitlines() if "Relation [" in line]
    assert len(relations) == 3  # the log twice, the data rows once
