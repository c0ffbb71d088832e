import inspect

import pandas as pd

from tablekit.__main__ import jobs, main


def test_every_job_is_listed_with_a_purpose():
    found = jobs()
    assert len(found) >= 60 and "rate_feed_upsert" in found and "service_hourly_load" in found
    assert all((inspect.getdoc(fn) or "").strip() for fn in found.values())


def test_run_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "summary")
    main(["run", "rate_load_summary", "--data", small_dir, "--out", out])
    summary = pd.read_parquet(out)
    assert set(summary["action"]) <= {"insert", "update", "keep"} and summary["n_rows"].sum() > 0
