import datetime as dt
import fnmatch

import pytest
from hypothesis import strategies as st


def _blobs(spark, items):
    now = dt.datetime(2024, 1, 1)
    rows = [(p, now, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


names = st.text(alphabet="ab.[]!*?-/\\^&\n", max_size=6)


globs = st.text(alphabet="ab.[]!*?-^&", max_size=6)


def test_running_total_spans_ranges(spark):
    from tablekit.operators.ranking import running_total_before

    # one hot group spread over many ranges, plus a small one
    rows = [("hot", i, 1) for i in range(500)] + [("cold", i, 2) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(7)
    out = {(r.g, r.k): r.total_before for r in running_total_before(df, ["g"], ["k"], "v", ranges=6).collect()}
    assert out[("hot", 0)] == 0 and out[("hot", 499)] == 499
    assert [out[("cold", i)] for i in range(3)] == [0, 2, 4]
    assert len(out) == 503
