"""Hand table rows to user code as Arrow record batches on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply ``fn`` to each partition's Arrow batches and return the batches it yields as rows of ``schema``.

    Batches are bounded by ``spark.sql.execution.arrow.maxRecordsPerBatch``, so
    user code never holds a whole partition. The module defining ``fn`` is
    pickled by value, so the code travels with the tasks and executors need
    neither this library nor the caller's module installed (modules it imports,
    such as pyarrow, must be).
    """
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ not in ("__main__", "builtins"):
        cloudpickle.register_pickle_by_value(module)
    return df.mapInArrow(fn, schema)
