"""Keyed merges: picking one winner per key, lookups, change classification and upserts.

Keys are compared null-safely, so a NULL key part matches NULL. All joins are
equi-joins on the key, so Spark plans them as shuffle or broadcast hash joins;
the stored side of an upsert is the streamed (left) side, which adaptive
execution can split when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe_on(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    tests = [left[lk].eqNullSafe(right[rk]) for lk, rk in zip(left_keys, right_keys)]
    return reduce(lambda a, b: a & b, tests)


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.DecimalType):
        return data_type.precision <= 18
    return isinstance(data_type, _FIXED_WIDTH)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                   order_is_total: bool = False) -> DataFrame:
    """One row per key: the values of the row that is greatest by ``order`` (lexicographic).

    One aggregation with a partial step before the shuffle, so a hot key is
    reduced on the map side instead of in one task. It keeps the maximum of one
    struct, which Spark runs as a sort aggregation. When the caller knows the
    order is total (``order_is_total``: a single order column that is never
    NULL, rows tied on it being copies) and every column is fixed-width, it
    takes ``max_by`` per value instead, which runs as a hash aggregation.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if order_is_total and len(order) == 1 and all(_fixed_width(types[c]) for c in [*order, *values]):
        picks = [F.max_by(F.col(v), F.col(order[0])).alias(v) for v in values if v != order[0]]
        if order[0] in values:
            picks.append(F.max(order[0]).alias(order[0]))
        out = df.groupBy(*keys).agg(*picks)
        return out.select(*keys, *values)
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best._v_{v}").alias(v) for v in values])


def lookup(left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = "_table") -> DataFrame:
    """Left outer join on ``keys``; right-hand columns whose names clash get ``suffix``.

    Every left row is kept; a left row matching several right rows appears once per match.
    """
    renamed = right
    for c in right.columns:
        if c in keys:
            renamed = renamed.withColumnRenamed(c, f"_key_{c}")
        elif c in left.columns:
            renamed = renamed.withColumnRenamed(c, c + suffix)
    on = _null_safe_on(left, renamed, keys, [f"_key_{k}" for k in keys])
    joined = left.join(renamed, on, "left")
    return joined.drop(*[f"_key_{k}" for k in keys])


def classify_changes(incoming: DataFrame, stored: DataFrame, keys: Sequence[str], action: str = "action") -> DataFrame:
    """Tag each incoming row 'update' when its key is present in ``stored``, else 'insert'.

    Presence is tested on the key, never on a stored value, so a stored key whose
    value is NULL is still an update. ``incoming`` should hold one row per key.
    """
    present = stored.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct().withColumn("_present", F.lit(True))
    on = _null_safe_on(incoming, present, keys, [f"_key_{k}" for k in keys])
    joined = incoming.join(present, on, "left")
    tag = F.when(F.col("_present"), F.lit("update")).otherwise(F.lit("insert"))
    return joined.select(*incoming.columns, tag.alias(action))


def apply_updates(stored: DataFrame, winners: DataFrame, keys: Sequence[str], values: Sequence[str],
                  action: str | None = None) -> DataFrame:
    """Every stored row, its values replaced by the winner's when its key has one.

    ``winners`` must hold one row per key; stored rows are neither added nor
    removed, and repeated stored keys are all updated alike.
    """
    w = winners.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.col(v).alias(f"_new_{v}") for v in values],
        F.lit(True).alias("_hit"),
    )
    on = _null_safe_on(stored, w, keys, [f"_key_{k}" for k in keys])
    joined = stored.join(w, on, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
            for c in stored.columns]
    if action:
        cols.append(F.when(hit, F.lit("update")).otherwise(F.lit("keep")).alias(action))
    return joined.select(*cols)


def new_keys(winners: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``winners`` whose key is absent from ``stored``.

    Written as a left join with the distinct stored keys and a presence marker
    rather than an anti join: Catalyst would push an anti join below the
    aggregation that produced ``winners`` and shuffle every raw row for it,
    while this keeps the join on one pre-aggregated row per key on both sides.
    """
    present = stored.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct().withColumn("_present", F.lit(True))
    on = _null_safe_on(winners, present, keys, [f"_key_{k}" for k in keys])
    return winners.join(present, on, "left").where(F.col("_present").isNull()).select(*winners.columns)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` naming a few keys that occur more than once (NULL key parts compare equal).

    One partially aggregated count per key; only up to five offending keys reach the driver.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(5).collect()
    if repeated:
        shown = [tuple(r[k] for k in keys) for r in repeated]
        raise ValueError(f"incoming rows repeat keys {shown}; pick one row per key first (latest_per_key)")


def upsert(stored: DataFrame, winners: DataFrame, keys: Sequence[str], values: Sequence[str],
           action: str | None = "action", check_unique: bool = True) -> DataFrame:
    """The stored table after a load: matching keys overwritten, new keys added, nothing deleted.

    With ``action`` set, each row says whether it was an 'update', a 'keep' or an 'insert'.
    Loading the same winners twice leaves every value as it is. ``winners`` must
    hold one row per key; ``check_unique`` verifies it (one aggregation) and
    can be turned off where the rows come from :func:`latest_per_key`.
    """
    if check_unique:
        require_unique(winners, keys)
    updated = apply_updates(stored, winners, keys, values, action)
    inserted = new_keys(winners, stored, keys).select(*stored.columns)
    if action:
        inserted = inserted.withColumn(action, F.lit("insert"))
    return updated.unionByName(inserted)
