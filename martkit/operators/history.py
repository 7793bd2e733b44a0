"""Per-entity day sequences: change feeds and type-2 version runs across daily extracts.

Rows are first reduced to one summary per (entity key, day); the summaries of
one entity -- at most one per extract day -- are then compared with their
neighbours through ``lag``/``lead`` windows.  Both steps are laid out on the
same hash partitioning by the entity key, so the extracts shuffle once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import bounded_broadcast
from martkit.operators.partitions import partition_count


def per_key_day(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], day: str = "snapshot_day") -> DataFrame:
    """Aggregate to one row per (key, day), partitioned by the key alone."""
    return df.repartition(partition_count(df), *keys).groupBy(*keys, day).agg(*aggs)


def present_days(df: DataFrame, day: str = "snapshot_day") -> DataFrame:
    """The distinct extract days (a handful of rows), ready to broadcast."""
    return bounded_broadcast(df.select(F.col(day).alias("_day")).distinct())


def with_neighbours(summary: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    day: str = "snapshot_day") -> DataFrame:
    """Add the previous and next present day of the same key, and the previous values."""
    w = Window.partitionBy(*keys).orderBy(day)
    out = summary.withColumn("_prev_day", F.lag(day).over(w)).withColumn("_next_day", F.lead(day).over(w))
    for c in cols:
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    return out


def change_feed(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                carry: dict[str, Column], extra_sets: dict[str, Column] | None = None,
                day: str = "snapshot_day") -> DataFrame:
    """Insert / update / delete per key between consecutive extract days.

    A key is compared by its set of distinct whole rows (NULLs equal).  On the
    first day everything present is an insert; a key present on ``d`` but not
    ``d - 1`` is an insert, present on both with different sets an update, and
    present on ``d - 1`` but not on a present day ``d`` a delete.  ``carry``
    names values reported with each change (from day ``d``, or ``d - 1`` for
    deletes); ``extra_sets`` adds further per-day sets kept with their previous
    values as ``_prev_<name>``.
    """
    extra_sets = extra_sets or {}
    aggs = [F.sort_array(F.collect_set(F.struct(*[F.col(c) for c in value_cols]))).alias("_rows")]
    aggs += [v.alias(k) for k, v in carry.items()]
    aggs += [v.alias(k) for k, v in extra_sets.items()]
    summary = per_key_day(df, keys, aggs, day)
    seq = with_neighbours(summary, keys, ["_rows", *extra_sets], day)
    seq = seq.join(present_days(df, day), F.col("_day") == F.col(day) + 1, "left")
    continued = F.col("_prev_day").isNotNull() & (F.col("_prev_day") == F.col(day) - 1)
    change = F.when(
        ~continued | ~F.col("_rows").eqNullSafe(F.col("_prev__rows")),
        F.struct(F.col(day).alias("day"), F.when(continued, "update").otherwise("insert").alias("type")),
    )
    gone = F.when(
        F.col("_day").isNotNull() & (F.col("_next_day").isNull() | (F.col("_next_day") != F.col(day) + 1)),
        F.struct(F.col("_day").alias("day"), F.lit("delete").alias("type")),
    )
    # One row can yield its own change and the key's delete on the next day, so
    # both come from a single pass over the per-key sequence.
    events = seq.select("*", F.explode(F.array(change, gone)).alias("_event")).where(F.col("_event").isNotNull())
    carried = [F.col(c) for c in [*carry, *extra_sets, *[f"_prev_{k}" for k in extra_sets]]]
    return events.select(
        *keys, F.col("_event.day").alias(day), F.col("_event.type").alias("change_type"), *carried
    )


def version_runs(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                 order: Sequence[str], day: str = "snapshot_day") -> DataFrame:
    """Type-2 versions: maximal runs of consecutive days with identical values.

    Per key and day one row is chosen (greatest by ``order``, NULL last, then
    the remaining value columns); a gap or any change (NULLs equal) starts a
    new version.  Output: keys, version, first_day, last_day, value columns.
    """
    rest = [c for c in value_cols if c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_row")
    summary = per_key_day(df, keys, [packed], day).select(
        *keys, day, F.struct(*[F.col(f"_row.{c}").alias(c) for c in value_cols]).alias("_row")
    )
    w = Window.partitionBy(*keys).orderBy(day)
    starts = summary.withColumn(
        "_start",
        (
            F.lag(day).over(w).isNull()
            | (F.lag(day).over(w) != F.col(day) - 1)
            | ~F.col("_row").eqNullSafe(F.lag("_row").over(w))
        ).cast("int"),
    )
    numbered = starts.withColumn("version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*keys, "version").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.first("_row").alias("_row")
    )
    return runs.select(*keys, F.col("version").cast("int"), "first_day", "last_day",
                       *[F.col(f"_row.{c}").alias(c) for c in value_cols])
