"""Change-stamp filters and latest-version reduction for daily extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order``, compared left to right.

    Every ordering column is descending with NULL last, because NULL is the
    smallest value of a struct field.  This is a grouped ``max`` over a struct,
    so rows are combined before the shuffle (no full sort of each key's rows),
    and the key's rows are never gathered in one place.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order = list(order)
    rest = [c for c in columns if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_winner")
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_winner"))
    return reduced.select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in order + rest])


def greatest_stamps(snapshots: DataFrame, stamp: str = "updated_on", day: str = "snapshot_day") -> DataFrame:
    """``(day, mark)``: the greatest change stamp of every extract day.

    Repeated stamps go first, by hashing; the greatest text of a group is otherwise found
    by sorting all of its rows.  The filter on their number keeps Spark from merging the
    two groupings into one.
    """
    stamps = snapshots.groupBy(day, stamp).agg(F.count("*").alias("rows")).where("rows > 0")
    return stamps.groupBy(day).agg(F.max(stamp).alias("mark"))


def previous_marks(snapshots: DataFrame, stamp: str = "updated_on", day: str = "snapshot_day") -> Column:
    """For every extract day ``d``, under the key ``d + 1``, its greatest change stamp.

    A map in a scalar subquery: one pass over the two columns, with one entry per
    extract day, so that filtering rows by it takes no join.
    """
    marks = greatest_stamps(snapshots.where(F.col(day).isNotNull()), stamp, day)
    return marks.agg(F.map_from_entries(F.collect_list(F.struct(F.col(day) + 1, F.col("mark"))))).scalar()


def changed_since(stamp: Column, prev_mark: Column) -> Column:
    """Strictly newer than the previous extract's mark; a NULL mark passes everything.

    A NULL stamp never passes (unless the mark is NULL).
    """
    return prev_mark.isNull() | F.coalesce(stamp > prev_mark, F.lit(False))


def parsed_stamp(stamp: str, stamp_format: str | None) -> Column:
    """The change stamp as compared: the text itself, or a date read with ``stamp_format``.

    Text compares chronologically only for year-first formats; a day-first
    stamp such as ``31/03/2021`` needs its format.  Unreadable text becomes NULL.
    """
    if stamp_format is None:
        return F.col(stamp)
    return F.try_to_timestamp(F.col(stamp), F.lit(stamp_format)).cast("date")


def daily_delta(snapshots: DataFrame, day: str = "snapshot_day", stamp: str = "updated_on",
                stamp_format: str | None = None) -> DataFrame:
    """Rows each extract contributes to an incremental load, repeats kept.

    The first day has no day before it and is taken whole; a later day keeps
    rows stamped strictly after the greatest stamp of day ``d - 1`` (the source
    extract, not the model).  The extracts are read once for the marks and once
    for the rows, and never shuffled.
    """
    rows = snapshots.withColumn("_stamp", parsed_stamp(stamp, stamp_format))
    previous = F.try_element_at(previous_marks(rows, "_stamp", day), F.col(day))
    keep = F.col(day).isNotNull() & changed_since(F.col("_stamp"), previous)
    return rows.where(keep).select(*snapshots.columns)
