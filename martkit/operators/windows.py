"""Window operators over already-aggregated series (one row per group and period)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from martkit.functions import rescale, safe_div


def _spec(partition: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    base = Window.partitionBy(*partition) if partition else Window
    return base.orderBy(*order)


def running_total(value: str | Column, partition: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Cumulative sum restarting per partition, up to and including the current row."""
    return F.sum(value).over(_spec(partition, order).rowsBetween(Window.unboundedPreceding, 0))


def trailing_average(value: str | Column, partition: Sequence[str], order: Sequence[str | Column],
                     periods: int) -> Column:
    """Mean of the non-NULL values of the previous ``periods`` rows; NULL when there are none."""
    return F.avg(value).over(_spec(partition, order).rowsBetween(-periods, -1))


def trailing_ratio(num: str, den: str, partition: Sequence[str], order: Sequence[str | Column],
                   periods: int, num_type: tuple[int, int] = (28, 2),
                   den_type: tuple[int, int] = (20, 0)) -> Column:
    """Sum of ``num`` over the previous ``periods`` rows divided by the sum of ``den`` over them.

    Both sums are narrowed before dividing so the quotient keeps its scale; a
    zero or NULL divisor gives NULL.
    """
    w = _spec(partition, order).rowsBetween(-periods, -1)
    return safe_div(rescale(F.sum(num).over(w), *num_type), rescale(F.sum(den).over(w), *den_type))


def top_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 without ties.

    A ``row_number() <= k`` filter, which Spark turns into a group limit on
    both sides of the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
