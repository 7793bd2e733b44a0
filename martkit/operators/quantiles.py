"""Exact order statistics per group without gathering a hot group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import bounded_broadcast
from martkit.sources.store import save_table

# Rank accuracy of the bracketing sketch: a probe at p lands within n / ACCURACY ranks of p * n.
ACCURACY = 10_000


def lower_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: ``n`` and ``median``, the ceil(n/2)-th smallest ``value`` (each row counted).

    1. A mergeable quantile sketch probes ranks 0.5 -/+ 2/ACCURACY of each
       group; for groups of at least ACCURACY/2 rows the two values provably
       bracket the median.
    2. Rows below and inside the bracket are counted exactly.
    3. Only the rows inside the bracket (about 4/ACCURACY of a group) are
       ranked; a group whose bracket misses the median is small, by step 1,
       and is ranked whole.

    So a key holding a third of all rows never sends its rows to one task.
    Each step's few values per key are written as a table, so that checking
    their size and joining them doesn't compute them again.
    """
    eps = 2.0 / ACCURACY
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [0.5 - eps, 0.5 + eps], ACCURACY).alias("_probe"),
    ).select(key, "_n", F.col("_probe")[0].alias("_lo"), F.col("_probe")[1].alias("_hi"))
    stats = bounded_broadcast(save_table(stats, df.sparkSession, "median_probes", None))
    v = F.col(value)
    counted = df.join(stats, key).groupBy(key).agg(
        F.first("_n").alias("_n"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.count_if(v < F.col("_lo")).alias("_below"),
        F.count_if((v >= F.col("_lo")) & (v <= F.col("_hi"))).alias("_inside"),
    )
    k = F.ceil(F.col("_n") / 2)
    counted = counted.withColumn(
        "_ok", (F.col("_below") < k) & (k <= F.col("_below") + F.col("_inside"))
    ).withColumn("_target", k - F.when(F.col("_ok"), F.col("_below")).otherwise(0))
    counted = bounded_broadcast(save_table(counted, df.sparkSession, "median_ranks", None))
    candidates = df.join(counted, key).where(
        ~F.col("_ok") | ((v >= F.col("_lo")) & (v <= F.col("_hi")))
    ).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"), F.first("_target").alias("_target"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = candidates.withColumn("_running", F.sum("_c").over(w))
    median = ranked.where(F.col("_running") >= F.col("_target")).groupBy(key).agg(F.min(value).alias("median"))
    return median.join(counted.select(key, F.col("_n").alias("n")), key)
