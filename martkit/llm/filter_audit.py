"""What each document filter removes, alone and after the others, in every order.

Each document's failures become one number, a bit per filter.  Documents are counted by
that number, and everything reported about any order of the filters follows from the counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import stored
from martkit.llm.text_tries import duplicate_flags
from martkit.sources.tables import table_path

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, in capitals, or with markup.

    Words are parted by spaces, tabs and line ends, and capitals are A to Z.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def order_effects(names: str) -> list[tuple]:
    """``(failed, filter_order, step, kept, removed, redundant, unique_fails, shapley)`` of one document.

    There is a row for every set of failed filters, as bits, and every step of every order.
    ``shapley`` is what the step's filter removes over all orders: of the orders, it comes
    first among the failed filters in an equal share.
    """
    bits = {name: 1 << i for i, name in enumerate(names)}
    rows = []
    for failed in range(1 << len(names)):
        share = factorial(len(names)) // max(failed.bit_count(), 1)
        for order in permutations(names):
            gone = False
            for step, name in enumerate(order, 1):
                fails = bool(failed & bits[name])
                rows.append((failed, "".join(order), step, int(not gone and not fails), int(fails and not gone), int(fails and gone),
                             int(failed == bits[name]), share * fails))
                gone = gone or fails
    return rows


def filter_audit(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], duplicates: str, id_col: str = "doc_id",
                 text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Counts per part, order of the filters and step.

    ``failures`` maps single letters to conditions on the columns of ``docs``; the letter
    ``duplicates`` stands for texts that a smaller id has too.  With five filters there are 120
    orders; the work on documents doesn't depend on them.  ``labels`` has ``quality`` and
    ``toxic`` (1 for yes) by ``id_col``: several rows of an id count as one, documents without
    any are neither.

    A null part is the empty text, a null condition no failure, and repeated documents count
    each.  No documents give no rows.  Other columns are ignored.
    """
    spark, names = docs.sparkSession, [*failures, duplicates]
    bits = [F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(failures.values())]
    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                         sum(bits, F.lit(0)).alias("failed"))
    flags = duplicate_flags(judged, "id", "text", ["part", "failed"])
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                                       F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failed = F.col("failed") + F.when(F.col("duplicate"), 1 << len(failures)).otherwise(0)
    counts = stored(flags.join(marks, "id", "left").groupBy("part", failed.alias("failed"))
                    .agg(F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")), "failure_counts")
    effects = spark.createDataFrame(order_effects("".join(names)), "failed int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int")
    total = lambda effect, count="n": F.sum(F.col(effect) * F.col(count))
    return counts.join(F.broadcast(effects), "failed").groupBy("part", "filter_order", "step").agg(
        *[total(m).alias(m) for m in MEASURES[:4]], total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"),
        total("shapley").alias("shapley"))


def run_document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five filters over all documents: short, repetitive, capitals, markup (A to D), duplicate (E)."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    return filter_audit(docs, labels, text_failures(F.col("text")), duplicates="E")
