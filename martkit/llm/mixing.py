"""Mixing sources of documents to target weights by Pareto order sampling.

A source's target over its size is the number of copies each of its documents should
have.  The whole copies are certain.  For the rest, documents are ranked by their random
odds over their inclusion odds and taken in that order until the source's target is met,
so the sample has a fixed size in words and every document about its own chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.llm.components import stored
from martkit.operators.joins import bounded_broadcast
from martkit.sources.tables import table_path

MOST_COPIES = 3
# Steps per doubling of the rank; a source is cut at the nearest step, which holds at most 0.14% of its documents
# if all have the same odds.
RANK_STEPS = 128


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, source_col: str, cycle: tuple[float, ...]) -> DataFrame:
    """``(source, weight)``: the sources by code point, null last, weigh as ``cycle`` repeats."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # a row per source
    place = (F.row_number().over(order) - 1) % len(cycle)
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select(F.col(source_col).alias("source")).distinct().select("source", F.get(weights, place).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.0, most_copies: float = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all sizes dealt to the sources by weight.

    No target exceeds ``most_copies`` times its source's size; what is over goes to the
    other sources by weight.  Ordered by limit over weight, the sources that reach their
    limit come first, so running sums find them all at once.
    """
    everything, lower = Window.partitionBy(), Window.orderBy("ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    limits = sizes.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed"))).select(
        "source", "source_size", "weight", (F.col("source_size") * most_copies).alias("limit"),
        (F.sum("source_size").over(everything) * share).alias("budget")).withColumn("ratio", F.col("limit") / F.col("weight"))
    peers = Window.partitionBy("ratio")
    level = ((F.col("budget") - F.sum("limit").over(lower) + F.sum("limit").over(peers))
             / (F.sum("weight").over(everything) - F.sum("weight").over(lower) + F.sum("weight").over(peers)))
    full = limits.withColumn("full", level >= F.col("ratio"))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        left * F.col("weight") / open_weight).cast("double").alias("target"))


def mix_copies(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               odds_col: str | None = None, share: float = 1.0, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``(row, size, source_size, target, copies)`` for each row of ``docs``, itself in ``row``.

    ``weights`` gives each source's ``weight`` (above 0); sources without one are left
    out.  ``odds_col`` may hold positive factors for the odds of single documents to get
    the copy beyond the certain ones.  The random number of a document depends on its id
    and ``seed`` alone, so reruns agree.

    Null and empty texts have size 0, null sources are a source, and null factors count as
    1.  Rows with one id, null included, are drawn together.  An empty table stays empty.
    Columns of ``docs`` can have any names, as they stay inside ``row``.
    """
    factor = F.coalesce(F.col(odds_col).cast("double"), F.lit(1.0)) if odds_col else F.lit(1.0)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       ((F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / (1 << 52)).alias("draw"), factor.alias("factor"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_copies)
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(targets.withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.col("whole")), "mix_targets")
    ranked = (rows.withColumnRenamed("source", "own").join(bounded_broadcast(targets), F.col("own").eqNullSafe(F.col("source"))))
    # Pareto rank = random odds / inclusion odds.  Its logarithm makes steps equally fine at every scale of the factors.
    random_odds = F.col("draw") * (1 - F.col("chance"))
    own_odds = (1 - F.col("draw")) * F.col("chance") * F.col("factor")
    ranked = ranked.withColumn("step", F.floor((F.log2(random_odds) - F.log2(own_odds)) * RANK_STEPS))
    order = Window.partitionBy("source").orderBy("step")
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"))
    middle = F.sum("words").over(order) - F.col("words") / 2
    cuts = (steps.select(F.col("source").alias("cut_source"), "step", middle.alias("middle"))
            .join(bounded_broadcast(targets), F.col("cut_source").eqNullSafe(F.col("source")))
            .where(F.col("middle") <= F.col("target") - F.col("whole") * F.col("source_size"))
            .groupBy("cut_source").agg(F.max("step").alias("last_step")))
    cuts = stored(cuts, "mix_cuts")
    extra = F.when((F.col("chance") > 0) & (F.col("step") <= F.col("last_step")), 1).otherwise(0)
    return (ranked.join(bounded_broadcast(cuts), F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("row", "size", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; see :func:`mix_copies`."""
    return (mix_copies(docs, weights, **settings)
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def run_document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which sources weigh 5, 2, 1 and so on.

    Within a source, the odds of a document's last copy grow with the logarithm of its length.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    docs = docs.withColumn("odds", F.log2(F.coalesce(F.length("text"), F.lit(0)) + 2))
    mix = mix_copies(docs, cyclic_weights(docs, "source", (5, 2, 1)), odds_col="odds")
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
