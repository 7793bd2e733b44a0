"""Geography hierarchy: parent-child list, root-to-node paths, flat view and audits.

Four level tables (continent, country, region, city) become one node list.
Region and city codes are only unique within their parents, so their node
codes are composite: ``country-region`` and ``country-region-city``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import truncate_chars
from martkit.operators.hierarchy import (
    Level,
    descend_from_roots,
    descendant_pairs,
    hierarchy_edges,
    hierarchy_nodes,
    node_links,
    reachable_nodes,
)
from martkit.operators.joins import bounded_broadcast
from martkit.sources.tables import read_table

GEO_DEPTH = 4
PATH_SEPARATOR = " --> "
# Width of the path column in the source schema, in characters.
PATH_WIDTH = 100


def geo_levels(continents: DataFrame, countries: DataFrame, regions: DataFrame,
               cities: DataFrame) -> list[Level]:
    return [
        Level(continents, ["continent_code"], "continent_name"),
        Level(countries, ["country_code"], "country_name", ["continent_code"]),
        Level(regions, ["country_code", "region_code"], "region_name", ["country_code"]),
        Level(cities, ["country_code", "region_code", "city_code"], "city_name",
              ["country_code", "region_code"]),
    ]


def geo_edges(continents, countries, regions, cities) -> DataFrame:
    """Parent-child node list with node and parent names, one row per level-table row."""
    nodes = hierarchy_nodes(geo_levels(continents, countries, regions, cities))
    return hierarchy_edges(nodes, GEO_DEPTH)


def geo_paths(edges: DataFrame) -> DataFrame:
    """Name path from the top node down to every reachable node (unbounded length)."""
    return descend_from_roots(edges, GEO_DEPTH, PATH_SEPARATOR)


def geo_paths_bounded(edges: DataFrame, width: int = PATH_WIDTH) -> DataFrame:
    """The paths cut to ``width`` characters, as the source's fixed-width column holds them."""
    return geo_paths(edges).withColumn("path", truncate_chars("path", width))


def _unique_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key (the greatest remaining values), so lookups never repeat a row."""
    rest = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_v"))
    return packed.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest])


def geo_flat(continents, countries, regions, cities) -> DataFrame:
    """One row per city with its region, country and continent codes and names.

    The upper levels are fixed-size dimensions: each is reduced to one row per
    key and broadcast after a size check, so the city table streams through
    without a shuffle and no city is dropped or repeated.
    """
    reg = bounded_broadcast(_unique_by(regions, ["region_code", "country_code"]))
    cty = bounded_broadcast(_unique_by(countries, ["country_code"]))
    con = bounded_broadcast(_unique_by(continents, ["continent_code"]))
    out = (
        cities.join(reg, ["region_code", "country_code"], "left")
        .join(cty, "country_code", "left")
        .join(con, "continent_code", "left")
    )
    return out.select(
        "city_code", "city_name", "region_code", "region_name", "country_code",
        "country_name", "continent_code", "continent_name",
    )


def _descendant_counts(edges: DataFrame) -> DataFrame:
    pairs = descendant_pairs(edges, GEO_DEPTH)
    return pairs.groupBy(F.col("anc_code").alias("node_code"), F.col("anc_level").alias("node_level")).agg(
        F.count(F.lit(1)).alias("descendants"),
        F.count_if(F.col("desc_level") == GEO_DEPTH).alias("cities"),
    )


def geo_orphans(edges: DataFrame) -> DataFrame:
    """Nodes naming a parent that does not exist one level up, with their descendant counts."""
    nodes = edges.select(
        F.col("node_code").alias("_p_code"), (F.col("node_level") + 1).alias("_child_level")
    ).distinct()
    candidates = edges.where(F.col("parent_code").isNotNull()).select(
        "node_code", "node_level", "parent_code"
    ).distinct()
    cond = (F.col("parent_code") == F.col("_p_code")) & (F.col("node_level") == F.col("_child_level"))
    orphans = candidates.join(nodes, cond, "left_anti")
    counts = _descendant_counts(edges)
    return orphans.join(counts, ["node_code", "node_level"], "left").select(
        "node_code", "node_level", "parent_code",
        F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
    )


def geo_subtree_sizes(edges: DataFrame) -> DataFrame:
    """Direct children, all descendants and descendant cities of every reachable node."""
    reachable = reachable_nodes(edges, GEO_DEPTH)
    children = node_links(edges).groupBy(
        F.col("anc_code").alias("node_code"), F.col("anc_level").alias("node_level")
    ).agg(F.count(F.lit(1)).alias("children"))
    counts = _descendant_counts(edges)
    out = reachable.join(children, ["node_code", "node_level"], "left").join(
        counts, ["node_code", "node_level"], "left"
    )
    return out.select(
        "node_code", "node_level",
        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
        F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
        F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
    )


# --- jobs over a folder of tables -------------------------------------------------


def _geo_tables(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, n)
            for n in ("geo_continents", "geo_countries", "geo_regions", "geo_cities")]


def run_hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_edges(*_geo_tables(spark, data_dir))


def run_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_paths(geo_edges(*_geo_tables(spark, data_dir)))


def run_hierarchy_paths_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_paths_bounded(geo_edges(*_geo_tables(spark, data_dir)))


def run_hierarchy_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_flat(*_geo_tables(spark, data_dir))


def run_hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_orphans(geo_edges(*_geo_tables(spark, data_dir)))


def run_hierarchy_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_subtree_sizes(geo_edges(*_geo_tables(spark, data_dir)))
