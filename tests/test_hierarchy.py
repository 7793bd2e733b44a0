"""Hierarchy jobs on a small forest with shared codes, a root country, a NULL name and an orphan."""

import pytest

from martkit.plans import hierarchy
from tests.conftest import rows


@pytest.fixture()
def geo(spark):
    continents = spark.createDataFrame([(1, "Aria"), (2, "Boreal")], "continent_code int, continent_name string")
    countries = spark.createDataFrame([(1, "Calm", 2), (2, "Dune", None)],
                                      "country_code int, country_name string, continent_code int")
    regions = spark.createDataFrame([(1, "East", 1), (1, None, 2), (5, "Far", 7)],
                                    "region_code int, region_name string, country_code int")
    cities = spark.createDataFrame([(1, "Glen", 1, 1), (1, "Holm", 1, 2), (3, "Isle", 5, 7)],
                                   "city_code bigint, city_name string, region_code int, country_code int")
    return continents, countries, regions, cities


EXPECTED = [
    ("1", 1, None, 0, "Aria", None, "Aria"),
    ("2", 1, None, 0, "Boreal", None, "Boreal"),
    ("1", 2, "2", 1, "Calm", "Boreal", "Boreal --> Calm"),
    ("2", 2, None, 1, "Dune", None, "Dune"),
    ("1-1", 3, "1", 2, "East", "Calm", "Boreal --> Calm --> East"),
    ("2-1", 3, "2", 2, None, "Dune", None),
    ("7-5", 3, "7", 2, "Far", None, "absent"),
    ("1-1-1", 4, "1-1", 3, "Glen", "East", "Boreal --> Calm --> East --> Glen"),
    ("2-1-1", 4, "2-1", 3, "Holm", None, None),
    ("7-5-3", 4, "7-5", 3, "Isle", "Far", "absent"),
]


def test_edges(geo):
    got = rows(hierarchy.geo_edges(*geo))
    want = sorted([r[:6] for r in EXPECTED], key=lambda t: tuple((v is not None, v) for v in t))
    assert got == want


def test_paths(geo):
    got = rows(hierarchy.geo_paths(hierarchy.geo_edges(*geo)))
    want = sorted([r for r in EXPECTED if r[6] != "absent"],
                  key=lambda t: tuple((v is not None, v) for v in t))
    assert got == want


def test_bounded_paths_are_prefixes(spark):
    long = "x" * 45  # four 45-character names make a 195-character path
    continents = spark.createDataFrame([(1, long)], "continent_code int, continent_name string")
    countries = spark.createDataFrame([(1, long, 1)], "country_code int, country_name string, continent_code int")
    regions = spark.createDataFrame([(1, long, 1)], "region_code int, region_name string, country_code int")
    cities = spark.createDataFrame(
        [(1, long, 1, 1)], "city_code bigint, city_name string, region_code int, country_code int")
    edges = hierarchy.geo_edges(continents, countries, regions, cities)
    full = {r.node_code: r.path for r in hierarchy.geo_paths(edges).collect()}
    cut = {r.node_code: r.path for r in hierarchy.geo_paths_bounded(edges).collect()}
    assert len(full["1-1-1"]) == 195
    assert len(cut["1-1-1"]) == 100 and full["1-1-1"].startswith(cut["1-1-1"])
    assert cut["1"] == full["1"]


def test_flat_keeps_every_city(geo):
    got = rows(hierarchy.geo_flat(*geo))
    assert got == [
        (1, "Glen", 1, "East", 1, "Calm", 2, "Boreal"),
        (1, "Holm", 1, None, 2, "Dune", None, None),
        (3, "Isle", 5, "Far", 7, None, None, None),
    ]


def test_orphans_and_subtree_sizes(geo):
    edges = hierarchy.geo_edges(*geo)
    assert rows(hierarchy.geo_orphans(edges)) == [("7-5", 3, "7", 1)]
    sizes = rows(hierarchy.geo_subtree_sizes(edges))
    assert sizes == [
        ("1", 1, 0, 0, 0), ("1", 2, 1, 2, 1), ("1-1", 3, 1, 1, 1), ("1-1-1", 4, 0, 0, 0),
        ("2", 1, 1, 3, 1), ("2", 2, 1, 2, 1), ("2-1", 3, 1, 1, 1), ("2-1-1", 4, 0, 0, 0),
    ]


def test_orphans_and_sizes_match_direct_walk(spark, data_root):
    import os
    from collections import defaultdict

    from martkit.sources.tables import read_table

    d = os.path.join(data_root, "sf0.01")
    tables = [read_table(spark, d, t) for t in ("geo_continents", "geo_countries", "geo_regions", "geo_cities")]
    edges = hierarchy.geo_edges(*tables)
    erows = [tuple(r) for r in edges.collect()]
    nodes = {(r[0], r[1]) for r in erows}
    children = defaultdict(set)
    for code, level, parent, *_ in erows:
        if parent is not None:
            children[(parent, level - 1)].add((code, level))

    def below(n):
        out, todo = set(), list(children.get(n, ()))
        while todo:
            c = todo.pop()
            if c not in out:
                out.add(c)
                todo.extend(children.get(c, ()))
        return out

    orphans = {(c, lv, p) for c, lv, p, *_ in erows if p is not None and (p, lv - 1) not in nodes}
    want = {(c, lv, p, len(below((c, lv)))) for c, lv, p in orphans}
    assert {tuple(r) for r in hierarchy.geo_orphans(edges).collect()} == want

    roots = {(c, lv) for c, lv, p, *_ in erows if p is None}
    reachable = set(roots)
    for r in roots:
        reachable |= below(r)
    want = {(c, lv, len(children.get((c, lv), ())), len(below((c, lv))),
             sum(1 for x in below((c, lv)) if x[1] == 4)) for c, lv in reachable}
    assert {tuple(r) for r in hierarchy.geo_subtree_sizes(edges).collect()} == want
