"""Roots and depths of deep chains, loops and orphans."""

from pathlib import Path

from martkit.operators import roots
from martkit.operators.roots import hierarchy_roots
from martkit.sources.store import write_table
from tests.conftest import rows
from tests.test_plans import plan_text


def test_chain_of_ten_thousand_nodes_takes_few_rounds(spark, scratch_dir):
    chain = spark.range(10_000).selectExpr("id as node", "case when id > 0 then id - 1 end as parent")
    found = hierarchy_roots(chain.repartition(7), scratch_dir)
    assert found.where("status = 'rooted' and root = 0 and depth = node").count() == 10_000
    assert len(list(Path(scratch_dir).glob("round-*"))) <= 16


def test_loops_orphans_and_their_descendants(spark, scratch_dir):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 7, 7: 8, 8: 6, 9: 6, 10: 10, 11: None}
    nodes = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert rows(hierarchy_roots(nodes, f"{scratch_dir}/a")) == [
        (1, "rooted", 1, 0), (2, "rooted", 1, 1), (3, "rooted", 1, 2), (4, "orphan", None, None), (5, "orphan", None, None),
        *[(n, "loop", None, None) for n in range(6, 11)], (11, "rooted", 11, 0)]
    assert hierarchy_roots(nodes.limit(0), f"{scratch_dir}/b").collect() == []


def test_no_round_is_brought_to_the_driver(spark, scratch_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(roots, "write_table", lambda df, path: plans.append(plan_text(df)) or write_table(df, path))
    hierarchy_roots(spark.range(1, 50).selectExpr("id as node", "nullif(id - 1, 0) as parent"), scratch_dir)
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)
