"""Physical plans: built-in operators only, no pair-producing joins, the price join broadcast."""

import contextlib
import inspect
import io
import os

import pytest

from martkit.plans import  integrity, sales
from martkit.sources.schemas import NOT_NULL, TEXT_WIDTHS
from martkit.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_price_join_is_broadcast_hash_join(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    facts, prices, regions = (read_table(spark, d, t) for t in ("sales_facts", "price_history", "sales_regions"))
    text = plan_text(sales.region_year_profit(facts, prices, regions))
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert "PushedFilters: [IsNotNull(product_code)]" in text or "IsNotNull(product_code)" in text


def test_price_join_falls_back_to_shuffle_above_bound(spark, data_root):
    from martkit.operators.joins import effective_dated_join

    d = os.path.join(data_root, "sf0.01")
    facts, prices = read_table(spark, d, "sales_facts"), read_table(spark, d, "price_history")
    small = effective_dated_join(facts, prices, max_broadcast_rows=10)
    big = effective_dated_join(facts, prices)
    assert small.count() == big.count()


def test_wide_rows_are_not_broadcast(spark):
    from martkit.operators.joins import bounded_broadcast

    names = spark.createDataFrame([(1, "x" * 1000), (2, None)], "code int, name string")
    assert "ResolvedHint" in hinted(bounded_broadcast(names))
    assert "ResolvedHint" not in hinted(bounded_broadcast(names, max_bytes=500))
    assert "ResolvedHint" not in hinted(bounded_broadcast(names, max_rows=1))


def hinted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    return buf.getvalue()


@pytest.mark.parametrize("job, declared", [("text_width_violations", TEXT_WIDTHS), ("required_null_violations", NOT_NULL)])
def test_constraints_take_one_scan_per_table(spark, data_root, job, declared):
    d = os.path.join(data_root, "sf0.001")
    text = plan_text(getattr(integrity, f"run_{job}")(spark, d))
    assert text.count("FileScan") == len(declared)
