"""Planted missing, stale and gone rows of the joined model are found."""

from pyspark.sql import functions as F

from martkit.plans.loads import joined_incremental_load
from martkit.plans.reconciliation import joined_model_reconciliation, latest_joined_rows
from martkit.sources.schemas import HEADER_SNAPSHOTS, ITEM_SNAPSHOTS
from tests.conftest import rows


def test_planted_differences(spark):
    headers = spark.createDataFrame([(1, o, None, 1, 5, 1, "a", "2024-05-01") for o in range(1, 6)], HEADER_SNAPSHOTS)
    items = spark.createDataFrame([(1, o, 1, None if o == 2 else 3, 2, 9, "a", "2024-05-01") for o in range(1, 6)], ITEM_SNAPSHOTS)
    model = joined_incremental_load(headers, items)
    assert joined_model_reconciliation(model, headers, items).collect() == []
    changed = model.where("order_no <> 1").withColumns({
        "order_type": F.when(F.col("order_no") == 2, 7).otherwise(F.col("order_type")),
        "quantity": F.when(F.col("order_no").isin(2, 3), None).otherwise(F.col("quantity")),
        "item_no": F.when(F.col("order_no") == 4, 2).otherwise(F.col("item_no"))})
    assert rows(joined_model_reconciliation(changed, headers, items.union(items))) == [
        (1, 1, 3, "a", "missing", None, None), (2, 1, None, "a", "stale", True, True), (3, 1, 3, "a", "stale", False, True),
        (4, 1, 3, "a", "missing", None, None), (4, 2, 3, "a", "gone", None, None)]


def test_empty_extracts_have_no_rows(spark):
    assert latest_joined_rows(spark.createDataFrame([], HEADER_SNAPSHOTS), spark.createDataFrame([], ITEM_SNAPSHOTS)).collect() == []
