"""The restated months explain all revenue that the uploaded files add."""

import os
from decimal import Decimal

from martkit.plans.restatement import restated_months, run_profit_restatement, updated_mart
from martkit.plans.sales_mart import sales_profit_mart
from martkit.sources.schemas import PRICE_HISTORY, SALES_FACTS, SALES_REGIONS
from martkit.sources.tables import read_table
from martkit.sources.uploads import REVENUE_FILES, accepted_rows
from tests.conftest import rows

D = Decimal


def test_changes_add_up_to_the_accepted_revenue(spark, data_root):
    folder = os.path.join(data_root, "odd")
    change = "sum(coalesce(restated_revenue_m, 0) - coalesce(reported_revenue_m, 0))"
    added = accepted_rows(read_table(spark, folder, "upload_lines"), REVENUE_FILES).selectExpr("sum(revenue_m)").first()[0]
    assert run_profit_restatement(spark, folder).selectExpr(change).first()[0] == added


def test_new_facts_and_new_prices_restate_their_months_only(spark):
    regions = spark.createDataFrame([(1, "North")], SALES_REGIONS)
    facts = lambda *found: spark.createDataFrame([(r, p, y, m, v and D(v), q and D(q)) for r, p, y, m, v, q in found], SALES_FACTS)
    prices = lambda *found: spark.createDataFrame([(p, None, D(u), a, b) for p, u, a, b in found], PRICE_HISTORY)
    old = prices((5, "2", "2020.01", "2020.12"))
    mart = sales_profit_mart(facts((1, 5, 2020, 1, "1", "10"), (1, 5, 2020, 2, "1", "10"), (1, 5, 2020, 3, "1", "10"), (1, 6, 2020, 4, None, "1")), old, regions)
    late = facts((1, 5, 2020, 1, "0.5", "5"), (None, 5, None, 1, "1", "1"), (1, 6, 2020, 4, "0", None))
    new = updated_mart(mart, late, old.unionByName(prices((5, "3", "2020.02", "2020.02"), (5, "9", "2019.12", "2020.12"))), regions)
    assert rows(restated_months(mart, new)) == [
        (None, None, 1, None, D(1), None, None), (1, 2020, 1, D(1), D("1.5"), D(20), D(30)), (1, 2020, 2, D(1), D(1), D(20), D(30)), (1, 2020, 4, None, D(0), None, None)]
