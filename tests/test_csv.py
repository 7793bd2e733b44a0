"""CSV extract loading: round trip, CR LF line ends, NULL markers and literal quotes."""

import os
from decimal import Decimal

from martkit.plans.extracts import run_order_load_from_files
from martkit.plans.loads import joined_incremental_load
from martkit.sources.csv import load_csv, load_quoted_csv, save_csv
from martkit.sources.schemas import HEADER_SNAPSHOTS, ITEM_SNAPSHOTS, SALES_REGIONS
from martkit.sources.store import read_written
from tests.conftest import rows


def test_crlf_nulls_and_quotes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "regions.csv")
    # A made-up extract with a stray quote, a NULL marker, an empty field and no final line end.
    with open(path, "wb") as f:
        f.write(b'code,name\r\n1,North\r\n2,\\N\r\n3,"Quoted\r\n4,\r\n5,Trail  ')
    got = rows(load_csv(spark, path, SALES_REGIONS))
    assert got == [(1, "North"), (2, None), (3, '"Quoted'), (4, None), (5, "Trail  ")]


def test_every_value_survives_quoted_files(spark, scratch_dir):
    # Texts made up to hold whatever could be taken for a separator, a quote, a NULL or a line end.
    texts = [None, "", " ", " a ", ",", "a,b", '"', '""', 'a"b', "\\", "\\N", '\\"', "a\nb", "\r", "a\r\nb", "\n", '"a,\r\n\\"', "NULL", "#x", "\t",
             "\x00", "\ufeff", "\u2028", "é😀"]
    df = spark.createDataFrame([(t, i, None if i % 3 else i, t, i % 2) for i, t in enumerate(texts * 2)],
                               "first string, n long, gap int, last string, snapshot_day int")
    save_csv(df.repartition(5), f"{scratch_dir}/texts", ["snapshot_day"])
    assert rows(load_quoted_csv(spark, f"{scratch_dir}/texts", df.schema)) == rows(df)


def test_order_load_from_files(spark, scratch_dir):
    headers = spark.createDataFrame(
        [(1, 7, "a,b", 1, 5, 1, "2024-05-01", ""), (2, 7, 'a"b\r\nc', 1, 5, 1, "2024-05-01", "2024-05-02"), (2, 8, None, None, None, None, "", None)],
        HEADER_SNAPSHOTS)
    items = spark.createDataFrame(
        [(1, 7, 1, 3, 2, 9, "", "2024-05-01"), (1, 7, 1, 3, 2, 9, None, "2024-05-01"), (2, 7, 1, 3, 4, 9, "", "2024-05-01"), (2, 8, 1, None, 1, 1, "\\N", "")],
        ITEM_SNAPSHOTS)
    for name, df in (("header_snapshots", headers), ("item_snapshots", items)):
        save_csv(df, f"{scratch_dir}/files/{name}", ["snapshot_day"])
    model = run_order_load_from_files(spark, f"{scratch_dir}/files", f"{scratch_dir}/out")
    assert rows(model) == rows(joined_incremental_load(headers, items)) and model.count() == 2  # order 8 carries no new stamp
    for name, df in (("header_snapshots", headers), ("item_snapshots", items), ("joined_model", model)):
        assert rows(read_written(spark, f"{scratch_dir}/out/{name}", df.schema)) == rows(df)


def test_conform_schema_orders_casts_and_fills(spark):
    from martkit.sources.schemas import SALES_FACTS
    from martkit.sources.tables import conform_schema

    df = spark.createDataFrame(
        [("7", 2020, 1, "1.5", 3)], "month string, year long, region_code int, revenue_m string, extra int")
    out = conform_schema(df, SALES_FACTS)
    assert out.schema == SALES_FACTS
    (row,) = out.collect()
    assert tuple(row) == (1, None, 2020, 7, Decimal("1.500000"), None)
