"""Level files are admitted parents first, each input row with one outcome."""

from collections import Counter

from martkit.plans.geography_load import run_geography_load_from_files
from martkit.sources.csv import save_csv
from martkit.sources.schemas import TABLES
from martkit.sources.store import read_written
from tests.conftest import rows

LONG = "x" * 46
FILES = {
    "geo_continents": [(1, "One"), (2, LONG), (3, None)],
    "geo_countries": [(10, 'a "b",\nc', 1), (11, "", None), (12, "orphan", 2), (13, LONG, 9), (10, 'a "b",\nc', 1)],
    "geo_regions": [(1, "r", 10), (1, "r", 99), (2, "x" * 45, 10), (3, LONG, 10)],
    "geo_cities": [(5, "c", 1, 10)] * 3 + [(5, "c", 1, 11), (6, "c", 3, 10), (7, None, 2, 77), (8, " c ", None, 10)],
}


def test_each_row_has_one_outcome(spark, scratch_dir):
    for table, values in FILES.items():
        save_csv(spark.createDataFrame(values, TABLES[table]).repartition(3), f"{scratch_dir}/files/{table}")
    report = run_geography_load_from_files(spark, f"{scratch_dir}/files", f"{scratch_dir}/out")
    assert Counter(map(tuple, report.collect())) == Counter([
        (1, None, None, None, 1, "One", "loaded"), (1, None, None, None, 2, LONG, "too_long"), (1, None, None, None, 3, None, "loaded"),
        (2, None, None, 10, 1, 'a "b",\nc', "loaded"), (2, None, None, 10, 1, 'a "b",\nc', "duplicate_key"), (2, None, None, 11, None, "", "loaded"),
        (2, None, None, 12, 2, "orphan", "missing_parent"), (2, None, None, 13, 9, LONG, "too_long"),
        (3, None, 1, 10, None, "r", "loaded"), (3, None, 1, 99, None, "r", "loaded"), (3, None, 2, 10, None, "x" * 45, "loaded"),
        (3, None, 3, 10, None, LONG, "too_long"),
        (4, 5, 1, 10, None, "c", "loaded"), (4, 5, 1, 10, None, "c", "duplicate_key"), (4, 5, 1, 10, None, "c", "duplicate_key"),
        (4, 5, 1, 11, None, "c", "loaded"), (4, 6, 3, 10, None, "c", "missing_parent"), (4, 7, 2, 77, None, None, "loaded"),
        (4, 8, None, 10, None, " c ", "missing_parent")])
    cities = read_written(spark, f"{scratch_dir}/out/geo_cities", TABLES["geo_cities"])
    assert rows(cities) == [(5, "c", 1, 10), (5, "c", 1, 11), (7, None, 2, 77)]
    assert read_written(spark, f"{scratch_dir}/out/quarantine", report.schema).count() == report.where("outcome <> 'loaded'").count()
