"""Declared schemas of the warehouse tables and of the typed extract files.

Types are declared, never inferred: readers apply these schemas so that a
changed file type fails loudly instead of silently changing results.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_REGIONS = _schema(("region_code", IntegerType()), ("region_name", StringType()))

PRICE_HISTORY = _schema(
    ("product_code", IntegerType()),
    ("product_name", StringType()),
    ("unit_price", DecimalType(12, 2)),
    ("valid_from", StringType()),
    ("valid_to", StringType()),
)

SALES_FACTS = _schema(
    ("region_code", IntegerType()),
    ("product_code", IntegerType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("revenue_m", DecimalType(18, 6)),
    ("quantity", DecimalType(10, 0)),
)

GEO_CONTINENTS = _schema(("continent_code", IntegerType()), ("continent_name", StringType()))

GEO_COUNTRIES = _schema(
    ("country_code", IntegerType()),
    ("country_name", StringType()),
    ("continent_code", IntegerType()),
)

GEO_REGIONS = _schema(
    ("region_code", IntegerType()),
    ("region_name", StringType()),
    ("country_code", IntegerType()),
)

GEO_CITIES = _schema(
    ("city_code", LongType()),
    ("city_name", StringType()),
    ("region_code", IntegerType()),
    ("country_code", IntegerType()),
)

HEADER_SNAPSHOTS = _schema(
    ("snapshot_day", IntegerType()),
    ("order_no", LongType()),
    ("order_date", StringType()),
    ("order_type", IntegerType()),
    ("customer_id", LongType()),
    ("shipping_type", IntegerType()),
    ("created_on", StringType()),
    ("updated_on", StringType()),
)

ITEM_SNAPSHOTS = _schema(
    ("snapshot_day", IntegerType()),
    ("order_no", LongType()),
    ("item_no", IntegerType()),
    ("product_id", IntegerType()),
    ("quantity", IntegerType()),
    ("price", IntegerType()),
    ("created_on", StringType()),
    ("updated_on", StringType()),
)

UPLOAD_LINES = _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()))

TABLES: dict[str, StructType] = {
    "sales_regions": SALES_REGIONS,
    "price_history": PRICE_HISTORY,
    "sales_facts": SALES_FACTS,
    "geo_continents": GEO_CONTINENTS,
    "geo_countries": GEO_COUNTRIES,
    "geo_regions": GEO_REGIONS,
    "geo_cities": GEO_CITIES,
    "header_snapshots": HEADER_SNAPSHOTS,
    "item_snapshots": ITEM_SNAPSHOTS,
    "upload_lines": UPLOAD_LINES,
}

HEADER_COLUMNS = [f.name for f in HEADER_SNAPSHOTS.fields if f.name != "snapshot_day"]
ITEM_COLUMNS = [f.name for f in ITEM_SNAPSHOTS.fields if f.name != "snapshot_day"]

# Declared NOT NULL columns, primary keys, foreign keys and text widths of the
# source DDL; the integrity jobs check tables against these.
NOT_NULL = {
    "sales_regions": ["region_code"],
    "geo_continents": ["continent_code"],
    "geo_countries": ["country_code"],
    "geo_regions": ["region_code", "country_code"],
    "geo_cities": ["city_code", "region_code", "country_code"],
    "header_snapshots": ["order_no"],
    "item_snapshots": ["order_no", "item_no"],
}

PRIMARY_KEYS = {
    "sales_regions": ["region_code"],
    "geo_continents": ["continent_code"],
    "geo_countries": ["country_code"],
    "geo_regions": ["region_code", "country_code"],
    "geo_cities": ["city_code", "region_code", "country_code"],
    "header_snapshots": ["snapshot_day", "order_no"],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("geo_countries", "continent_code", "geo_continents", "continent_code"),
    ("geo_cities", "region_code", "geo_regions", "region_code"),
]

TEXT_WIDTHS = {
    "sales_regions": {"region_name": 45},
    "price_history": {"product_name": 100, "valid_from": 7, "valid_to": 7},
    "geo_continents": {"continent_name": 45},
    "geo_countries": {"country_name": 45},
    "geo_regions": {"region_name": 45},
    "geo_cities": {"city_name": 45},
    "header_snapshots": {"order_date": 10, "created_on": 10, "updated_on": 10},
    "item_snapshots": {"created_on": 10, "updated_on": 10},
}
