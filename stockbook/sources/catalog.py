"""Table maintenance: create absent ledger tables, seed an empty catalogue, and
bring old delivery exports into the current schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .tables import read_path

# The ledger tables: logical name -> declared schema.
LEDGER_TABLES = {"products": schemas.PRODUCTS, "sales": schemas.SALES, "deliveries": schemas.DELIVERIES}

DEFAULT_QUANTITY = 0
DEFAULT_MIN_STOCK = 10


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def create_ledger_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Create each absent ledger table empty with its declared schema; never touch a present one.

    ``locations`` maps 'products', 'sales' and 'deliveries' to a path. Returns one
    row per table: table_name, existed, row_count. Running it twice is the same
    as running it once.
    """
    rows = []
    for name, declared in LEDGER_TABLES.items():
        path = locations[name]
        existed = _exists(spark, path)
        if not existed:
            spark.createDataFrame([], declared).write.mode("errorifexists").parquet(path)
        count = read_path(spark, path, declared).count()
        rows.append((name, existed, count))
    return spark.createDataFrame(rows, "table_name string, existed boolean, row_count bigint")


def seed_catalogue_if_empty(spark: SparkSession, products: DataFrame, starter: Iterable[tuple] = ()) -> DataFrame:
    """``products`` unchanged if it has a row; else the starter rows with ids 1, 2, 3, ...

    Each starter row is (name, brand, quantity, price, min_stock_level). A missing quantity becomes 0 and a missing minimum 10. Seeding its own
    output again changes nothing, since that output is no longer empty.
    """
    if not products.isEmpty():
        return products
    rows = [
        (
            i + 1,
            name,
            brand,
            DEFAULT_QUANTITY if quantity is None else quantity,
            price,
            DEFAULT_MIN_STOCK if minimum is None else minimum,
        )
        for i, (name, brand, quantity, price, minimum) in enumerate(starter)
    ]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def migrate_deliveries(deliveries: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """Current deliveries plus legacy rows given the defaults of the columns they lack.

    Only *absent* columns get defaults ('Received' and 0.00): a stored NULL
    status or cost stays NULL. Both inputs may be in either schema, so the
    migration applied to its own output changes nothing.
    """

    def current(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        defaults = {"status": F.lit("Received"), "cost_price": F.lit(0).cast(schemas.MONEY)}
        return df.select(
            *[
                (F.col(f.name) if f.name in present else defaults[f.name]).cast(f.dataType).alias(f.name)
                for f in schemas.DELIVERIES.fields
            ]
        )

    merged = current(deliveries)
    if legacy is not None:
        merged = merged.unionByName(current(legacy))
    return merged



MIGRATE_DELIVERIES_SQL = """
SELECT id, product_id, quantity, delivery_date, attendee_name, status, cost_price FROM deliveries
UNION ALL
SELECT id, product_id, quantity, delivery_date, attendee_name, 'Received', CAST(0 AS DECIMAL(12,2))
FROM legacy_deliveries
"""

# The expected result on a folder whose three ledger tables are all present.
CREATE_LEDGER_TABLES_SQL = """
SELECT 'products' AS table_name, true AS existed, COUNT(*) AS row_count FROM products
UNION ALL SELECT 'sales', true, COUNT(*) FROM sale_records
UNION ALL SELECT 'deliveries', true, COUNT(*) FROM deliveries
"""

# The expected result on a catalogue that already has rows: unchanged.
SEED_CATALOGUE_IF_EMPTY_SQL = """
SELECT id, name, brand, quantity, price, min_stock_level FROM products
"""
