"""Jobs over the catalog: strict reads, snapshots and catalog summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import catalog as C
from marketflow.session import work_folder
from marketflow.sources import versioned
from marketflow.sources.tables import read_table

# Columns of the typed snapshot that search reads: the catalog columns plus
# the name text searches match.
SNAPSHOT_COLUMNS = C.CATALOG_COLUMNS + ["name_text"]


# What search reads of each catalog line.
SEARCH_COLUMNS = ["line_no", "product_id", "name", "name_text"]


def catalog(spark: SparkSession, tables: str, strict: bool = True,
            columns: list[str] | None = None) -> DataFrame:
    """The catalog with search columns, read strictly by default."""
    return C.read_catalog(read_table(spark, tables, "catalog_lines"), strict=strict,
                          columns=columns)


def read_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Read the catalog strictly: skip empty lines, keep duplicates, fail on
    a malformed line."""
    return catalog(spark, tables).select(*C.CATALOG_COLUMNS)


def write_snapshot(catalog_rows: DataFrame, snapshot_root: str) -> str:
    """Write the typed catalog as the new snapshot at ``snapshot_root``; the
    previous snapshot is replaced whole for every reader."""
    return versioned.write_version(catalog_rows.select(*SNAPSHOT_COLUMNS), snapshot_root)


def snapshot_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the catalog snapshot that search reads and return it."""
    root = f"{work_folder(spark, 'catalog_snapshot')}/snapshot"
    write_snapshot(catalog(spark, tables), root)
    return versioned.read_latest(spark, root).select(*C.CATALOG_COLUMNS)


def _lenient(spark: SparkSession, tables: str) -> DataFrame:
    return C.read_catalog(read_table(spark, tables, "catalog_lines"), strict=False)


def latest_by_product(rows: DataFrame) -> DataFrame:
    """The last line of each product id, with how many lines it has."""
    last = F.max_by(F.struct("line_no", "raw", "name", "category"), "line_no")
    return rows.filter(F.col("product_id").isNotNull()).groupBy("product_id")\
        .agg(last.alias("last"), F.count(F.lit(1)).alias("versions"))\
        .select("product_id", F.col("last.line_no").alias("line_no"),
                F.col("last.raw").alias("line"), F.col("last.name").alias("name"),
                F.col("last.category").alias("category"), "versions")


def catalog_latest_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Current-product view: write the last catalog line per product id as a
    table keyed by product_id, and return it."""
    root = f"{work_folder(spark, 'catalog_latest')}/products"
    path = versioned.write_version(latest_by_product(_lenient(spark, tables))
                                   .repartition("product_id"), root)
    return spark.read.parquet(path)


def catalog_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog lines and distinct products per exact category."""
    return _lenient(spark, tables).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("product_id").alias("products"))


# Cross-check SQL (DuckDB): catalog lines and distinct products per category.
CATALOG_CATEGORY_COUNTS_SQL = """
SELECT CASE WHEN json_type(line, '$.category') = 'VARCHAR'
            THEN json_extract_string(line, '$.category') END AS category,
       count(*) AS lines,
       count(DISTINCT CASE WHEN json_type(line, '$.product_id') = 'VARCHAR'
                           THEN json_extract_string(line, '$.product_id') END) AS products
FROM catalog_lines
WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
GROUP BY 1
"""

# Cross-check SQL (DuckDB): the last catalog line of each product id.
CATALOG_LATEST_BY_PRODUCT_SQL = """
WITH lines AS (
    SELECT line_no, line, json_extract_string(line, '$.product_id') AS product_id,
           CASE WHEN json_type(line, '$.name') = 'VARCHAR'
                THEN json_extract_string(line, '$.name') END AS name,
           CASE WHEN json_type(line, '$.category') = 'VARCHAR'
                THEN json_extract_string(line, '$.category') END AS category
    FROM catalog_lines
    WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.product_id') = 'VARCHAR'
),
latest AS (
    SELECT product_id, max(line_no) AS line_no, count(*) AS versions
    FROM lines
    GROUP BY product_id
)
SELECT l.product_id, l.line_no, l.line, l.name, l.category, latest.versions
FROM latest JOIN lines l USING (product_id, line_no)
"""
