"""Reading the stored tables of a data folder by name.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.schemas import REQUEST_COLUMNS, UPDATE_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def requests(spark: SparkSession, root: str) -> DataFrame:
    """The current raw extract, 19 columns."""
    return read_table(spark, root, "service_requests").select(*REQUEST_COLUMNS)


def request_updates(spark: SparkSession, root: str) -> DataFrame:
    """Later weekly extracts, 21 columns."""
    return read_table(spark, root, "request_updates").select(*UPDATE_COLUMNS)


def categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_categories").select("sr_category", "sr_subcategory", "sr_type")


def area_names(spark: SparkSession, root: str) -> DataFrame:
    """Areas file as headed in the source (``area_numbe``, ``community``, shape columns)."""
    return read_table(spark, root, "area_names")


def area_population(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "area_population").select("side", "area_number", "population")


def fact_history(spark: SparkSession, root: str) -> DataFrame:
    from casework.schemas import FACT_COLUMNS

    return read_table(spark, root, "fact_history").select(*FACT_COLUMNS)


def earlier_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The fact of earlier runs, or None where there is none yet."""
    try:
        return fact_history(spark, root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def area_lookup(area_population_df: DataFrame) -> DataFrame:
    """One (area_number, side) row per area; copies of an area collapse to one row."""
    return (
        area_population_df.where(F.col("area_number").isNotNull())
        .groupBy("area_number")
        .agg(F.min("side").alias("side"))
    )
