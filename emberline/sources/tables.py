"""Reading stored tables.

A job takes its input either from a folder of Parquet tables, from a catalog
table, or from a root query; all three give the same DataFrame to operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_source(spark: SparkSession, source: str, args: dict | None = None) -> DataFrame:
    """Input from a catalog table or view name, or from a root SQL query.

    ``source`` that contains white space is run as SQL (with optional named
    parameters); otherwise it names a table or a global temporary view
    (``global_temp.name``).
    """
    text = source.strip()
    if any(ch.isspace() for ch in text):
        return spark.sql(text, args or {})
    return spark.table(text)


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "process_launches")
