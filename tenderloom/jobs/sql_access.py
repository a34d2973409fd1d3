"""Query a model's tables with Spark SQL."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tenderloom.storage.store import Store


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    params: Sequence[Any] | Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the tables as temporary views under their names and run a SQL statement.

    `params` is a sequence for positional `?` markers or a mapping for named `:name` markers. Values are bound
    as literals, which prevents SQL injection.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    if params is None:
        return spark.sql(statement)
    return spark.sql(
        statement, dict(params) if isinstance(params, Mapping) else list(params)
    )


def register_tables(store: Store, database: str) -> None:
    """Point catalog tables at a store's tables, creating the database and tables if they do not exist."""
    spark = store.spark
    database_params = {"name": database, "folder": f"{store.folder}/_catalog"}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        database_params,
    )
    for name, table in store.read_all().items():
        folder, *extra_folders = store.folders(name)
        if extra_folders:
            raise ValueError(
                f"{name} lies in several folders; compact it before registering it."
            )
        qualified_name = f"{database}.{name}"
        if spark.catalog.tableExists(qualified_name):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                {"name": qualified_name, "folder": folder},
            )
        else:
            spark.catalog.createTable(qualified_name, folder, "parquet", table.schema)
