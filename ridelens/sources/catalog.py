"""Register the eight raw tables in a named database of the session catalog.

Tables are registered as external Parquet tables over the raw files with
their declared schemas, so registering copies nothing and dropping a
registration never deletes data. Registering again replaces each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import work_dir
from ridelens.sources.tables import RAW_SCHEMAS, TABLE_NAMES, table_path


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, source_dir: str, database: str = "rides",
                    location: str | None = None) -> DataFrame:
    """Create ``database`` if absent, register every raw table by name, count each.

    The database folder defaults to ``warehouse/`` under the shared work
    folder. Returns one row per table: its name and the number of raw rows.
    """
    where = location or f"{work_dir(spark)}/warehouse/{database}.db"
    db = _quoted(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{where}'")
    for name in TABLE_NAMES:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{_quoted(name)}")
        spark.catalog.createTable(f"{database}.{name}", path=table_path(source_dir, name),
                                  source="parquet", schema=RAW_SCHEMAS[name])
    counts = [spark.table(f"{db}.{_quoted(name)}")
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, counts)


REGISTER_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES)
