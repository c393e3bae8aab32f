"""Publishing snapshots as tables of the session's catalog.

A published table is an external Parquet table whose location is the
table's current snapshot.  Republishing writes a new snapshot and then moves
the catalog entry to it with ``ALTER TABLE ... SET LOCATION``, a metadata
change: readers of ``db.table`` see the old rows or the new ones, never a
half-written folder, and no file is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import new_run_id


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> int:
    """Create the database if missing; 1 if this call created it, else 0."""
    if spark.catalog.databaseExists(database):
        return 0
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    return 1


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _create(spark: SparkSession, qualified: str, path: str, schema: T.StructType) -> None:
    spark.sql(f"CREATE TABLE {qualified} ({_ddl(schema)}) USING parquet LOCATION '{path}'")


def register_table(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType) -> None:
    """Point ``database.name`` at the Parquet files in ``path``, which have ``schema``.

    An entry with the same columns only moves to the new location.  One with
    other columns is replaced by a new entry.  No data file is deleted: a
    table whose files the catalog owns is kept under a name of its own.
    """
    qualified = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(qualified):
        _create(spark, qualified, path, schema)
    elif _ddl(spark.table(qualified).schema) == _ddl(schema):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        mark = new_run_id().replace("-", "_")
        _create(spark, f"`{database}`.`{name}_new_{mark}`", path, schema)
        if spark.catalog.getTable(qualified).tableType == "MANAGED":
            spark.sql(f"ALTER TABLE {qualified} RENAME TO `{database}`.`{name}_replaced_{mark}`")
        else:
            spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"ALTER TABLE `{database}`.`{name}_new_{mark}` RENAME TO {qualified}")
        spark.sql(f"REFRESH TABLE {qualified}")


def _location(spark: SparkSession, qualified: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def register_tables(spark: SparkSession, database: str, tables: dict[str, tuple[str, T.StructType]]) -> None:
    """Point several tables at new files (name to path and schema): all of them, or none.

    If one entry cannot be moved, those moved before it go back to their old files.
    """
    before = {}
    for name in tables:
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(qualified):
            before[name] = (_location(spark, qualified), spark.table(qualified).schema)
    moved = []
    try:
        for name, (path, schema) in tables.items():
            moved.append(name)
            register_table(spark, database, name, path, schema)
    except Exception:
        for name in moved:
            if name in before:
                register_table(spark, database, name, *before[name])
            else:
                spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        raise


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")
