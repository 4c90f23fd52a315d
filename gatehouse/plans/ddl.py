"""Creating, emptying and dropping the ten warehouse tables with Spark SQL.

Tables are created parents first (applications and networks, then sensors,
the other dimensions, readings and the status tables) and emptied or dropped
children first, as their references require.  They are managed Parquet tables
of one database, so TRUNCATE is allowed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from gatehouse.schemas import STATUS_TABLES, WAREHOUSE

# Parents before children.
CREATE_ORDER = ["applications", "networks", "sensors", "data_types", "plot_labels", "readings", *STATUS_TABLES]


def create_statements(database: str) -> list[str]:
    out = []
    for table in CREATE_ORDER:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in WAREHOUSE[table].fields)
        out.append(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet")
    return out


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> list[str]:
    """Create the database (at `location` if given) and the ten tables; returns their names."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for statement in create_statements(database):
        spark.sql(statement)
    return list(CREATE_ORDER)


def truncate_tables(spark: SparkSession, database: str) -> list[str]:
    """Empty the ten tables, children first; returns their names in that order."""
    order = list(reversed(CREATE_ORDER))
    for table in order:
        spark.sql(f"TRUNCATE TABLE `{database}`.`{table}`")
    return order


def drop_tables(spark: SparkSession, database: str) -> list[str]:
    """Drop the ten tables, children first; returns their names in that order."""
    order = list(reversed(CREATE_ORDER))
    for table in order:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    return order
