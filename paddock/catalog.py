"""Exposing a lake's tables in the session catalog.

Jobs read and write tables by path; analysts query them by name. ``register``
declares every stored table and stored report as an external table (``<layer db>.<table>``)
over its folder; ``refresh`` makes files written since visible to readers of
those names (new partitions are recovered, cached listings dropped). Dropping
such a table removes the name only, never the files.
"""

from __future__ import annotations

from paddock.lake import REPORT_TABLES, STORED_TABLES, Lake


def table_name(table: str, databases: dict[str, str]) -> str:
    layer, name = table.split(".")
    return f"{databases[layer]}.{name}"


def register(lake: Lake, databases: dict[str, str] | None = None) -> list[str]:
    """Declare every existing stored table under ``databases`` (layer -> db)."""
    databases = databases or {"silver": "silver", "gold": "gold"}
    spark = lake.spark
    for db in databases.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    names = []
    for table in STORED_TABLES + REPORT_TABLES:
        if not lake.exists(table):
            continue
        name = table_name(table, databases)
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and owns its data; it is not replaced")
            spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in lake.schema(table).fields)
        part = lake.partition_col(table)
        partitioned = f"PARTITIONED BY (`{part}`)" if part else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} "
                  f"LOCATION '{lake.path(table)}'")
        if part:
            spark.catalog.recoverPartitions(name)
        names.append(name)
    return names


def refresh(lake: Lake, databases: dict[str, str] | None = None) -> None:
    """Make newly written files of every registered table visible by name."""
    databases = databases or {"silver": "silver", "gold": "gold"}
    spark = lake.spark
    for table in STORED_TABLES + REPORT_TABLES:
        name = table_name(table, databases)
        if not spark.catalog.tableExists(name):
            continue
        if lake.partition_col(table):
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
