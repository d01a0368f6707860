"""Register Parquet datasets as external tables in the session catalog."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidystay.sources import files

# Temporary name suffixes for the new and old tables during a swap.
_INCOMING = "_tidystay_incoming"
_OUTGOING = "_tidystay_outgoing"


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a valid SQL database or table identifier; otherwise raise ``ValueError``."""
    if not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a valid catalog name: {name!r}")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_identifier(database)} LOCATION {_quote_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Register a fully written Parquet folder as an external table and return its qualified name.

    This is a metadata-only operation. If the schema and partitioning are unchanged, as when a job republishes a table,
    the location is updated in place and the table stays readable throughout. Otherwise a new table is swapped in.
    """
    name = f"{validate_identifier(database)}.{validate_identifier(table)}"
    _recover_swap(spark, name)
    if not spark.catalog.tableExists(name):
        _create_table(spark, name, location, schema, partition_by)
        return name
    _require_external(spark, name)

    if _has_layout(spark, name, schema, partition_by):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
        if partition_by:
            _move_partitions(spark, name, location)
    else:
        try:
            _create_table(spark, name + _INCOMING, location, schema, partition_by)
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}{_OUTGOING}")
            spark.sql(f"ALTER TABLE {name}{_INCOMING} RENAME TO {name}")
        finally:
            _recover_swap(spark, name)
    spark.catalog.refreshTable(name)
    return name


def _require_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; replacing it could delete its data"
        )


def _recover_swap(spark: SparkSession, name: str) -> None:
    """Clean up after a completed or interrupted swap, restoring the old table if the new one was never promoted."""
    for temp_table in (name + _OUTGOING, name + _INCOMING):
        if spark.catalog.tableExists(temp_table):
            _require_external(spark, temp_table)
            target_exists = spark.catalog.tableExists(name)
            spark.sql(
                f"DROP TABLE {temp_table}"
                if target_exists
                else f"ALTER TABLE {temp_table} RENAME TO {name}"
            )


def _has_layout(
    spark: SparkSession, name: str, schema: str, partition_by: Sequence[str]
) -> bool:
    schema_matches = (
        spark.table(name).schema.simpleString()
        == StructType.fromDDL(schema).simpleString()
    )
    partition_clauses = re.findall(
        r"PARTITIONED BY \((.*)\)", spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    )
    return schema_matches and "".join(partition_clauses) == ", ".join(partition_by)


def _move_partitions(spark: SparkSession, name: str, location: str) -> None:
    for (folder,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        pairs = (segment.split("=") for segment in folder.split("/"))
        partition_spec = (
            "PARTITION ("
            + ", ".join(
                f"{column} = {_quote_literal(unquote(value))}"
                for column, value in pairs
            )
            + ")"
        )
        if files.exists(spark, f"{location}/{folder}"):
            spark.sql(
                f"ALTER TABLE {name} {partition_spec} SET LOCATION {_quote_literal(f'{location}/{folder}')}"
            )
        else:
            spark.sql(f"ALTER TABLE {name} DROP {partition_spec}")
    spark.catalog.recoverPartitions(name)


def _create_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: str,
    partition_by: Sequence[str],
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
