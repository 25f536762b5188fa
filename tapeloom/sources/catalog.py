"""Helpers for registering and finding views and tables in the session catalog."""

import hashlib
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tapeloom.functions.columns import quoted
from tapeloom.sources.schemas import Columns, build_cast_exprs, to_ddl


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent, non-materialized view. Replacing it preserves dependent views."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def build_path_query(spark: SparkSession, path: str, columns: Columns) -> str:
    """Build a query that reads a Parquet file or directory and casts it to the given schema."""
    return f"SELECT {', '.join(build_cast_exprs(columns, spark.read.parquet(path).columns))} FROM parquet.{quoted(path)}"


def register_partitions_and_build_query(
    spark: SparkSession,
    table: str,
    root: str,
    folders: Collection[str],
    columns: Columns,
) -> str:
    """Register folders as partitions of an external table at ``root`` and return a query over only those partitions."""
    partition_paths = {
        hashlib.sha1(path.encode()).hexdigest(): path for path in folders
    }
    table_ddl = f"({to_ddl(columns)}, folder string) USING parquet PARTITIONED BY (folder) LOCATION ?"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {table_ddl}", [root])
    if partition_paths:
        partition_specs = " ".join(
            f"PARTITION (folder = '{path_hash}') LOCATION ?"
            for path_hash in partition_paths
        )
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}",
            list(partition_paths.values()),
        )
    partition_values = "', '".join(partition_paths)
    return f"SELECT {', '.join(map(quoted, columns))} FROM {table} WHERE folder IN ('{partition_values}')"


def find_tables(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the tables and views whose names match case-insensitive LIKE patterns, keyed by ``schema.table``."""
    matches = {}
    for (schema,) in spark.sql("SHOW SCHEMAS").collect():
        if not _matches_like(schema, schema_pattern):
            continue
        for _, table, is_temporary in spark.sql(
            f"SHOW TABLES IN {quoted(schema)}"
        ).collect():
            if (
                not is_temporary
                and _matches_like(table, table_pattern)
                and not _matches_like(table, exclude)
            ):
                matches[f"{schema}.{table}"] = spark.table(
                    f"{quoted(schema)}.{quoted(table)}"
                )
    return dict(sorted(matches.items()))


def _matches_like(name: str, pattern: str) -> bool:
    regex = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
    )
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
