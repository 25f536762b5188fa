"""Storage usage and reclaimable space for warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame

from tapeloom.sources.schemas import create_local_dataframe
from tapeloom.sources.table import TableSpec, Table
from tapeloom.warehouse import Warehouse

_USAGE_SCHEMA = {
    "table_name": "string",
    "live_folders": "bigint",
    "live_bytes": "bigint",
    "superseded_folders": "array<string>",
    "superseded_bytes": "bigint",
}


def storage_usage(lake: Warehouse) -> DataFrame:
    """Return the row count, size and unreferenced folders of each external or managed table."""
    input_tables = (
        lake.bronze,
        lake.daily_summary,
        lake.watchlist,
        lake.scores,
        lake.forecasts,
        lake.direction_calls,
    )
    tables = {
        name: Table(lake.spark, lake.output.path, TableSpec(name, {"_none": "int"}))
        for name in lake.output.list()
    }
    tables |= {table.layout.name: table for table in (*input_tables, lake.reports)}
    size_rows, count_dfs = [], []
    for name, table in tables.items():
        if table.exists:
            live = list(table.version.folders)
            unused = table.unused_folders()
            size_rows.append(
                (
                    name,
                    len(live),
                    lake.output.size_of(live),
                    unused,
                    lake.output.size_of(unused),
                )
            )
            count_dfs.append(
                table.read().selectExpr(
                    f"'{name}' AS table_name", "count(*) AS row_count"
                )
            )
    usage_df = create_local_dataframe(lake.spark, size_rows, _USAGE_SCHEMA)
    empty_counts_df = usage_df.selectExpr("table_name", "0L AS row_count").limit(0)
    return reduce(DataFrame.unionByName, count_dfs, empty_counts_df).join(
        usage_df, "table_name"
    )
