"""Helpers for building test inputs and comparing results."""

import math
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom import settings
from tapeloom.market.sql import FIXED_RUN_TIME
from tapeloom.sources import schemas
from tapeloom.sources.table import Table
from tapeloom.warehouse import Warehouse

NOW = FIXED_RUN_TIME


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)


def tick(id, symbol, offset_minutes, price, **overrides) -> dict:
    """Build a valid tick with an event time of ten hours before ``NOW`` plus ``offset_minutes``."""
    event_time = ago(hours=10) + timedelta(minutes=offset_minutes)
    return {
        "id": id,
        "symbol": symbol,
        "event_time": event_time,
        "price": price,
        "volume": 100,
        **overrides,
    }


def make_arrow_table(columns: schemas.Columns, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling missing columns with nulls and converting numbers to decimals as needed."""

    def coerce_value(name, value):
        return (
            Decimal(str(value))
            if value is not None and columns[name].startswith("decimal")
            else value
        )

    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(columns)))
    )


def make_df(spark, columns: schemas.Columns, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def land(input_dir: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Add a file to an input table atomically, so that a running stream never reads a partial file."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(getattr(schemas, name.upper()), rows)
    )
    (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    temp_file = input_dir / f"{name}.parquet" / "_draft"
    pq.write_table(table, temp_file)
    temp_file.rename(temp_file.with_name(f"{uuid.uuid4().hex}.parquet"))


class Site:
    """A test environment with input tables and an output directory that persists across jobs."""

    def __init__(self, spark, base_dir: Path, **tables) -> None:
        self.spark = spark
        self.input = base_dir / "in"
        self.output = base_dir / "out"
        self.input.mkdir(parents=True)
        self.land(**tables)

    @classmethod
    def on(cls, spark, input_dir: Path, base_dir: Path) -> "Site":
        """Create a test environment that reads from an existing input directory."""
        site = cls(spark, base_dir)
        site.input = input_dir
        return site

    def land(self, **tables) -> None:
        for name, rows in tables.items():
            land(self.input, name, rows)

    def open(self, **options) -> Warehouse:
        """Open a new ``Warehouse`` instance, as a job does on startup."""
        return Warehouse(self.spark, str(self.input), str(self.output), **options)

    def run(self, query, **options) -> DataFrame:
        return query(
            self.spark, str(self.input), output_dir=str(self.output), **options
        )


@contextmanager
def configured(spark, changes: dict):
    """Temporarily override Spark session settings."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def force_large_table_paths(spark):
    """Force small tables through the large-table code paths: sliced groups and salted lookups."""
    thresholds = {
        settings.MIN_SLICE_ROWS: 2,
        settings.MAX_BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return configured(spark, thresholds)


def run_jobs_concurrently(
    spark, queries, input_dir: Path, output_root: Path
) -> dict[Callable, Future]:
    """Run small jobs concurrently, each with its own output directory. Serial runs would leave most cores idle."""

    def run(query) -> pa.Table:
        return query(
            spark, str(input_dir), output_dir=str(output_root / query.__name__)
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run, query) for query in queries}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def _crash_at_commit(table_name: str, after: bool):
    original_commit = Table._commit

    def commit_with_crash(table, *args, **changes):
        if after or table.layout.name != table_name:
            original_commit(table, *args, **changes)
        if table.layout.name == table_name:
            raise SimulatedCrash("the job was stopped")

    with mock.patch.object(Table, "_commit", commit_with_crash), pytest.raises(
        Exception, match="the job was stopped"
    ):
        yield


def crash_before_commit(table_name: str):
    """Inject a crash between writing to the table and committing, and assert that the job fails with it."""
    return _crash_at_commit(table_name, after=False)


def crash_after_commit(table_name: str):
    """Inject a crash right after a commit to the table, and assert that the job fails with it."""
    return _crash_at_commit(table_name, after=True)


def make_watchlist_rows(*symbols: str) -> list[dict]:
    return [
        {"id": id, "symbol": symbol, "is_active": True}
        for id, symbol in enumerate(symbols, start=1)
    ]


def run_sql(input_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in input_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return _as_arrow(result).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples, or scalars for a single column, converting decimals to floats."""
    rows = [
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in records(df.select(*columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Only floats have a tolerance, to allow for summation order."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            for row_index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _close(
                    actual_value, expected_value
                ), f"{name} should be {expected_value!r} in {actual.slice(row_index, 1).to_pylist()}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _normalize_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {_normalize_type(dtype.value_type)}"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = [
        field
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
