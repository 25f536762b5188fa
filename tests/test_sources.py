"""Tests for table storage, logs, topics, databases and scratch directories."""

from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from tapeloom.settings import RUN_TIME_ENV_VAR
from tapeloom.sources import scratch
from tapeloom.sources.schemas import STOCK_PRICES, TICK_MESSAGES
from tapeloom.sources.table import TableSpec, Table
from tapeloom.sources.topics import FolderTopic, messages_from_kafka
from tapeloom.warehouse import Warehouse
from tests.helpers import NOW, Site, ago, make_df, crash_before_commit, tick, values

NOTES = TableSpec("notes", {"id": "bigint", "day": "date", "text": "string"}, "day")
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(
        spark, NOTES.columns, [dict(zip(NOTES.columns, row)) for row in rows]
    )


@pytest.fixture
def table(spark, tmp_path, notes):
    table = Table(spark, str(tmp_path), NOTES)
    table.replace(notes((1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, None)))
    return table


def test_new_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES)
    assert not table.exists
    assert (table.read().count(), table.read().dtypes, table.last_id()) == (
        0,
        list(NOTES.columns.items()),
        0,
    )


def test_upsert_rewrites_only_affected_partitions(table, notes):
    old_files = set(table.read().inputFiles())
    table.upsert(notes((2, TUESDAY, "changed"), (4, TUESDAY, "new")), ["id"])
    assert values(table.read(), "id", "text") == [
        (1, "a"),
        (2, "changed"),
        (3, None),
        (4, "new"),
    ]
    assert {
        Path(file).parent.name for file in old_files - set(table.read().inputFiles())
    } == {"part=2025-03-11"}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=2025-03-11"
    ]
    assert all(Path(urlparse(file).path).exists() for file in old_files)


def test_delete_keeps_rows_with_null_predicate_and_preserves_last_id(table):
    assert table.delete(F.col("text") == "a") == 1
    assert table.delete(F.col("id") == 3) == 1
    version = table.version.number
    assert table.delete(F.col("id") == 3) == 0
    assert (values(table.read(), "id"), table.last_id(), table.version.number) == (
        [2],
        3,
        version,
    )


def test_interrupted_or_failed_write_preserves_existing_rows(
    spark, tmp_path, table, notes
):
    with crash_before_commit("notes"):
        table.replace(notes((9, MONDAY, "lost")))
    with pytest.raises(Exception, match="broken row"):
        table.replace(table.read().withColumn("text", F.raise_error("broken row")))
    assert values(Table(spark, str(tmp_path), NOTES).read(), "id") == [1, 2, 3]


def test_other_readers_see_latest_version(spark, tmp_path, table, notes):
    reader = Table(spark, str(tmp_path), NOTES)
    for row_id in range(4, 10):
        table.append(notes((row_id, MONDAY, "more")))
        assert Table(spark, str(tmp_path), NOTES).version == table.version
    assert values(reader.read(), "id") == list(range(1, 10))


def test_compaction_rewrites_only_fragmented_partitions(table, notes):
    for row_id in (4, 5):
        table.append(notes((row_id, MONDAY, "more")))
    table.compact(most_folders=2)
    assert (values(table.read(), "id"), len(table.version.folders)) == (
        [1, 2, 3, 4, 5],
        3,
    )
    assert {Path(folder).name for folder in table.unused_folders()} == {
        "part=2025-03-10"
    }


@contextmanager
def meanwhile(table, action):
    """Simulate a concurrent job by running ``action`` after the table writes its files but before it commits."""
    original_write = table._write_folders
    with mock.patch.object(
        table, "_write_folders", lambda *args: (original_write(*args), action())[0]
    ):
        yield


def test_delete_preserves_concurrent_append_but_fails_on_concurrent_rewrite(
    spark, tmp_path, table, notes
):
    writer = Table(spark, str(tmp_path), NOTES)
    with meanwhile(table, lambda: writer.append(notes((4, MONDAY, "arrived")))):
        table.delete(F.col("id") == 1)
    assert values(table.read(), "id") == [2, 3, 4]
    with meanwhile(table, lambda: writer.replace(writer.read())), pytest.raises(
        RuntimeError, match="another job"
    ):
        table.delete(F.col("id") == 2)
    assert values(table.read(), "id") == [2, 3, 4]


def test_external_files_are_read_in_place_and_not_modified(spark, tmp_path, notes):
    source_path = str(tmp_path / "given")
    notes((70, MONDAY, "a"), (80, TUESDAY, "b")).write.parquet(source_path)
    table = Table(spark, str(tmp_path), NOTES, adopt=source_path)
    table.append(notes((5, MONDAY, "c")))
    assert table.last_id() == 80
    table.upsert(notes((70, MONDAY, "changed")), ["id"])
    assert values(table.read(), "id", "text") == [(5, "c"), (70, "changed"), (80, "b")]
    assert values(spark.read.parquet(source_path), "text") == ["a", "b"]


def test_view_reflects_table_append_overwrite_and_truncate(spark, tmp_path):
    site = Site(spark, tmp_path / "with space", stock_prices=[tick(1, "A", 0, 10)])
    warehouse = site.open()
    assert values(
        warehouse.publish_view("ids", warehouse.bronze, "SELECT id FROM {source}"), "id"
    ) == [1]

    def read_view_ids():
        return values(spark.table(f"{warehouse.catalog_schema}.ids"), "id")

    new_ticks_df = make_df(spark, STOCK_PRICES, [tick(2, "A", 1, 10)])
    site.open().bronze.append(new_ticks_df)
    assert read_view_ids() == [1, 2]
    site.open().bronze.replace(new_ticks_df)
    assert read_view_ids() == [2]
    site.open().bronze.replace(new_ticks_df.limit(0))
    assert read_view_ids() == []


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "mistyped"))


def test_as_of_defaults_to_current_time_unless_configured(spark, tmp_path, monkeypatch):
    site = Site(spark, tmp_path)
    started_at = datetime.now(timezone.utc)
    assert (site.open().as_of, site.open(as_of=ago(days=1)).as_of) == (NOW, ago(days=1))
    monkeypatch.delenv(RUN_TIME_ENV_VAR)
    assert site.open().as_of >= started_at


def test_scratch_path_requires_shared_storage_on_cluster():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared/"
    assert scratch.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)


def test_folder_topic_partitions_by_key_and_preserves_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), partitions=3)
    for payload in ("first", "second"):
        topic.publish(
            spark.range(10).selectExpr(
                "string(id) AS msg_key", f"'{payload}' AS msg_value"
            ),
            NOW,
        )
    assert values(topic.read(spark), "msg_offset", "msg_value") == list(
        enumerate(["first"] * 10 + ["second"] * 10, 1)
    )
    assert (
        spark.read.parquet(topic.path).select("msg_key", "partition").distinct().count()
        == 10
    )


def test_kafka_offsets_are_made_unique_across_partitions(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    rows = [
        {"key": b"A", "value": "é".encode(), "partition": p, "offset": o}
        for p in (0, 1)
        for o in (0, 1)
    ]
    messages_df = messages_from_kafka(make_df(spark, schema, rows))
    assert messages_df.dtypes == list(TICK_MESSAGES.items())
    assert len(set(values(messages_df, "msg_offset"))) == 4
    assert set(values(messages_df, "msg_key", "msg_value")) == {("A", "é")}
