"""Versioned Parquet tables with atomic commits, for clusters without a table format.

Overwriting plain Parquet deletes the old data before the new data is written. Instead, each write goes to a new folder
and is committed by a numbered JSON manifest that lists the table's current folders. A job that fails before writing
the manifest leaves the table unchanged. Files are never modified or deleted.

Only one job at a time may insert into a table. Another may delete concurrently, as the purge does during ingestion.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.times import utc_date_sql
from tapeloom.sources.catalog import (
    create_view,
    register_partitions_and_build_query,
    build_path_query,
)
from tapeloom.sources.files import Folder
from tapeloom.sources.schemas import Columns, conform_to_schema, to_ddl

# Marks a folder that may contain rows from any partition.
MIXED = "*"
# Spark's folder name for null partition values.
UNDATED = "__HIVE_DEFAULT_PARTITION__"
# Compaction threshold: the maximum number of small appended folders per partition.
MOST_FOLDERS = 64
SMALL_FOLDER_BYTES = 32 * 2**20


def by_day(time: str) -> str:
    """Return a partition expression for the UTC date of a timestamp."""
    return utc_date_sql(time)


def by_week(time: str) -> str:
    """Return a partition expression for the UTC week of a timestamp."""
    return f"trunc({utc_date_sql(time)}, 'week')"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and optional partition expression (usually a date), which limits the scope of rewrites."""

    name: str
    columns: Columns
    partition: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """The manifest for one version of a table."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)  # path -> partition
    last_id: int | None = (
        0  # id high-water mark; None until external files have been scanned
    )
    notes: dict = field(default_factory=dict)  # commit metadata recorded by writers
    view: str | None = None


class Table:
    """A versioned Parquet table.

    Before the first write, its rows come from ``adopt``, a path to external Parquet data that is read in place and
    never modified, or are computed by ``derive``. If neither is given, the table starts empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: TableSpec,
        adopt: str | None = None,
        derive: Callable[[], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, f"{root}/{layout.name}")
        self._derive = derive
        self._known = (
            TableVersion(folders={adopt: MIXED}, last_id=None)
            if adopt
            else TableVersion()
        )

    @property
    def version(self) -> TableVersion:
        """The latest version, found by exponential search to avoid listing the full version history."""
        number, step = self._known.number, 1
        while step:
            if self.folder.exists(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = TableVersion(
                **json.loads(self.folder.read_text(_version_file(number)))
            )
        return self._known

    @property
    def is_written(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version.number > 0

    @property
    def exists(self) -> bool:
        """Whether the table has a commit, external data or a ``derive`` function."""
        return self.is_written or bool(self.version.folders) or self._derive is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read an immutable snapshot, optionally pruned to the folders that may contain ``partitions``."""
        return self._read(self._paths(partitions))

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per partition. Partitions are calendar periods, so the collected result is small."""
        counts = df.groupBy(self._partition().alias("part")).count()
        return dict(
            counts.selectExpr(f"coalesce(string(part), '{UNDATED}')", "count").collect()
        )

    def last_id(self) -> int:
        """Return the id high-water mark. Only external or derived data requires a scan."""
        if self._is_derived or self.version.last_id is None:
            max_id = self.read().selectExpr("greatest(max(id), 0)").first()[0]
            self._known = replace(self._known, last_id=max_id)
        return self._known.last_id

    def replace(self, df: DataFrame, notes: dict | None = None) -> int:
        """Overwrite the table and return the number of rows written."""
        return self._write(df, self._paths(None), notes)

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Replace the rows of ``read(partitions)`` with the result of ``transform``, leaving other files in place."""
        paths = self._paths(partitions)
        self._write(transform(self._read(paths)), paths, notes)

    def append(self, df: DataFrame, notes: dict | None = None) -> int:
        """Append to the table and return the number of rows written."""
        self._store_derived()
        return self._write(df, [], notes)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        ``updates`` may be evaluated more than once, so it should be materialized or cheap to compute.
        """
        can_prune = any(
            partition != MIXED for partition in self.version.folders.values()
        )
        affected = self.partitions_of(updates) if can_prune else None
        if affected or not can_prune:
            self.rewrite(
                affected,
                lambda df: merge_fn(
                    df, conform_to_schema(updates, self.layout.columns)
                ),
                notes,
            )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with matching keys. A key must not move between partitions."""
        self.merge(
            updates,
            lambda target, source: target.join(
                source, list(keys), "left_anti"
            ).unionByName(source),
        )

    def delete(
        self, condition: Column, partitions: Collection[str] | None = None
    ) -> int:
        """Delete the rows of ``read(partitions)`` that match the condition and return the number deleted."""
        # Derived rows must be written anyway, and scanning for affected partitions first would compute them twice.
        affected = (
            None
            if self._is_derived
            else self.partitions_of(self.read(partitions).filter(condition))
        )
        if affected == {}:
            return 0
        observation = Observation()
        is_match = condition.eqNullSafe(True)
        self.rewrite(
            affected,
            lambda df: df.observe(observation, F.count_if(is_match).alias("n")).filter(
                ~is_match
            ),
        )
        return observation.get["n"]

    def drop(self, partitions: Collection[str]) -> int:
        """Drop whole partitions from the manifest and return their row count, reading only the Parquet footers."""
        paths = [
            path
            for path, partition in self.version.folders.items()
            if partition in partitions
        ]
        if not paths:
            return 0
        row_count = self._read(paths).count()
        self._commit(
            folders={
                path: partition
                for path, partition in self.version.folders.items()
                if path not in paths
            }
        )
        return row_count

    def compact(self, most_folders: int | None = None) -> None:
        """Compact small folders in partitions over the threshold, skipping external and already compacted folders."""
        paths_by_partition = defaultdict(list)
        for path, partition in self.version.folders.items():
            if path.startswith(self.folder.path_of("change-")):
                paths_by_partition[partition].append(path)
        for paths in paths_by_partition.values():
            if len(paths) > (most_folders or MOST_FOLDERS):
                small_paths = [
                    path
                    for path in paths
                    if self.folder.size_of([path]) < SMALL_FOLDER_BYTES
                ]
                if len(small_paths) > (most_folders or MOST_FOLDERS):
                    self._write(
                        self._read(small_paths).hint("rebalance"),
                        small_paths,
                        kind="merged",
                    )

    def publish(self, view: str) -> None:
        """Register the table as a catalog view (``schema.name``) that is refreshed on every commit."""
        self._store_derived()
        if self.version.view == view:
            self._refresh_view()
        else:
            self._commit(view=view)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. They are safe to delete once no job uses the table."""
        all_paths = [
            self.folder.path_of(f"{write_dir}/{partition_dir}")
            for write_dir in self.folder.list(pattern="{change,merged}-*")
            for partition_dir in self.folder.list(write_dir, "part=*")
        ]
        return sorted(set(all_paths) - set(self.version.folders))

    @property
    def _is_derived(self) -> bool:
        return self._derive is not None and not self.is_written

    def _store_derived(self) -> None:
        if self._is_derived:
            self.replace(self.read())

    def _partition(self) -> Column:
        return F.expr(self.layout.partition or "date(NULL)")

    def _paths(self, partitions: Collection[str] | None) -> list[str]:
        folders = self.version.folders
        return [
            path
            for path, part in folders.items()
            if partitions is None or part == MIXED or part in partitions
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(to_ddl(self.layout.columns)).parquet(*paths)
        df = (
            self._derive()
            if self._is_derived
            else self.spark.range(0).filter("false").select()
        )
        return conform_to_schema(df, self.layout.columns)

    def _write(
        self,
        df: DataFrame,
        superseded_paths: Collection[str],
        notes: dict | None = None,
        kind: str = "change",
    ) -> int:
        observation = Observation()
        max_id_expr = "max(id)" if "id" in self.layout.columns else "max(0)"
        metrics = F.expr("count(*) AS row_count"), F.expr(
            f"coalesce({max_id_expr}, 0) AS last_id"
        )
        added = self._write_folders(
            conform_to_schema(df, self.layout.columns).observe(observation, *metrics),
            kind,
        )
        row_count = observation.get["row_count"]
        last_id = observation.get["last_id"]

        current = self.version
        removed = set(superseded_paths)
        if not removed <= current.folders.keys():
            raise RuntimeError(
                f"another job rewrote {self.layout.name} meanwhile; run this one again"
            )
        retained = {
            path: partition
            for path, partition in current.folders.items()
            if path not in removed
        }
        self._commit(
            folders=retained | added if row_count else retained,
            last_id=(
                None
                if retained and current.last_id is None
                else max(current.last_id or 0, last_id)
            ),
            notes=current.notes | (notes or {}),
        )
        return row_count

    def _write_folders(self, df: DataFrame, kind: str) -> dict[str, str]:
        """Write to new, uncommitted folders and return a mapping of path to partition."""
        write_dir = f"{kind}-{uuid.uuid4().hex}"
        path = self.folder.path_of(write_dir)
        if not self.layout.partition:
            df.write.parquet(f"{path}/part=all")
            return {f"{path}/part=all": MIXED}
        df.withColumn("part", self._partition()).write.partitionBy("part").parquet(path)
        return {
            f"{path}/{name}": name.removeprefix("part=")
            for name in self.folder.list(write_dir, "part=*")
        }

    def _commit(self, **changes) -> None:
        """Commit the version after the cached one. Fails if a concurrent writer has already committed it."""
        version = replace(self._known, number=self._known.number + 1, **changes)
        self.folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version
        self._refresh_view()

    def _refresh_view(self) -> None:
        view = self._known.view
        columns = self.layout.columns
        root = self.folder.path
        if not view:
            return
        managed = {path for path in self._known.folders if path.startswith(f"{root}/")}
        queries = [
            build_path_query(self.spark, external, columns)
            for external in self._known.folders.keys() - managed
        ]
        if managed or not queries:
            queries.append(
                register_partitions_and_build_query(
                    self.spark, f"{view}_folders", root, managed, columns
                )
            )
        create_view(self.spark, view, " UNION ALL ".join(queries))


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"
