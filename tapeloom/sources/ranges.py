"""Partition-pruned reads around a batch's time range, keeping its cost independent of the table's history."""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.joins import lookup_join
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import MIXED, UNDATED, Table

MICROSECOND = timedelta(microseconds=1)
# With at most this many symbols, also push down a symbol filter so Parquet can skip row groups.
_MAX_FILTER_SYMBOLS = 100


def get_partition_starts(table: Table) -> dict[str, int]:
    """Return each date partition's start time in epoch microseconds, which avoids the year limits of ``datetime``."""
    date_partitions = set(table.version.folders.values()) - {MIXED, UNDATED}
    return {
        partition: int(
            np.datetime64(partition.removeprefix("+"), "us").astype(np.int64)
        )
        for partition in date_partitions
    }


@dataclass(frozen=True)
class Extent:
    """The symbols and time ranges covered by a batch of ticks."""

    spans: DataFrame  # Min and max event time per symbol, as _start and _end
    first: int
    last: int
    few_symbols: list[str] | None

    @classmethod
    def of(cls, ticks: DataFrame) -> "Extent | None":
        """Compute the extent of a batch, or return ``None`` if it is empty."""
        spans = ticks.groupBy("symbol").agg(
            F.expr("min(event_time) AS _start"), F.expr("max(event_time) AS _end")
        )
        return cls.of_spans(spans)

    @classmethod
    def of_spans(cls, spans: DataFrame) -> "Extent | None":
        """Build an extent from per-symbol time ranges, or return ``None`` if there are none."""
        spans = materialize(spans)
        count, first, last = spans.selectExpr(
            "count(*)", "unix_micros(min(_start))", "unix_micros(max(_end))"
        ).first()
        if not count:
            return None
        symbols = (
            [row.symbol for row in spans.select("symbol").collect()]
            if count <= _MAX_FILTER_SYMBOLS
            else None
        )
        return cls(spans, first, last, symbols)

    def read(
        self,
        table: Table,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
        time: str = "event_time",
        period: timedelta = timedelta(days=1),
    ) -> DataFrame:
        """Read the rows within each symbol's time range, extended by ``before`` and ``after``.

        ``period`` is the table's partition interval. The result includes each symbol's ``_start`` and ``_end``.
        """
        before, after, period = (
            before // MICROSECOND,
            after // MICROSECOND,
            period // MICROSECOND,
        )
        low, high = self.first - before, self.last + after
        df = table.read(
            [
                partition
                for partition, start in get_partition_starts(table).items()
                if low - period < start <= high
            ]
        )
        df = df.filter(
            f"{time} BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
        )
        if self.few_symbols:
            df = df.filter(F.col("symbol").isin(self.few_symbols))
        range_filter = f"unix_micros({time}) BETWEEN unix_micros(_start) - {before} AND unix_micros(_end) + {after}"
        return lookup_join(df, self.spans, "symbol", "inner").filter(range_filter)
