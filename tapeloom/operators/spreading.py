"""Helpers for parallelising CPU-intensive per-row work across all cores."""

from pyspark.sql import DataFrame


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly scanned DataFrame only if it has too few partitions to use half of the cores.

    Spark splits input by size on disk, but compressed JSON and XML are small on disk and expensive to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. Use it to choose a plan, not as a size bound."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
