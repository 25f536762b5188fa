"""Staging tables on shared storage that truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so keep row groups small and check their size from the first row.
_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


class Staging:
    """A new folder under ``spark.checkpoint.dir`` that lasts for one ``with`` block.

    Results that are needed after the block must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._tables = 0

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_: object) -> None:
        staging_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        staging_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            staging_path, True
        )

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Upstream shuffle files are cleaned up immediately."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        conf = self._spark.conf
        previous_cleanup = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**_WRITE_OPTIONS).parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
        return self._spark.read.schema(df.schema).parquet(path)
