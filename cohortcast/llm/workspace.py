"""Store intermediate tables in the shared scratch directory so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortcast.runtime import new_scratch_path

# Upstream shuffle files are never read once a table is written, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new Parquet table in the shared scratch directory and return a DataFrame that reads it."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager for one job's scratch tables. Any remaining tables it created are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._purpose = label
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._paths)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a scratch table, truncating its lineage."""
        path = new_scratch_path(self._spark, self._purpose)
        table = _write_and_reload(df, path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete scratch tables returned by `table`. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )
