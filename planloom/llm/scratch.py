"""Materialise intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession

from planloom.functions.expressions import aliased_columns
from planloom.session import configure_session, new_scratch_path, temporary_settings

# Shuffle files are never reread once the result is written, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchDir:
    """A temporary directory for an operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = configure_session(spark)
        self._folder = new_scratch_path(spark, "corpus")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        sc = self._spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def store_with(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`store`, but also return the ``aggregates`` observed during the write."""
        observation = Observation()
        return (
            self.store(df.observe(observation, *aliased_columns(**aggregates))),
            observation.get,
        )


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for the caller to read later. Files remain until shared storage expires."""
    return ScratchDir(df.sparkSession).store(df)
