"""Backfill an incremental job by replaying a stored table in several batches.

Rows are assigned to batches by hash rather than by time, so later batches include late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.schemas import TableSpec, to_ddl
from planloom.session import new_scratch_path
from planloom.sources.files import Folder

N_REPLAY_BATCHES = 3

_REPLAY_BATCH_EXPR = f"pmod(xxhash64(*), {N_REPLAY_BATCHES}) AS delivery"


def deliveries(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into batches by hash, with each row in exactly one batch."""
    batched_df = df.selectExpr("*", _REPLAY_BATCH_EXPR)
    return [
        batched_df.filter(f"delivery = {batch_id}").drop("delivery")
        for batch_id in range(N_REPLAY_BATCHES)
    ]


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, spec: TableSpec
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    return spark.readStream.schema(to_ddl(spec.columns)).parquet(
        inbox_dir, recursiveFileLookup=True
    )


class ReplayInbox:
    """A scratch directory that replays a table as a file stream, one batch at a time."""

    def __init__(self, df: DataFrame, spec: TableSpec):
        spark = df.sparkSession
        self._files = Folder(spark, new_scratch_path(spark, spec.name))
        self._files.make("inbox")
        batched_df = df.selectExpr("*", _REPLAY_BATCH_EXPR)
        batched_df.write.partitionBy("delivery").parquet(f"{self._files.root}/pending")
        self.stream = read_inbox_stream(spark, f"{self._files.root}/inbox", spec)

    def deliver(self, batch_id: int) -> None:
        """Atomically move all files of one batch into the inbox."""
        pending_dir = f"pending/delivery={batch_id}"
        if self._files.exists(pending_dir):
            self._files.rename(pending_dir, f"inbox/{batch_id}")
