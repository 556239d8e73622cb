"""Start streaming queries that write to warehouse tables, and replay stored tables as streams."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from planloom.schemas import TableSpec
from planloom.session import (
    SHUFFLE_PARTITIONS_CONF,
    get_target_parallelism,
    run_concurrently,
    temporary_settings,
)
from planloom.sources.replay import N_REPLAY_BATCHES, ReplayInbox
from planloom.sources.warehouse import Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query captures the session config when it starts, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[Warehouse, DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
    small_state: bool = False,
    stateful_into: TableSpec | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(warehouse, batch_df, step)`` on each micro-batch.

    The checkpoint is stored in the warehouse under ``checkpoint_name``. ``step`` is an idempotency
    key: a micro-batch retried after a failure gets the same step, so each table commits it exactly
    once. With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped.
    Otherwise it stops after processing all available data. Set ``small_state`` when the state size
    is bounded by the time range rather than by the data volume.

    A stateful query must pass its single target table as ``stateful_into``.
    """
    spark = warehouse.spark

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, but the query id changes too, so steps are unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        step = f"stream-{query_id}-{batch_id}"
        if stateful_into and warehouse.table(stateful_into).finished(step):
            # Already committed to the table, but Spark only saves state if the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            process_batch(warehouse, batch_df, step)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{checkpoint_name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(handle_batch)
    )
    with _STREAM_START_LOCK, temporary_settings(
        spark, _get_state_store_conf(spark, small_state)
    ):
        return writer.start()


def replay(
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    tables: Mapping[TableSpec, DataFrame],
) -> None:
    """Replay stored tables through a streaming job, resuming from its checkpoint for each batch.

    ``start_query`` takes the warehouse and one stream per table.
    """
    sources = run_concurrently(
        warehouse.spark,
        *(partial(ReplayInbox, df, spec) for spec, df in tables.items()),
    )
    for batch_index in range(N_REPLAY_BATCHES):
        for source in sources:
            source.deliver(batch_index)
        start_query(
            warehouse, *(source.stream for source in sources)
        ).awaitTermination()


def _get_state_store_conf(spark: SparkSession, small_state: bool) -> dict[str, str]:
    """Return the state store config, using RocksDB to keep large state on executor disks.

    The partition count is limited because each state partition writes a file per micro-batch.
    """
    if small_state:
        return {SHUFFLE_PARTITIONS_CONF: "2"}
    return {
        SHUFFLE_PARTITIONS_CONF: str(get_target_parallelism(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
