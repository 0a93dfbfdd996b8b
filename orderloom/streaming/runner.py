"""Write a stream to the warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.frames import create_empty_df
from orderloom.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, Warehouse], None]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Use RocksDB: with one entry per customer, the state is too large for the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: BatchHandler,
    target: str | None,
    interval: str | None,
    output_mode: str = "append",
) -> Warehouse:
    """Run the stream, staging each micro-batch with ``process_batch``, and return the warehouse on termination.

    The batch ID is committed together with the changes. Spark replays the last batch after a
    restart; if that batch was already committed, it is skipped.
    """
    spark = stream_df.sparkSession
    location = Warehouse(spark, target).location
    progress_key = f"{name}.batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, location)
        last_committed_id = warehouse.progress.get(progress_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {name} is older than its tables in {location}"
            )
        if batch_id == last_committed_id:
            # Stateful operators must still consume the replayed batch to commit their own state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables adaptive query execution (AQE) for streams, but these are ordinary batch queries.
        aqe_key = "spark.sql.adaptive.enabled"
        with _override_conf(batch_df.sparkSession, {aqe_key: spark.conf.get(aqe_key)}):
            process_batch(batch_df, warehouse)
        warehouse.progress[progress_key] = batch_id
        warehouse.commit()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{location}/_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(commit_batch)
    )
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with _override_conf(spark, missing_conf):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    warehouse = Warehouse(spark, location)
    if progress_key not in warehouse.progress:
        # No data has arrived yet; process an empty batch so the tables exist for readers.
        process_batch(create_empty_df(spark, stream_df.schema), warehouse)
        warehouse.commit()
    return warehouse


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
