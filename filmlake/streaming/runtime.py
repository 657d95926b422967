"""Exactly-once streaming into a table store, from incoming files or by replaying a log table."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from filmlake.schemas import INPUT_SCHEMAS, ROW_NO
from filmlake.session import is_local, settings
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Transaction, Snapshot, TableStore

DEFAULT_NUM_BATCHES = 3
# Maximum total file size per micro-batch. Remaining files go to later batches.
BATCH_BYTES = 8 << 30
ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Builds the writer that updates the store's tables from a streaming DataFrame.
WriterFactory = Callable[[DataFrame, TableStore], DataStreamWriter]


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a ``batch`` column with the micro-batch timestamp, which is stable across retries."""
    return stream_df.withColumn("batch", F.current_timestamp())


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicate rows before the
    shuffle.
    """
    grouped = with_batch_time(stream_df).groupBy(*stream_df.columns)
    is_new = (F.min("batch") == F.max("batch")).alias("is_new")
    return grouped.agg(is_new).filter("is_new").drop("is_new")


def build_store_writer(
    updates_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to the store exactly once, in one transaction.

    The transaction is named after the batch id, so a batch retried after a restart resumes its
    transaction, or is skipped if already committed. The stream must be the store's only writer
    while it runs. If a reload discards its updates, the stream restarts from the first row.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark needs every batch consumed to advance its state. Reading it back in the store's
        # session also restores adaptive query execution, which stateful streams disable.
        materialized_df = materialize(batch_df, store.spark)
        txn = store.begin(f"batch-{batch_id}")
        if not txn.is_committed:
            apply_batch(txn, materialized_df)
            txn.commit()

    writer = updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
    generation = store.snapshot().generation
    checkpoint_dir = f"checkpoint-{generation}" if generation else "checkpoint"
    return writer.option("checkpointLocation", f"{store.folder.path}/{checkpoint_dir}")


def run_stream(
    data_dir: str,
    name: str,
    store: TableStore,
    writer_factory: WriterFactory,
    follow: bool,
) -> Snapshot:
    """Stream all available data from the input ``name`` into the store, and return a snapshot.

    With ``follow``, the input is a directory of incoming files, and each call processes the new
    ones. Otherwise it is a static table, which is replayed in log order.
    """
    if follow:
        process_available_files(
            f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name], store, writer_factory
        )
    else:
        log_df = read_input(store.spark, data_dir, name)
        arrival_order = (
            F.col(ROW_NO) if ROW_NO in log_df.columns else F.unix_micros("logged_at")
        )
        backfill(log_df, arrival_order, store, writer_factory)
    return store.snapshot()


def process_available_files(
    path: str,
    schema: str | StructType,
    store: TableStore,
    writer_factory: WriterFactory,
) -> None:
    """Start a Parquet file stream from its checkpoint, process all available files, and stop."""
    spark = store.spark
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(path)
    )
    with settings(spark, _get_stream_defaults(spark)):
        query = writer_factory(stream_df, store).trigger(availableNow=True).start()
    query.awaitTermination()


def backfill(
    log_df: DataFrame,
    order_col: Column,
    store: TableStore,
    writer_factory: WriterFactory,
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Backfill a stream from a table, in roughly equal batches split on a numeric ``order_col``.

    Batches are moved into ``inbox`` one at a time, and the stream restarts between them.
    Calling this again completes an interrupted replay and processes any new rows.
    """
    folder = store.folder
    inbox_glob = f"{folder.path}/inbox/*"
    is_rerun = folder.exists("backlog")
    if not is_rerun:
        quantiles = [i / batches for i in range(1, batches + 1)]
        *bounds, _ = log_df.agg(F.percentile_approx(order_col, quantiles)).first()[
            0
        ] or [None]
        batch_col = sum(((order_col > bound).cast("int") for bound in bounds), F.lit(0))
        staging_dir = f"_drafts/backlog-{uuid4().hex}"
        log_df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
            f"{folder.path}/{staging_dir}"
        )
        folder.rename(staging_dir, "backlog")
    for batch_index in range(batches):
        if folder.exists(f"backlog/batch={batch_index}"):
            folder.rename(f"backlog/batch={batch_index}", f"inbox/{batch_index}")
            process_available_files(inbox_glob, log_df.schema, store, writer_factory)
    if is_rerun:
        if folder.names("inbox"):
            log_df = log_df.exceptAll(
                store.spark.read.schema(log_df.schema).parquet(inbox_glob)
            )
        if not log_df.isEmpty():
            name = uuid4().hex
            log_df.write.parquet(f"{folder.path}/_drafts/{name}")
            folder.rename(f"_drafts/{name}", f"inbox/{name}")
        if folder.names("inbox"):
            process_available_files(inbox_glob, log_df.schema, store, writer_factory)


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default configs that a stream copies at startup, omitting any set on the session."""
    defaults = {
        # State has an entry per film, credit or update, so use RocksDB to keep it off the heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
