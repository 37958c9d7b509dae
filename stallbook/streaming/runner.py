"""Read incoming files as a stream and pass each micro-batch to a handler."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stallbook.schemas import ORDER_FEED, to_ddl
from stallbook.sources.lake import (
    BUNDLE_SCHEMA,
    JSON_FILES,
    TEXT_SCHEMA,
    bundles_to_envelope_files,
    texts_to_envelope_files,
)
from stallbook.sources.warehouse import Warehouse

# Called with the warehouse, the micro-batch DataFrame and the micro-batch ID.
Handler = Callable[[Warehouse, DataFrame, int], object]

FILE_SOURCE_OPTIONS = {
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default Spark would skip a file whose timestamp is a week older than the newest one.
    "maxFileAge": "36500d",
}


def feed_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream deliveries from the Parquet files arriving in `inbox`."""
    return _create_stream_reader(spark, to_ddl(ORDER_FEED.columns)).parquet(inbox)


def bundle_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream envelope files from Parquet bundles of (`object_id`, `body`) arriving in `dt=` partitions."""
    return bundles_to_envelope_files(
        _create_stream_reader(spark, BUNDLE_SCHEMA).parquet(inbox)
    )


def single_file_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream standalone envelope files matching `dt=<day>/*.json`."""
    reader = _create_stream_reader(spark, TEXT_SCHEMA).option("basePath", inbox)
    return texts_to_envelope_files(
        reader.text(f"{inbox}/dt=*/{JSON_FILES}", wholetext=True)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Handler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the warehouse's checkpoint for `name` if there is one.

    Args:
        every: Processing-time trigger interval, such as '5 minutes'. By default the query processes all
            available data and then stops.
    """

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        # Handlers read the micro-batch a few times. Rescanning its files is cheaper than caching it.
        handler(
            Warehouse(micro_batch_df.sparkSession, warehouse.root),
            micro_batch_df,
            micro_batch_id,
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_micro_batch).trigger(**trigger)
    return writer.start(checkpointLocation=warehouse.progress_folder(name))


def replay_feed(
    warehouse: Warehouse,
    name: str,
    micro_batches: Iterable[DataFrame],
    handler: Handler,
) -> None:
    """Replay a stored feed one micro-batch at a time, stopping the query and resuming from its checkpoint in between."""
    inbox = f"{warehouse.root}/inbox/{name}"
    for micro_batch_df in micro_batches:
        micro_batch_df.write.parquet(inbox, mode="append")
        start(
            warehouse, name, feed_stream(warehouse.spark, inbox), handler
        ).awaitTermination()


def replay_files(
    warehouse: Warehouse,
    name: str,
    micro_batches: Iterable[DataFrame],
    handler: Handler,
) -> None:
    """Like `replay_feed`, but replay stored envelope files as date-partitioned bundles."""
    inbox = f"{warehouse.root}/inbox/{name}"
    for micro_batch_df in micro_batches:
        micro_batch_df.withColumnRenamed("batch_dt", "dt").write.parquet(
            inbox, mode="append", partitionBy="dt"
        )
        start(
            warehouse, name, bundle_stream(warehouse.spark, inbox), handler
        ).awaitTermination()


def split_by_arrival(
    rows: DataFrame, sequence_column: str, n_splits: int = 3
) -> list[DataFrame]:
    """Split `rows` into at most `n_splits` similarly sized ranges of `sequence_column`, which must be non-null."""
    quantiles = [i / n_splits for i in range(1, n_splits)]
    boundaries = sorted(
        set(
            rows.agg(F.percentile_approx(sequence_column, quantiles, 100)).first()[0]
            or []
        )
    )
    splits, remaining_df = [], rows
    for boundary in boundaries:
        splits.append(remaining_df.filter(F.col(sequence_column) <= boundary))
        remaining_df = rows.filter(F.col(sequence_column) > boundary)
    return [*splits, remaining_df]


def _create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    return spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS)
