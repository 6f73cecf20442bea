"""Helpers for reading tables as streams and writing streams to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from perkmart.plans.staging import POS_DATE_FORMATS, Staging
from perkmart.retry import with_retry
from perkmart.schemas import RAW_SCHEMAS
from perkmart.sources import files
from perkmart.sources.raw import export_path
from perkmart.sources.scratch import temporarily_stored
from perkmart.sources.stored import StoredTable

# Maximum input size per micro-batch, which also bounds the data a hot key can send to one task.
BATCH_BYTES_SETTING = "spark.perkmart.streamBatchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30


def read_feed(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    """Read a table's Parquet files as a stream, regardless of file age."""
    path = export_path(data_dir, table)
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob; this glob matches only the one file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
        maxFileAge="36500d",
    )
    return reader.parquet(path)


def staged_feeds(spark: SparkSession, data_dir: str) -> Staging:
    """Return the staging models as streams, accepting both sale date formats."""
    return Staging(
        lambda t: read_feed(spark, data_dir, t, RAW_SCHEMAS[t]), POS_DATE_FORMATS
    )


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all available input, retrying from the checkpoint if the query fails."""
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")

    def run_query() -> None:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    with_retry(f"the stream into {output_dir}", run_query)


def for_each_batch(
    stream: DataFrame, output_dir: str, merge: Callable[[DataFrame, int], None]
) -> None:
    """Materialize each micro-batch for ``merge``, which may reread it and must be idempotent."""

    def materialize_and_merge(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily_stored(batch_df) as materialized_df:
            merge(materialized_df, batch_id)

    run_available_now(
        stream.writeStream.foreachBatch(materialize_and_merge), output_dir
    )


def write_aggregate_changes(
    agg_df: DataFrame, table: StoredTable, output_dir: str, wanted: str = "true"
) -> DataFrame:
    """Write a streaming aggregate's updated rows to ``table``, filtered by predicate ``wanted``."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits a batch's state only if the batch is evaluated, even on a replay.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.add(updates_df.filter(wanted), batch_id)

    run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(write_batch), output_dir
    )
    return table.read()


def upsert_aggregate(agg_df: DataFrame, keys: list[str], output_dir: str) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate and return the stored table."""
    table = StoredTable(agg_df.sparkSession, f"{output_dir}/table", agg_df.schema, keys)
    return write_aggregate_changes(agg_df, table, output_dir)
