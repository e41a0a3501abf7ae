"""Loading CDR uploads as they land, with Structured Streaming.

Upload rows arrive as Parquet files (file_name, row_number, cells) in a landing folder; their
files' headers are in the store's upload_files. Each micro-batch is loaded into a published store
with the same plan as a batch load (`plans.ingest`) and appears there as one new version: calls,
issues and ledger rows together with the number of the micro-batch. Calls that are stored already
are found by their keys, which the store keeps in buckets, so no micro-batch reads earlier calls.
One that is replayed after a failure finds its number in the store and is left out. So a stream
that was stopped and restarted ends with the same calls as one batch load of the same files, if
all rows of a file land together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from switchyard.plans.ingest import add_load
from switchyard.sources.published import Change, PublishedStore

UPLOAD_ROWS_SCHEMA = "file_name string, row_number int, cells array<string>"


def load_micro_batch(spark: SparkSession, store_dir: str, rows: DataFrame, batch_id: int, stream: str) -> None:
    """Publish the calls, issues and ledger rows of one micro-batch of upload rows, once."""
    store = PublishedStore(spark, store_dir)
    if store.progress.get(stream, -1) >= batch_id:
        return
    change = Change(store)
    files = store.upload_files.join(rows.select("file_name").distinct(), "file_name", "left_semi")
    add_load(change, files, rows)
    change.progress[stream] = batch_id
    change.publish()


def start_upload_stream(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_location: str,
                        files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start loading landing upload-row files into the published store; returns the running query.

    available_now=True processes what has landed and stops (a scheduled incremental run);
    False keeps running and picks files up as they arrive. A stream is known to the store by its
    checkpoint_location.
    """
    source = (spark.readStream.schema(UPLOAD_ROWS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: load_micro_batch(spark, store_dir, df, batch_id, checkpoint_location)
    ).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
