"""Read a feed as a stream and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.model.feeds import Feed
from skyledger.session import suggested
from skyledger.sources.database import Database
from skyledger.sources.files import Folder
from skyledger.sources.scratch import discarding_intermediates, materialize

DEFAULT_NUM_BATCHES = 3
MAX_BATCH_BYTES = 4 << 30

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNBOUNDED_MAX_AGE = "36500d"

# State grows with the feed, so it is kept in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def read_feed(
    db: Database, feed: Feed, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Read a feed as a file stream, spreading existing files over ``batches`` or more micro-batches.

    Regardless of feed size, a micro-batch contains a single file or at most ``MAX_BATCH_BYTES``.
    A folder is streamed in place, and new files are picked up. A single file is treated as an
    archived feed and is first split into consecutive files in the store.
    """
    name = feed.name
    if len(db.folders(name)) != 1:
        raise ValueError(f"to be streamed, {name} must be exactly one file or folder")
    if not Folder(db.spark, db.folders(name)[0]).exists():
        archive_df, name = db[name], f"{name}_deliveries"
        if not db.is_written(name):
            db.replace(
                name, archive_df, maxRecordsPerFile=ceil(archive_df.count() / batches)
            )
    batch_bytes = min(
        Folder(db.spark, db.folders(name)[0]).size() // batches + 1, MAX_BATCH_BYTES
    )
    return (
        db.spark.readStream.schema(feed.schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=_UNBOUNDED_MAX_AGE)
        .parquet(db.folders(name)[0])
    )


def deduplicate_stream(stream_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate a stream by the feed's id column, within and across micro-batches.

    The state holds one entry per id. A stateless map-side pass runs before the shuffle, so that a
    heavily redelivered event doesn't overload the task that handles its id.
    """
    id_column = feed.id

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([id_column])


def materialize_batch(db: Database, batch_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch as a regular table in the database's session.

    Spark disables adaptive query execution in stateful streams, so joins there can't split skewed
    partitions. Materializing also runs the stateful operators only once when the batch is reused.
    """
    return materialize(batch_df, db.spark)


def run_until_caught_up(
    db: Database,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch(batch_df, batch_id)`` for each pending micro-batch, one commit per batch.

    Spark replays the last batch if it stopped before checkpointing its completion. Each commit
    records the batch id, which makes writes idempotent: a replay is detected and writes nothing.
    """
    step = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if db.is_done(step, batch_id):
            # Stateful operators must still process the replayed batch to update their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with discarding_intermediates(db.spark), db.commit(step, batch_id):
            write_batch(batch_df, batch_id)

    # A streaming query copies the session config when it starts.
    with _query_start_lock, suggested(db.spark, _STATE_SETTINGS):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{db.store}/_streams/{name}")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not db.is_done(step):
        # No files have arrived yet. Create empty output tables so that they can be read.
        with db.commit():
            write_batch(db.spark.createDataFrame([], stream_df.schema), -1)
