"""Write streams to published tables with exactly-once semantics."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollbook.errors import StorageError
from tollbook.model.schemas import TABLE_SCHEMAS, to_ddl
from tollbook.sources.files import Folder
from tollbook.sources.releases import Draft, Release, publishing
from tollbook.sources.scratch import new_scratch_path, temporary_scratch
from tollbook.sources.tables import Source, create_literal_table, read_table

# Without a watermark, state grows with the input, so it must be kept off the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """A stream's micro-batch size and optional polling interval for new data."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None


class StagedStream(NamedTuple):
    """The `rows` staged by an upstream query, and that query if it is still `running`."""

    rows: DataFrame
    running: StreamingQuery | None


def read_stream(
    spark: SparkSession, source: Source, table: str, pace: StreamOptions
) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    if isinstance(source, Mapping):
        stream = read_table(spark, source, table)
        if not stream.isStreaming:
            raise StorageError(
                f"{table} must come from a plain folder or a streaming DataFrame"
            )
        return stream
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    # The braces make the path a glob, which Spark needs to accept a file as well as a directory.
    path = f"{source}/{{{table}.parquet}}"
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(path)


def maintain_tables(
    stream: DataFrame,
    output: str | None,
    pace: StreamOptions,
    update_tables: Callable[[Draft, DataFrame], object],
    state_signature: str | None = None,
    upstream_query: StreamingQuery | None = None,
) -> Release:
    """Apply each micro-batch to the output with `update_tables` and return the final release.

    A batch's tables are published in one release together with its batch ID. After a crash Spark
    replays the last batch, and the stored ID shows whether it has already been applied.

    An output directory belongs to one stream, whose `state_signature` identifies everything its
    state depends on. The tables and checkpoint must stay in sync: if either was lost, replaced or
    restored without the other, the stream fails rather than skip rows. It also stops when
    `upstream_query` terminates.
    """
    spark = stream.sparkSession
    output = output or new_scratch_path(spark, "trial")
    current = Release(spark, output)
    _validate_checkpoint(current, output)
    if "batch_id" in current.notes and current.notes.get("purpose") != state_signature:
        raise StorageError(
            f"{output} is kept by another stream: {current.notes.get('purpose')}"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal current
        if batch_id == current.notes.get("batch_id"):
            # A replayed batch must still be executed so that Spark updates its state store.
            batch.write.format("noop").mode("append").save()
            return
        with publishing(spark, output, after=current.number) as draft:
            update_tables(draft, batch)
            draft.notes.update(
                batch_id=batch_id, stream_id=_read_stream_id(spark, output)
            )
            draft.notes.update(purpose=state_signature)
        current = draft

    with _managed_query(stream, process_batch, f"{output}/checkpoint", pace) as query:
        while not (
            query.awaitTermination(1)
            or upstream_query
            and upstream_query.awaitTermination(1)
        ):
            continue

    if not current:
        with publishing(spark, output) as draft:
            update_tables(draft, create_literal_table(spark, dict(stream.dtypes), []))
    return Release(spark, output)


@contextmanager
def relayed(
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    columns: dict[str, str],
    folder: str,
    pace: StreamOptions,
) -> Iterator[StagedStream]:
    """Apply a batch transformation before a stateful operator, staging its output in `folder`.

    `prepare` transforms each micro-batch into rows with the given `columns`, and can read the
    current snapshot of other tables. Delivery is at-least-once: a crash can duplicate rows.
    """
    spark = stream.sparkSession
    staging_path = f"{folder}/rows"
    Folder(spark, folder).make_folder("rows")

    def stage_batch(batch: DataFrame, _: int) -> None:
        with temporary_scratch(spark):
            # Re-read the batch in the caller's session, where adaptive execution is not disabled.
            batch.write.parquet(batch_path := new_scratch_path(spark, "batch"))
            prepared = prepare(spark.read.schema(batch.schema).parquet(batch_path))
            prepared.select(*columns).write.parquet(staging_path, mode="append")

    with _managed_query(stream, stage_batch, f"{folder}/checkpoint", pace) as query:
        if pace.poll_seconds is None:
            query.awaitTermination()
        reader = spark.readStream.schema(to_ddl(columns))
        staged_rows = reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(
            staging_path
        )
        yield StagedStream(staged_rows, None if pace.poll_seconds is None else query)


@contextmanager
def _managed_query(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: StreamOptions,
) -> Iterator[StreamingQuery]:
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(apply)
    if pace.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    # Use one partition per core: each commits its state in every batch, so extra ones are costly.
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _default_settings(spark, _ROCKSDB_STATE_CONFIG | shuffle_config):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        yield query
    finally:
        query.stop()


def _read_stream_id(spark: SparkSession, output: str) -> str | None:
    """Read the query ID that Spark assigned when it created the checkpoint."""
    checkpoint = Folder(spark, f"{output}/checkpoint")
    metadata = (
        json.loads(checkpoint.read_text("metadata"))
        if checkpoint.has("metadata")
        else {}
    )
    return metadata.get("id")


def _validate_checkpoint(release: Release, output: str) -> None:
    """Check that the checkpoint started the last published batch and committed no later one."""
    checkpoint = Folder(release.spark, f"{output}/checkpoint")
    release_notes = release.notes
    last_started, last_committed = (
        max(map(int, checkpoint.matches(f"{log}/[0-9]*")), default=-1)
        for log in ("offsets", "commits")
    )
    stream_id = _read_stream_id(release.spark, output)
    in_sync = last_committed <= release_notes.get("batch_id", -1) <= last_started
    if not in_sync or release_notes.get("stream_id", stream_id) != stream_id:
        raise StorageError(
            f"{checkpoint.path} does not belong to the tables published beside it"
        )


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
