"""Streaming sinks with exactly-once semantics across job restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.errors import StudyError
from wardlens.sources.keyed_table import KeyedTable, Merge, merge_by_latest_version

_BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming ``query`` and a ``read`` function that returns its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()

    def showing(self, *exprs: str) -> StreamingTable:
        """Return a view of this table that selects the given SQL expressions on read."""
        return StreamingTable(self.query, lambda: self.read().selectExpr(*exprs))


def start(
    writer: DataStreamWriter, out_dir: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query from the checkpoint in ``out_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes
    all available input and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def accumulate_stream(
    stream_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Merge,
    out_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain a summary table whose keys are too numerous and long-lived for a state store.

    ``summarize`` reduces each micro-batch to one row per key. It runs as a regular batch job, so Spark can split
    hot keys. ``merge`` combines these rows, making the output table the only state. The table records its last
    batch ID so that a batch replayed after a crash is detected and skipped.
    """
    table = KeyedTable(stream_df.sparkSession, f"{out_dir}/table", merge)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.last_batch()
        if last_batch_id is None or last_batch_id < batch_id:
            table.upsert(summarize(batch_df), batch_id)
        elif last_batch_id > batch_id:
            raise StudyError(
                f"The checkpoint in {out_dir} is older than the table; going on would count rows twice."
            )

    query = start(stream_df.writeStream.foreachBatch(write_batch), out_dir, interval)
    return StreamingTable(
        query,
        lambda: _read_or_default(table, lambda: summarize(_create_empty_df(stream_df))),
    )


def upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Write a streaming aggregation to a table by upserting the rows updated in each micro-batch.

    Rows are versioned by batch ID, which makes writes idempotent: a batch replayed after a crash writes
    the same rows at the same version.
    """
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{out_dir}/table",
        merge_by_latest_version(keys, _BATCH_COLUMN),
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            updates_df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long")), batch_id
        )

    def read() -> DataFrame:
        return _read_or_default(table, lambda: _create_empty_df(aggregated_df)).drop(
            _BATCH_COLUMN
        )

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamingTable(start(writer, out_dir, interval), read)


def append_stream(
    stream_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingTable:
    """Append a stream to a Parquet table. The file sink's metadata log hides files from uncommitted batches."""
    path = f"{out_dir}/table"
    query = start(
        stream_df.writeStream.format("parquet").option("path", path), out_dir, interval
    )
    return StreamingTable(
        query,
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def _read_or_default(
    table: KeyedTable, default_factory: Callable[[], DataFrame]
) -> DataFrame:
    return default_factory() if table.last_batch() is None else table.read()


def _create_empty_df(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)
