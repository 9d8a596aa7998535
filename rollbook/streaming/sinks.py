"""Exactly-once streaming writes to the warehouse.

On restart, Spark replays the last uncommitted micro-batch with the same rows and batch ID. Each
write is labelled with the query ID and batch ID, and the warehouse skips labels it has already
committed, which makes the writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.tables import Table
from rollbook.sources.warehouse import Warehouse

# Called with a micro-batch DataFrame and the idempotency label for its writes.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Sink:
    """A streaming sink with a target warehouse, checkpoint location and trigger interval.

    Without an ``interval``, such as ``"1 minute"``, the query processes all available data and stops.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        # The query ID is stored in the checkpoint, so it survives restarts but changes with a new checkpoint.
        query_id: Future[str] = Future()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.warehouse.look_again()
            handler(batch_df, f"{query_id.result()}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        query_id.set_result(query.id)
        return query

    def store(
        self,
        stream_df: DataFrame,
        table: Table,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        then: BatchHandler | None = None,
    ) -> StreamingQuery:
        """Upsert each micro-batch into the table, or append it if the table has no key.

        ``prepare`` transforms the batch before the write. ``then`` is called afterwards with the
        stored rows and the batch label.
        """
        write = self.warehouse.upsert if table.key else self.warehouse.append

        def write_batch(batch_df: DataFrame, label: str) -> None:
            if label in self.warehouse.labels(table):
                # The batch is already written, but Spark only updates streaming state if it is evaluated.
                batch_df.write.format("noop").mode("append").save()
            stored_df = write(table, prepare(batch_df) if prepare else batch_df, label)
            if then:
                then(stored_df, label)

        return self.for_each_batch(stream_df, write_batch)
