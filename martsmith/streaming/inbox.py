"""A streaming file source that reads a table from a directory of incoming Parquet files."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martsmith.sources.folders import create_scratch_folder, scratch_scope
from martsmith.sources.store import Store
from martsmith.sources.table import Table


@dataclass(frozen=True)
class Inbox:
    """The input directory, trigger and rate limit of a streaming file source.

    With a ``poll_every`` trigger interval, such as '1 minute', the query runs indefinitely. Without it, the
    query processes the available files and stops, and the next run resumes from the checkpoint.

    Spark tracks each processed file until it is ``max_file_age`` older than the newest file, and ignores any
    file that old. By default, no files expire or are ignored. If files are known to arrive within, say,
    '7d' of being written, setting that age keeps the set of tracked files from growing without bound.
    """

    folder: str
    poll_every: str | None = None
    max_files_per_batch: int = 10_000
    max_file_age: str = "36500d"

    def rows(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(table.ddl).option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        return reader.option("maxFileAge", self.max_file_age).parquet(self.folder)

    def start(
        self, writer: DataStreamWriter, store: Store, name: str
    ) -> StreamingQuery:
        """Start a streaming query with its checkpoint under the store's root."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{store.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )

    def apply_batches(
        self,
        table: Table,
        store: Store,
        name: str,
        batch_fn: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` on each micro-batch. A batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(store.spark):
                batch_fn(batch_df)

        return self.start(
            self.rows(store.spark, table).writeStream.foreachBatch(process_batch),
            store,
            name,
        )

    def apply_updates(
        self,
        stateful_df: DataFrame,
        store: Store,
        name: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a stateful query that calls ``batch_fn`` with each micro-batch's updated rows and batch ID.

        The rows are materialized first because Spark disables adaptive query execution for stateful plans.
        """

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(store.spark):
                batch_fn(
                    Store.scratch(store.spark).replace(
                        Table(name, dict(updates_df.dtypes)), updates_df
                    ),
                    batch_id,
                )

        return self.start(
            stateful_df.writeStream.outputMode("update").foreachBatch(process_batch),
            store,
            name,
        )


def replay_in_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> Iterator[Inbox]:
    """Backfill a stream by writing ``df`` to a new inbox in roughly equal batches, ordered by ``order_col``.

    Yields the inbox after each batch. ``order_col`` must be numeric and non-null.
    """
    inbox = Inbox(f"{create_scratch_folder(df.sparkSession, 'inbox')}/rows")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        quantiles
        and df.select(F.percentile_approx(order_col, quantiles, 100)).first()[0]
    ) or []
    for lower, upper in zip([None, *bounds], [*bounds, None]):
        batch_df = df if lower is None else df.filter(order_col > lower)
        (
            batch_df if upper is None else batch_df.filter(order_col <= upper)
        ).write.parquet(inbox.folder, mode="append")
        yield inbox
