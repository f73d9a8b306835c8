"""Streaming cleanup of the cafe's point-of-sale transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martsmith.plans.cafe.cleaning import CLEAN_SALES, TRANSACTIONS, clean_transactions
from martsmith.sources.store import Store
from martsmith.streaming.inbox import Inbox

_OUTPUT = "cafe_sales_stream"


def stream_clean_sales(inbox: Inbox, store: Store) -> StreamingQuery:
    """Append cleaned transactions as Parquet. The query is stateless, and Spark's file sink is exactly-once."""
    cleaned = clean_transactions(inbox.rows(store.spark, TRANSACTIONS))
    return inbox.start(
        cleaned.writeStream.format("parquet").option("path", f"{store.root}/{_OUTPUT}"),
        store,
        _OUTPUT,
    )


def read_streamed_sales(store: Store) -> DataFrame:
    """Read all sales written by the stream so far."""
    return store.spark.read.schema(CLEAN_SALES.ddl).parquet(f"{store.root}/{_OUTPUT}")
