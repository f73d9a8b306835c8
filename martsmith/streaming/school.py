"""Change data capture (CDC) stream for the school registry."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from martsmith.plans.school.registry import CHANGE_LOG, apply_changes
from martsmith.plans.school.schema import CHANGES
from martsmith.sources.store import Store
from martsmith.streaming.inbox import Inbox


def stream_changes(inbox: Inbox, store: Store) -> StreamingQuery:
    """Apply each micro-batch of CDC events to the three registry tables. Events may arrive out of order."""
    return inbox.apply_batches(
        CHANGES, store, CHANGE_LOG.name, partial(apply_changes, store)
    )
