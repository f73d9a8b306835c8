"""The ETL control table, which tracks the watermark of each incrementally loaded table."""

from datetime import UTC, datetime
from threading import Lock

from martsmith.sources.store import Store
from martsmith.sources.table import Table

# The high-water mark of a table that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)

SUCCESS, FAILED = "SUCCESS", "FAILED"

CONTROL = Table(
    "etl_control",
    {
        "table_name": "string",
        "watermark": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
        "status": "string",
        "rows_inserted": "bigint",
    },
    key=("table_name",),
)


class Watermarks:
    """Manages a store's control table, with one row per loaded table. Concurrent loads share one instance."""

    def __init__(self, store: Store):
        self._store = store
        self._lock = Lock()
        self._entries = {
            row.table_name: row.asDict() for row in store.read(CONTROL).collect()
        }

    def get(self, table: Table) -> datetime:
        """Return the latest source timestamp loaded into the table."""
        return self._entries.get(table.name, {}).get("watermark", INITIAL_WATERMARK)

    def record_success(
        self, table: Table, watermark: datetime | None, rows_inserted: int
    ) -> None:
        """Advance the watermark. Call this only after the rows have been written.

        A ``None`` watermark means the load found no new rows, which is recorded only to clear an earlier failure.
        """
        if (
            watermark is not None
            or self._entries.get(table.name, {}).get("status") == FAILED
        ):
            self._save(table, watermark or self.get(table), SUCCESS, rows_inserted)

    def record_failure(self, table: Table) -> None:
        """Record a failed load without changing its watermark."""
        self._save(table, self.get(table), FAILED, None)

    def _save(
        self, table: Table, watermark: datetime, status: str, rows_inserted: int | None
    ) -> None:
        entry = {
            "table_name": table.name,
            "watermark": watermark,
            "loaded_at": datetime.now(UTC).replace(tzinfo=None),
            "status": status,
            "rows_inserted": rows_inserted,
        }
        with self._lock:
            entries = {**self._entries, table.name: entry}
            self._store.replace(
                CONTROL, CONTROL.of(self._store.spark, list(entries.values()))
            )
            self._entries = entries
