import os
import time

import pytest

from martsmith.sources.table import Table
from martsmith.streaming.inbox import Inbox
from tests.support import collect_sorted_rows, write_table

DELIVERIES = Table("deliveries", {"days_old": "int"})


@pytest.mark.parametrize(
    "options, expected", [({}, [0, 3, 30]), ({"max_file_age": "7d"}, [0, 3])]
)
def test_skips_late_files_only_beyond_configured_max_file_age(
    store, tmp_path, options, expected
):
    inbox = Inbox(str(tmp_path / "inbox"), **options)
    for days_old in (0, 3, 30):
        write_table(
            inbox.folder,
            Table(f"part{days_old}", DELIVERIES.columns),
            [{"days_old": days_old}],
        )
        os.utime(
            f"{inbox.folder}/part{days_old}.parquet",
            (time.time() - days_old * 86_400,) * 2,
        )
        inbox.apply_batches(
            DELIVERIES,
            store,
            "copy",
            lambda batch_df: store.append(DELIVERIES, batch_df),
        ).awaitTermination()
    assert collect_sorted_rows(store.read(DELIVERIES)) == [
        (days_old,) for days_old in expected
    ]
