from datetime import date
from decimal import Decimal

import pytest

from martsmith.plans.shop import queries, refresh, schema
from tests.support import write_table


def make_record(table, row_id, **values):
    amounts = {
        name: Decimal(str(value))
        for name, value in values.items()
        if isinstance(value, float)
    }
    return {"source_table": table, "row_id": row_id, **values, **amounts}


def test_load_dates_populates_empty_date_dimension(spark, store):
    store.replace(schema.DIM_DATE, schema.DIM_DATE.of(spark))
    refresh.load_dates(store)
    assert store.read(schema.DIM_DATE).count() == 2557
