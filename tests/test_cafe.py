import math
from collections import Counter
from datetime import date

import pytest

from martsmith.plans.cafe import queries
from martsmith.plans.cafe.cleaning import TRANSACTIONS, clean_transactions
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.cafe_season_counts,
        queries.cafe_column_profile,
        queries.cafe_learned_prices,
    ],
)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), query.__name__, data_dir)


# Maps intentionally corrupt (item, quantity, price, total) inputs to cleaned values, or None if the row is dropped.
REPAIR_CASES = {
    ("ERROR", "2", "1.5", "3"): ("Tea", 2, 1.5, 3.0),
    ("Cake", " 2 ", "UNKNOWN", ""): ("Cake", 2, 3.0, 6.0),
    ("Coffee", "two", None, "5"): ("Coffee", 2, 2.0, 5.0),
    ("Soup", "4", "1,5", "10"): ("Soup", 4, 2.5, 10.0),
    ("Tea", "-2.5", "2", None): ("Tea", -2, 2.0, -5.0),
    ("Tea", "1", "1.5", "99"): ("Tea", 1, 1.5, 99.0),
    ("Tea", "1e19", "2", None): ("Tea", None, 2.0, 2e19),
    (None, "1", "3", "3"): None,
    (None, "2", None, "4"): None,
    ("coffee", "1", "NaN", None): None,
    ("Soup", "0", None, "5"): None,
    ("Tea", None, "0", "5"): None,
}


def test_repair_rules_are_applied_in_order(spark):
    raw_df = create_df(
        spark,
        TRANSACTIONS.ddl,
        [
            (repr(raw_values), *raw_values, None, "", "2024-12-01")
            for raw_values in REPAIR_CASES
        ],
    )
    cleaned = {row[0]: tuple(row[1:]) for row in clean_transactions(raw_df).collect()}
    common_values = ("Unknown", "Unknown", date(2024, 12, 1), "Winter")
    assert cleaned == {
        repr(raw_values): (*repaired, *common_values)
        for raw_values, repaired in REPAIR_CASES.items()
        if repaired
    }


def test_cleaning_needs_no_shuffle(spark, data_dir):
    assert "Exchange" not in get_executed_plan(
        clean_transactions(spark.read.parquet(f"{data_dir}/cafe_transactions.parquet"))
    )


def test_random_sample_selects_ten_percent_uniformly(spark, data_dir):
    source_rows = run_sql("SELECT * FROM cafe_transactions", data_dir)[1]
    sample = collect_sorted_rows(queries.cafe_random_sample(spark, data_dir))
    assert [row[0] for row in sample] == list(
        range(1, math.ceil(len(source_rows) / 10) + 1)
    )
    assert Counter(row[1:] for row in sample) <= Counter(source_rows)
    sample_counts = Counter(row[2] for row in sample)
    for item, source_count in Counter(row[1] for row in source_rows).items():
        assert abs(sample_counts[item] - source_count / 10) <= 3 + 1.5 * math.sqrt(
            source_count
        )
    assert (
        collect_sorted_rows(queries.cafe_random_sample(spark, data_dir, seed=7))
        != sample
    )
