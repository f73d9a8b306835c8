"""The catalog job: crawl the categories, extract and clean the product cards, and upsert the books."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.plans.catalog.books import BOOKS, get_books_per_crawl, validate_cards
from martsmith.plans.catalog.crawl import CARD_FIELDS, index_pages, get_visited_cards
from martsmith.session import run_concurrently
from martsmith.sources.folders import materialize, materialize_measuring
from martsmith.sources.store import Store
from martsmith.sources.table import Table

INVALID_CARDS = Table(
    "invalid_cards",
    {
        "crawl_date": "date",
        "page_url": "string",
        "card_no": "int",
        "error": "string",
        "times_met": "bigint",
        **dict.fromkeys(CARD_FIELDS, "string"),
    },
    key=("crawl_date", "page_url", "card_no", "error"),
)
SCRAPE_RUNS = Table(
    "scrape_runs",
    {
        "crawl_date": "date",
        **dict.fromkeys(
            (
                "scraped",
                "errors",
                "cleaned",
                "stored",
                "inserted",
                "updated",
                "total_books",
            ),
            "bigint",
        ),
    },
    key=("crawl_date",),
)


def build_validated_cards(captures: DataFrame, max_pages: int = 0) -> DataFrame:
    """Materialize the validated cards, partitioned by crawl date. All crawls are traversed together."""
    return materialize(
        validate_cards(get_visited_cards(index_pages(captures), max_pages)),
        partition_by="crawl_date",
    )


def keep_invalid_cards(store: Store, cards: DataFrame) -> None:
    """Quarantine cards that failed validation. Rerunning a crawl inserts no duplicates."""
    store.insert_absent(INVALID_CARDS, cards.filter("error IS NOT NULL"))


def scrape(captures: DataFrame, store: Store, max_pages: int = 0) -> DataFrame:
    """Merge each crawl in the captures into the store, oldest first, and return one row of counts per crawl.

    Books are upserted and never deleted. Rerunning the latest crawl leaves the books unchanged.
    Books and counts are committed together, so the total is maintained incrementally rather than
    recomputed. ``max_pages`` limits the pages per category; 0 means no limit.
    """
    cards = build_validated_cards(captures, max_pages)
    runs, _ = run_concurrently(
        store.spark,
        partial(_count_cards_per_crawl, captures, cards),
        partial(keep_invalid_cards, store, cards),
    )
    total = (
        store.read(SCRAPE_RUNS).selectExpr("max(total_books)").first()[0]
        if store.exists(SCRAPE_RUNS)
        else None
    )
    with store.edition() as staging_store:
        for run in runs:
            upserted, updated = _merge_crawl(staging_store, cards, run["crawl_date"])
            total = (total or 0) + upserted - updated
            run |= {
                "cleaned": upserted,
                "stored": upserted,
                "inserted": upserted - updated,
                "updated": updated,
                "total_books": total,
            }
        return staging_store.append(SCRAPE_RUNS, SCRAPE_RUNS.of(store.spark, runs))


def _count_cards_per_crawl(captures: DataFrame, cards: DataFrame) -> list[dict]:
    """Collect card and error counts per crawl (at most one crawl per day), including crawls with no cards."""
    card_counts = cards.selectExpr(
        "crawl_date", "times_met AS scraped", "nvl2(error, times_met, 0L) AS errors"
    )
    by_crawl = card_counts.union(captures.selectExpr("crawl_date", "0L", "0L")).groupBy(
        "crawl_date"
    )
    rows = by_crawl.agg(
        F.expr("sum(scraped) AS scraped"), F.expr("sum(errors) AS errors")
    ).collect()
    return [row.asDict() for row in sorted(rows)]


def _merge_crawl(store: Store, cards: DataFrame, crawl_date: date) -> tuple[int, int]:
    """Upsert a crawl's books and return the number upserted and how many of those already existed."""
    books, [upserted_count] = materialize_measuring(
        get_books_per_crawl(cards.filter(f"crawl_date = DATE '{crawl_date}'")),
        "count(*)",
    )
    matched_books = store.read(BOOKS).join(books, "product_url", "left_semi")
    updated_count, _ = run_concurrently(
        store.spark, matched_books.count, partial(store.upsert, BOOKS, books)
    )
    return upserted_count, updated_count
