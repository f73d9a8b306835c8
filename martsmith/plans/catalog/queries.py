"""Self-contained catalog jobs and listing queries that run on a directory of source tables.

To persist books between crawls, call ``scrape.scrape`` with your own store and pass its ``BOOKS``
table to the functions in ``books``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.joins import lookup, union_all
from martsmith.plans.catalog import books, crawl, scrape
from martsmith.plans.catalog.books import PageRequest
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store
from martsmith.sources.table import Landing

LISTING_REQUESTS = (
    PageRequest(),
    PageRequest(page=2, category="Sea Stories", min_rating=2),
    PageRequest(size=200, category="", min_rating=4),
)


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read(crawl.CAPTURES)


def _build_books(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = crawl.get_visited_cards(crawl.index_pages(_read_captures(spark, data_dir)))
    return books.get_latest_books(books.validate_cards(cards))


def catalog_scrape_run(
    spark: SparkSession, data_dir: str, max_pages: int = 0
) -> DataFrame:
    """Run the catalog job and return per-crawl counts of scraped cards, errors, and inserted and updated books."""
    return scrape.scrape(
        _read_captures(spark, data_dir), Store.scratch(spark), max_pages
    )


def catalog_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract category names and start URLs from each site's home page."""
    return crawl.extract_category_links(
        crawl.parse_pages(_read_captures(spark, data_dir).filter("is_home"))
    )


def catalog_card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw product cards from every captured page."""
    return crawl.cards(crawl.parse_pages(_read_captures(spark, data_dir)))


def catalog_crawl_pages(
    spark: SparkSession, data_dir: str, max_pages: int = 0
) -> DataFrame:
    """Return the pages reached by following pagination from each category link."""
    pages = crawl.index_pages(_read_captures(spark, data_dir))
    visits = lookup(
        crawl.visits(pages, max_pages),
        pages.selectExpr("page_id", "url AS page_url"),
        "page_id",
    )
    return visits.drop("page_id")


def catalog_clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each crawl's book records from the first valid card per product, and quarantine invalid cards."""
    cards = scrape.build_validated_cards(_read_captures(spark, data_dir))
    scrape.keep_invalid_cards(Store.scratch(spark), cards)
    return books.get_books_per_crawl(cards)


def catalog_invalid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards that fail validation, with their location and error, to help detect shop markup changes."""
    store = Store.scratch(spark)
    scrape.keep_invalid_cards(
        store, scrape.build_validated_cards(_read_captures(spark, data_dir))
    )
    return store.read(scrape.INVALID_CARDS)


def catalog_books_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every crawl and return the resulting books table."""
    store = Store.scratch(spark)
    scrape.scrape(_read_captures(spark, data_dir), store)
    return store.read(books.BOOKS)


def catalog_book_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored book by ID for each distinct request, marking unmatched requests as not found."""
    requests = Landing(spark, data_dir).read(books.REQUESTS).distinct()
    return books.find_books(catalog_books_upsert(spark, data_dir), requests)


def catalog_list_page(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[PageRequest] = LISTING_REQUESTS,
) -> DataFrame:
    """Return one catalog page per request, with the total number of books that match its filters."""
    catalog = materialize(_build_books(spark, data_dir))
    return union_all(
        books.list_page(catalog, request).selectExpr(f"{request_no} AS request_no", "*")
        for request_no, request in enumerate(requests, start=1)
    )


def catalog_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per category."""
    return books.count_by(_build_books(spark, data_dir), "category")


def catalog_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per star rating."""
    return books.count_by(_build_books(spark, data_dir), "rating")
