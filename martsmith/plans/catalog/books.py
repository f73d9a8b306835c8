"""Convert raw product cards into book records and query the stored books."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import parse_number
from martsmith.functions.text import normalize_whitespace, map_value
from martsmith.operators.dedupe import first_per_key
from martsmith.operators.joins import fetch_by_key
from martsmith.operators.paging import get_page
from martsmith.plans.catalog.crawl import CARD_FIELDS
from martsmith.sources.table import Table

BOOKS = Table(
    "books",
    {
        "product_url": "string",
        "book_id": "string",
        "title": "string",
        "price": "double",
        "rating": "int",
        "availability": "string",
        "category": "string",
        "image_url": "string",
        "scraped_at": "timestamp_ntz",
    },
    key=("product_url",),
)
REQUESTS = Table(
    "catalog_requests",
    {"request_id": "bigint", "book_id": "string"},
    key=("request_id",),
)

# Maps a product card's CSS class name to its star rating.
RATINGS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

# Availability text containing any of these values is normalised to the first one in this list that matches.
STOCK_STATES = ("In stock", "Out of stock")

BOOK_ID_DIGITS = 16
DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 20, 200

# Maps each error message to its failure condition. A card's error lists every rule that it fails.
_VALIDATION_RULES = {
    "missing title": "title = ''",
    "missing product URL": "product_url = ''",
    "missing category": "category = ''",
    "no price": "price IS NULL",
    "unknown rating": "rating IS NULL",
}


def validate_cards(cards: DataFrame) -> DataFrame:
    """Add typed, normalised book columns to visited cards, plus an ``error`` column that is null for valid cards."""
    normalized_df = cards.withColumns(
        {name: normalize_whitespace(name) for name in (*CARD_FIELDS, "category")}
    )
    availability = F.col("availability")
    typed_df = normalized_df.withColumns(
        {
            "book_id": F.substring(F.sha1("product_url"), 1, BOOK_ID_DIGITS),
            "price": parse_number(
                F.regexp_substr(
                    F.translate("price_text", ",", ""), F.lit(r"[0-9]+(?:\.[0-9]+)?")
                )
            ),
            "rating": map_value("rating_text", RATINGS),
            "availability": F.coalesce(
                *(
                    F.when(availability.contains(state), state)
                    for state in STOCK_STATES
                ),
                availability,
            ),
            "scraped_at": F.col("fetched_at"),
        }
    )
    error_exprs = ", ".join(
        f"if({condition}, '{message}', NULL)"
        for message, condition in _VALIDATION_RULES.items()
    )
    return typed_df.withColumn(
        "error", F.expr(f"nullif(concat_ws('; ', {error_exprs}), '')")
    )


def get_books_per_crawl(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid cards by crawl and product, keeping the first in crawl order."""
    deduplicated_df = first_per_key(
        validated_df.filter("error IS NULL"),
        ["crawl_date", "product_url"],
        "first_visit",
        "card_no",
    )
    return deduplicated_df.select("crawl_date", *BOOKS.columns)


def get_latest_books(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each product, matching the store's state after all crawls are loaded."""
    order_by = ("crawl_date DESC", "first_visit", "card_no")
    return first_per_key(
        validated_df.filter("error IS NULL"), BOOKS.key, *order_by
    ).select(*BOOKS.columns)


@dataclass(frozen=True)
class PageRequest:
    """Pagination and filter parameters for the catalogue. An empty or unset filter matches every book."""

    page: int = 1
    size: int = DEFAULT_PAGE_SIZE
    category: str | None = None
    min_rating: int | None = None

    def __post_init__(self) -> None:
        if self.page < 1:
            raise ValueError(f"Pages start at 1, not {self.page}")
        if not 1 <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(
                f"A page holds 1 to {MAX_PAGE_SIZE} books, not {self.size}"
            )
        if self.min_rating not in (None, *RATINGS.values()):
            raise ValueError(f"Ratings run from 1 to 5, not {self.min_rating}")


def list_page(books: DataFrame, request: PageRequest) -> DataFrame:
    """Return the requested page of books, newest first, with ``list_position`` and ``total_matches`` columns."""
    if request.category:
        books = books.filter(F.col("category") == request.category)
    if request.min_rating:
        books = books.filter(F.col("rating") >= request.min_rating)
    order_by = [F.desc("scraped_at"), "title", "product_url"]
    page_df = get_page(
        books,
        order_by,
        (request.page - 1) * request.size,
        request.size,
        "list_position",
    )
    return page_df.select(
        "list_position",
        books.selectExpr("count(*)").scalar().alias("total_matches"),
        *BOOKS.columns,
    )


def find_books(books: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up a batch of ``book_id`` values by exact match. ``found`` is false for unknown ids."""
    detail_cols = (name for name in BOOKS.columns if name != "book_id")
    return fetch_by_key(requests, books, "book_id").select(
        *requests.columns, "found", *detail_cols
    )


def count_by(books: DataFrame, group_col: str) -> DataFrame:
    """Return the ``book_count`` for each value of ``group_col``."""
    return books.groupBy(group_col).agg(F.expr("count(*) AS book_count"))
