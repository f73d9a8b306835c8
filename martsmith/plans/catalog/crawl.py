"""From captured pages to the cards that a crawl of every category meets. Nothing is fetched here."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from martsmith.operators.chains import traverse_chains
from martsmith.operators.joins import lookup
from martsmith.operators.tasks import (
    limit_arrow_batches,
    register_pickle_by_value,
    small_arrow_batches,
    repartition_small_scan,
)
from martsmith.plans.catalog import markup
from martsmith.sources.folders import materialize
from martsmith.sources.table import Table

register_pickle_by_value(markup)

CAPTURES = Table(
    "catalog_pages",
    {
        "url": "string",
        "crawl_date": "date",
        "fetched_at": "timestamp_ntz",
        "is_home": "boolean",
        "html": "string",
    },
    key=("crawl_date", "url"),
)

CARD_FIELDS = (
    "title",
    "price_text",
    "rating_text",
    "availability",
    "product_url",
    "image_url",
)

_CONTENT_TYPE = pa.struct(
    {
        "links": pa.list_(
            pa.struct(dict.fromkeys(("category", "category_url"), pa.string()))
        ),
        "cards": pa.list_(pa.struct(dict.fromkeys(CARD_FIELDS, pa.string()))),
        "next_url": pa.string(),
    }
)

# Parsing this much HTML takes far longer than handing it over, so larger batches would only take more memory.
_HTML_BATCH_BYTES = 1 << 20


def parse_pages(captures: DataFrame) -> DataFrame:
    """One row per fetched page with its ``links``, ``cards`` and ``next_url``.

    Pages are parsed where they are read, and repeats dropped afterwards, so the HTML isn't shuffled.
    A task holds a few megabytes of them at a time, however many it reads.
    """

    @F.arrow_udf(from_arrow_type(_CONTENT_TYPE))
    def content(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for urls, pages in batches:
            for some in markup.read_pages(
                (url.as_py(), html.as_py()) for url, html in zip(urls, pages)
            ):
                yield pa.array(some, _CONTENT_TYPE)

    limit_arrow_batches(captures.sparkSession)
    fetched = repartition_small_scan(captures.where("html IS NOT NULL"))
    parsed = fetched.select(
        *CAPTURES.key, "fetched_at", "is_home", content("url", "html").alias("content")
    )
    return parsed.dropDuplicates(list(CAPTURES.key)).selectExpr(
        "* EXCEPT (content)", "content.*"
    )


def extract_category_links(pages: DataFrame) -> DataFrame:
    """The category links of the home pages, numbered from 1 in page order."""
    links = pages.where("is_home").selectExpr(
        "crawl_date", "url", "posexplode(links) AS (place, link)"
    )
    return links.selectExpr(
        "crawl_date", "url AS home_url", "place + 1 AS link_no", "link.*"
    )


def cards(pages: DataFrame, *carried: str) -> DataFrame:
    """The pages' raw cards, numbered from 1 in page order, with any further columns of their page."""
    listed = pages.selectExpr(
        "crawl_date", "url", *carried, "posexplode(cards) AS (place, card)"
    )
    return listed.selectExpr(
        "crawl_date", "url AS page_url", "place + 1 AS card_no", "card.*", *carried
    )


def index_pages(captures: DataFrame) -> DataFrame:
    """The parsed pages, stored with a ``page_id`` so that following links shuffles numbers, not URLs.

    Pages reach Python whole, about a megabyte at a time, however large the session's Arrow batches are.
    """
    pages = parse_pages(captures).withColumn("page_id", F.monotonically_increasing_id())
    with small_arrow_batches(captures.sparkSession, _HTML_BATCH_BYTES):
        return materialize(pages)


def visits(pages: DataFrame, max_pages: int = 0) -> DataFrame:
    """One row per category link and indexed page that it leads to, with ``page_no`` from 1 and ``page_id``.

    A chain stays within its crawl. It ends before a page that wasn't fetched or that it has already
    visited, or after ``max_pages`` pages unless that is 0.
    """
    if max_pages < 0:
        raise ValueError(f"The page cap can't be negative: {max_pages}")

    def with_target(rows: DataFrame, url: str, target: str) -> DataFrame:
        targets = pages.selectExpr(
            "crawl_date", f"url AS {url}", f"page_id AS {target}"
        )
        return lookup(rows, targets, ["crawl_date", url], "inner")

    entries = with_target(extract_category_links(pages), "category_url", "start")
    onward = with_target(
        pages.selectExpr("crawl_date", "page_id AS node", "next_url"),
        "next_url",
        "next",
    )
    return lookup(
        entries, traverse_chains(entries, onward, max_pages), "start", "inner"
    ).selectExpr(
        "crawl_date",
        "home_url",
        "link_no",
        "int(step + 1) AS page_no",
        "category",
        "node AS page_id",
    )


def get_visited_cards(pages: DataFrame, max_pages: int = 0) -> DataFrame:
    """The cards on visited pages, with the ``category`` and order of the ``first_visit``, and ``times_met``.

    Visits are summed up per page before they meet its cards, so many links to one page don't multiply
    them. Visits through a nameless link are kept apart, because their cards are invalid.
    """
    order = "struct(home_url, link_no, page_no)"
    per_page = (
        visits(pages, max_pages)
        .groupBy("page_id", F.expr("category = '' AS nameless"))
        .agg(
            F.expr(f"min({order}) AS first_visit"),
            F.expr(f"min_by(category, {order}) AS category"),
            F.expr("count(*) AS times_met"),
        )
    )
    # Pages compress so well that they can look small enough to broadcast, and be unpacked in a single task.
    return cards(
        pages.join(per_page.hint("merge"), "page_id"),
        "category",
        "fetched_at",
        "first_visit",
        "times_met",
    )
