from collections import Counter
from datetime import date, datetime
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.plans.catalog import books, markup, queries, scrape
from martsmith.plans.catalog.books import BOOKS, PageRequest
from martsmith.plans.catalog.crawl import CAPTURES, parse_pages
from tests.plain_crawler import ReferenceCrawler, parse_tree, find_by_classes
from tests.support import assert_same_rows, create_df, collect_sorted_rows, write_table


@pytest.fixture(scope="module")
def crawler(data_dir):
    return ReferenceCrawler(
        pq.read_table(f"{data_dir}/catalog_pages.parquet").to_pylist()
    )


def reference_listing(stored):
    by_title = sorted(stored, key=lambda book: (book[2], book[0]))
    newest_first = sorted(by_title, key=lambda book: book[8], reverse=True)
    for request_no, request in enumerate(queries.LISTING_REQUESTS, start=1):
        matches = [
            b
            for b in newest_first
            if request.category in (None, "", b[6])
            and b[4] >= (request.min_rating or 1)
        ]
        for position, book in list(enumerate(matches, start=1))[
            (request.page - 1) * request.size :
        ][: request.size]:
            yield request_no, position, len(matches), *book


@pytest.fixture(scope="module")
def expected(crawler):
    cleaned, runs, stored = crawler.run()
    return {
        queries.catalog_category_links: list(crawler.links()),
        queries.catalog_card_extract: [
            (*page, *card) for page in crawler.trees for card in crawler.cards(*page)
        ],
        queries.catalog_crawl_pages: list(crawler.visits()),
        queries.catalog_clean_books: cleaned,
        queries.catalog_scrape_run: runs,
        queries.catalog_books_upsert: stored,
        queries.catalog_list_page: list(reference_listing(stored)),
        queries.catalog_category_stats: Counter(book[6] for book in stored).items(),
        queries.catalog_rating_stats: Counter(book[4] for book in stored).items(),
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.catalog_category_links,
        queries.catalog_card_extract,
        queries.catalog_crawl_pages,
        queries.catalog_clean_books,
        queries.catalog_scrape_run,
        queries.catalog_books_upsert,
        queries.catalog_list_page,
        queries.catalog_category_stats,
        queries.catalog_rating_stats,
    ],
)
def test_query_matches_reference_crawler(spark, data_dir, expected, query):
    assert_same_rows(query(spark, data_dir).collect(), expected[query])


def test_book_lookup_returns_one_row_per_request(spark, data_dir, expected):
    books_by_id = {
        book_id: (url, *rest)
        for url, book_id, *rest in expected[queries.catalog_books_upsert]
    }
    table = pq.read_table(f"{data_dir}/catalog_requests.parquet")
    requests = set(zip(table["request_id"].to_pylist(), table["book_id"].to_pylist()))
    expected_rows = [
        (
            request_id,
            book_id,
            book_id in books_by_id,
            *books_by_id.get(book_id, [None] * 8),
        )
        for request_id, book_id in requests
    ]
    assert_same_rows(
        queries.catalog_book_lookup(spark, data_dir).collect(), expected_rows
    )


def test_invalid_cards_match_reference_crawler(spark, data_dir, crawler):
    invalid_counts = Counter()
    for card in queries.catalog_invalid_cards(spark, data_dir).collect():
        invalid_counts[card.crawl_date, card.page_url, card.card_no] += card.times_met
    assert invalid_counts == Counter(
        location for location, book in crawler.met_cards() if book is None
    )


# Examples from RFC 3986, section 5.4, all resolved against the base URL http://a/b/c/d;p?q.
URL_RESOLUTION_CASES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../": "http://a/",
    "../../../g": "http://a/g",
    "/../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}


def test_url_resolution_follows_rfc_3986():
    assert {
        link: markup.resolve_url("http://a/b/c/d;p?q", link)
        for link in URL_RESOLUTION_CASES
    } == URL_RESOLUTION_CASES
    assert markup.resolve_url("http://a", "g") == "http://a/g"


def test_parses_cards_from_malformed_html():
    # Synthetic page with intentionally malformed HTML.
    html = """
        <!-- <article class="product_pod"><h3><a>comment</a></h3></article> --><![bogus]></span>
        <script>'<article class="product_pod"><h3><a>script</a></h3></article>'</script>
        <article class="product_pod"><a href="x">no heading</a></article>
        <ARTICLE CLASS='new product_pod'><img alt><img src=second.jpg>
        <H3><b><A HREF=../b title=''> Fish <i>&amp;</i> 1 < 2
        </A></b></H3><p class="star-rating"/><p class="availability instock"> In<br>stock <!-- x --> now</p></ARTICLE>
        <article class="product_pod"><h3><a title="Unclosed">
    """
    empty_fields = dict.fromkeys(
        ("price_text", "rating_text", "availability", "image_url"), ""
    )
    assert markup.read_page("http://shop.example/a/page", "<div>" * 5000 + html)[
        "cards"
    ] == [
        empty_fields
        | {
            "title": "Fish&1 < 2",
            "availability": "In stock now",
            "product_url": "http://shop.example/b",
        },
        empty_fields
        | {"title": "Unclosed", "product_url": "http://shop.example/a/page"},
    ]


def test_infers_omitted_end_tags_like_a_browser():
    html = """<div class="side_categories"><ul><li><a href=all>All</a><ul><li><a href=a>A<li><p><a href=b>B</a></ul>
        <li><a href=top>Top level</a></ul></div><ul><li class="next">none<li><a href=previous>back</a></ul>
        <article class="product_pod"><h3><a>T</a></h3>
        <p class="price_color">£5<button><p>0</button><p class="instock availability">3 In stock<div>more</div>"""
    parsed = markup.read_page("http://shop.example/", html)
    assert [link["category"] for link in parsed["links"]] == ["A", "B"] and parsed[
        "next_url"
    ] is None
    assert [(card["price_text"], card["availability"]) for card in parsed["cards"]] == [
        ("£50", "3 In stock")
    ]


def test_query_strings_are_not_decoded_as_html_entities():
    html = '<li class="next"><a href="?sort=a&currency=EUR&reg=uk&amp;x=&#38;&pound;&copy&notit;">'
    next_url = markup.read_page("http://shop.example/", html)["next_url"]
    assert next_url == "http://shop.example/?sort=a&currency=EUR&reg=uk&x=&£©&notit;"


def make_product_card(href, title="Title", price="£1,051.77", stars="Two"):
    return (
        f'<article class="product_pod"><h3><a href="{href}" title="{title}"></a></h3>'
        f'<p class="price_color">{price}</p><p class="star-rating {stars}"></p></article>'
    )


def make_capture(day, path, html, onward=None):
    pager = (
        f'<ul><li class="next"><a href="{onward}">next</a></li></ul>' if onward else ""
    )
    return (
        f"http://shop.example/{path}",
        date(2025, 3, day),
        datetime(2025, 3, day),
        path == "",
        html and html + pager,
    )


def make_home_capture(day, *links):
    items = "".join(f'<li><a href="{href}">{name}</a></li>' for name, href in links)
    return make_capture(
        day,
        "",
        f'<div class="side_categories"><ul><li><ul>{items}</ul></li></ul></div>',
    )


SITE_CAPTURES = [
    make_home_capture(
        1, ("", "a1"), ("Poems", "a1"), ("Again", "a2"), ("Lost", "nowhere")
    ),
    make_capture(
        1,
        "a1",
        make_product_card("x", stars="Six")
        + make_product_card("x", title="Second  try"),
        onward="a2",
    ),
    make_capture(
        1,
        "a2",
        make_product_card("x", title="Too late")
        + make_product_card("y")
        + make_product_card("z", price="free"),
        onward="a1",
    ),
    make_capture(
        1,
        "a2",
        make_product_card("x", title="Too late")
        + make_product_card("y")
        + make_product_card("z", price="free"),
        onward="a1",
    ),
    make_capture(1, "unlinked", make_product_card("u")),
    make_capture(2, "", None),
    make_home_capture(3, ("Prose", "a1")),
    make_capture(
        3,
        "a1",
        make_product_card("x", price="2") + make_product_card("y", title=""),
        onward="a2",
    ),
    make_capture(3, "a2", None),
]


def test_parse_pages_limits_arrow_batch_size(spark):
    session = spark.newSession()
    captures_df = session.range(1500, numPartitions=1).selectExpr(
        "'http://shop.example/' || id AS url",
        "DATE '2025-01-01' AS crawl_date",
        "localtimestamp() AS fetched_at",
        "false AS is_home",
        "repeat(' ', 16000) || '<li class=next><a href=' || id || '-next>' AS html",
    )
    parsed = collect_sorted_rows(parse_pages(captures_df), "url", "next_url")
    assert len(parsed) == 1500 and all(
        next_url == f"{url}-next" for url, next_url in parsed
    )
    batch_sizes_df = captures_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    assert max(collect_sorted_rows(batch_sizes_df)) < (10 << 20,)


CATEGORY_PATHS = [f"shelf-{number:02}/" for number in range(10)]
CATEGORY_BOOK_URLS = [f"http://shop.example/{path}book" for path in CATEGORY_PATHS]


@pytest.fixture
def long_pages(tmp_path, monkeypatch):
    """Create a landing directory with one large page per category.

    A task fails if it holds more than two of these parsed pages in memory.
    """
    read_page = markup.read_page

    class CountedPage(dict):
        kept = 0

        def __init__(self, url, html):
            super().__init__(read_page(url, html))
            CountedPage.kept += bool(self["cards"])
            if CountedPage.kept > 2:
                raise MemoryError("Too many long pages are kept parsed")

        def __del__(self):
            CountedPage.kept -= bool(self["cards"])

    monkeypatch.setattr(markup, "read_page", CountedPage)
    category_captures = [
        make_capture(1, path, make_product_card("book") + " " * 600_000)
        for path in CATEGORY_PATHS
    ]
    captures = [
        make_home_capture(1, *(("Poems", path) for path in CATEGORY_PATHS)),
        *category_captures,
    ]
    write_table(
        tmp_path, CAPTURES, (dict(zip(CAPTURES.columns, row)) for row in captures)
    )
    return str(tmp_path)


def test_card_extraction_uses_bounded_memory_on_large_pages(spark, long_pages):
    cards_df = queries.catalog_card_extract(spark, long_pages)
    assert collect_sorted_rows(cards_df, "product_url", "card_no") == [
        (url, 1) for url in CATEGORY_BOOK_URLS
    ]


def test_book_lookup_uses_bounded_memory_on_large_pages(spark, long_pages):
    book_ids = [sha1(url.encode()).hexdigest()[:16] for url in CATEGORY_BOOK_URLS]
    write_table(
        long_pages,
        books.REQUESTS,
        (dict(zip(books.REQUESTS.columns, row)) for row in enumerate(book_ids)),
    )
    result_df = queries.catalog_book_lookup(spark, long_pages)
    assert collect_sorted_rows(result_df, "request_id", "product_url") == list(
        enumerate(CATEGORY_BOOK_URLS)
    )


def test_book_cleaning_uses_bounded_memory_on_large_pages(spark, long_pages):
    cleaned_df = queries.catalog_clean_books(spark, long_pages)
    assert collect_sorted_rows(cleaned_df, "product_url", "price", "category") == [
        (url, 1051.77, "Poems") for url in CATEGORY_BOOK_URLS
    ]


ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(params=["8m", "64m"])
def large_batches(request, spark, monkeypatch):
    """Return a session with a large Arrow batch limit. A task fails if it receives over 2 MB of pages at once."""
    read_pages = markup.read_pages

    def read_pages_with_size_limit(pages):
        pages = list(pages)
        if sum(len(html) for _, html in pages) > 2 << 20:
            raise MemoryError("Too many pages are handed over at once")
        return read_pages(pages)

    monkeypatch.setattr(markup, "read_pages", read_pages_with_size_limit)
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, request.param)
    return session


def test_book_lookup_uses_small_batches_regardless_of_session_config(
    large_batches, long_pages
):
    original_limit = large_batches.conf.get(ARROW_BATCH_BYTES_KEY)
    book_ids = [sha1(url.encode()).hexdigest()[:16] for url in CATEGORY_BOOK_URLS]
    write_table(
        long_pages,
        books.REQUESTS,
        (dict(zip(books.REQUESTS.columns, row)) for row in enumerate(book_ids)),
    )
    result_df = queries.catalog_book_lookup(large_batches, long_pages)
    assert collect_sorted_rows(result_df, "request_id", "product_url") == list(
        enumerate(CATEGORY_BOOK_URLS)
    )
    assert large_batches.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit


def test_book_cleaning_uses_small_batches_regardless_of_session_config(
    large_batches, long_pages
):
    original_limit = large_batches.conf.get(ARROW_BATCH_BYTES_KEY)
    cleaned_df = queries.catalog_clean_books(large_batches, long_pages)
    assert collect_sorted_rows(cleaned_df, "product_url", "price", "category") == [
        (url, 1051.77, "Poems") for url in CATEGORY_BOOK_URLS
    ]
    assert large_batches.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit


def test_scrape_handles_cycles_duplicates_and_failed_fetches(spark, store):
    captures_df = create_df(spark, CAPTURES.ddl, SITE_CAPTURES)
    _, expected_runs, expected_books = ReferenceCrawler(
        [dict(zip(CAPTURES.columns, row)) for row in SITE_CAPTURES]
    ).run()
    assert collect_sorted_rows(scrape.scrape(captures_df, store)) == expected_runs
    assert collect_sorted_rows(store.read(BOOKS), "price", "category") == [
        (2.0, "Prose"),
        (1051.77, "Poems"),
    ]
    invalid_cards = collect_sorted_rows(store.read(scrape.INVALID_CARDS))

    rerun_df = scrape.scrape(captures_df.filter("crawl_date = '2025-03-03'"), store)
    assert collect_sorted_rows(rerun_df, "inserted", "updated", "total_books") == [
        (0, 1, 2)
    ]
    assert collect_sorted_rows(store.read(BOOKS)) == sorted(expected_books)
    assert collect_sorted_rows(store.read(scrape.INVALID_CARDS)) == invalid_cards

    requests_df = create_df(
        spark, "book_id string", [(expected_books[0][1],), ("missing",)]
    )
    assert collect_sorted_rows(
        books.find_books(store.read(BOOKS), requests_df), "found", "title"
    ) == [(False, None), (True, "Title")]


def test_max_pages_limits_pagination(spark, store):
    runs_df = scrape.scrape(
        create_df(spark, CAPTURES.ddl, SITE_CAPTURES[:5]), store, max_pages=1
    )
    assert collect_sorted_rows(runs_df, "scraped", "errors", "cleaned") == [(7, 4, 2)]


@pytest.mark.parametrize(
    "bad",
    [{"page": 0}, {"size": 0}, {"size": 201}, {"min_rating": 0}, {"min_rating": 6}],
)
def test_rejects_invalid_page_requests(bad):
    with pytest.raises(ValueError):
        PageRequest(**bad)


_TEXTS = st.sampled_from(
    [
        "",
        " ",
        "a b",
        "&amp;",
        "&#233;&nbsp;",
        "1 > 0",
        "\n",
        "<!-- <b>c</b> -->",
        "<script>x<b>",
    ]
)
_ATTRIBUTES = st.sampled_from(
    [
        "",
        " x",
        " class=b",
        " CLASS = 'a b'",
        ' class="a" title="1 > 0"',
        " title='\"&lt;' ",
    ]
)
_FRAGMENTS = st.recursive(
    _TEXTS.map(
        lambda text: text + "</script >" if text.startswith("<script") else text
    ),
    lambda inner: st.builds(
        lambda tag, attributes, children: f"<{tag}{attributes}>{''.join(children)}</{tag.upper()}>",
        st.sampled_from(["div", "span"]),
        _ATTRIBUTES,
        st.lists(inner, max_size=4),
    ),
)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(_FRAGMENTS)
def test_css_selectors_match_reference_dom_tree(html):
    page, tree = markup.Page(html), parse_tree(html)
    nested_spans = {
        span
        for div in find_by_classes(tree, "div", "a")
        for span in find_by_classes(div, "span", "b")
    }
    for selector, elements in (
        ("div", tree.iter("div")),
        ("div.a span.b", filter(nested_spans.__contains__, tree.iter())),
    ):
        actual = [
            (page.attribute(element, "title"), page.text(element, "|"))
            for element in page.select(selector)
        ]
        assert actual == [
            (element.get("title", ""), "|".join(element.itertext()))
            for element in elements
        ]
