"""Naive reference implementation of the catalog job that parses each page into a DOM tree, one at a time."""

import hashlib
import re
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement


class _TreeParser(HTMLParser):
    """Minimal HTML tree builder that assumes balanced tags."""

    def __init__(self, html):
        super().__init__()
        self.path = [Element("page")]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag, dict(attrs))
        if tag not in ("img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if self.path[-1].tag == tag:
            self.path.pop()

    def handle_data(self, data):
        if self.path[-1].tag != "script":
            SubElement(self.path[-1], "piece").text = data.strip()


def parse_tree(html):
    return _TreeParser(html).path[0]


def find_by_classes(root, tag, *classes):
    return [
        element
        for element in root.iter(tag)
        if set(classes) <= set(element.get("class", "").split())
    ]


def _first_element(elements):
    return next(iter(elements), Element("missing"))


def _normalize_whitespace(text):
    return " ".join(text.split())


class ReferenceCrawler:
    def __init__(self, captures):
        self.captures = {
            (capture["crawl_date"], capture["url"]): capture for capture in captures
        }
        self.trees = {
            key: parse_tree(c["html"])
            for key, c in sorted(self.captures.items())
            if c["html"] is not None
        }

    def links(self):
        for (crawl_date, url), tree in self.trees.items():
            menus = (
                find_by_classes(tree, "div", "side_categories")
                if self.captures[crawl_date, url]["is_home"]
                else []
            )
            anchors = [
                a
                for menu in menus
                for a in menu.findall(".//ul//li//ul//li//a")
                if a.get("href")
            ]
            for link_no, anchor in enumerate(dict.fromkeys(anchors), start=1):
                yield crawl_date, url, link_no, _normalize_whitespace(
                    "".join(anchor.itertext())
                ), urljoin(url, anchor.get("href"))

    def cards(self, crawl_date, url):
        pods = [
            pod
            for pod in find_by_classes(
                self.trees[crawl_date, url], "article", "product_pod"
            )
            if pod.findall(".//h3//a")
        ]
        for card_no, pod in enumerate(pods, start=1):
            anchor = pod.find(".//h3//a")
            image_src = _first_element(pod.iter("img")).get("src")
            rating_classes = (
                _first_element(find_by_classes(pod, "p", "star-rating"))
                .get("class", "")
                .split()
            )
            yield (
                card_no,
                anchor.get("title") or "".join(anchor.itertext()),
                "".join(
                    _first_element(find_by_classes(pod, "p", "price_color")).itertext()
                ),
                rating_classes[1] if len(rating_classes) > 1 else "",
                " ".join(
                    _first_element(
                        find_by_classes(pod, "p", "instock", "availability")
                    ).itertext()
                ),
                urljoin(url, anchor.get("href", "")),
                urljoin(url, image_src) if image_src else "",
            )

    def visits(self):
        for crawl_date, home_url, link_no, category, url in self.links():
            visited = []
            while (crawl_date, url) in self.trees and url not in visited:
                visited.append(url)
                yield crawl_date, home_url, link_no, len(visited), category, url
                next_links = [
                    a
                    for item in find_by_classes(
                        self.trees[crawl_date, url], "li", "next"
                    )
                    for a in item.iter("a")
                ]
                url = (
                    urljoin(url, next_links[0].get("href", "")) if next_links else None
                )

    def met_cards(self):
        """Yield (location, book) for each card in crawl order. The book is None if the card is invalid."""
        ratings = ["One", "Two", "Three", "Four", "Five"]
        for crawl_date, _, _, _, category, url in self.visits():
            for card_no, *raw_fields in self.cards(crawl_date, url):
                title, price_text, rating_text, availability, product_url, image_url = (
                    map(_normalize_whitespace, raw_fields)
                )
                amounts = re.findall(
                    r"\d+\.\d+|\d+", price_text.replace(",", ""), re.ASCII
                )
                book = None
                if (
                    title
                    and product_url
                    and category
                    and amounts
                    and rating_text in ratings
                ):
                    availability = next(
                        (
                            status
                            for status in ("In stock", "Out of stock")
                            if status in availability
                        ),
                        availability,
                    )
                    book_id = hashlib.sha1(product_url.encode()).digest()[:8].hex()
                    parsed_fields = (
                        float(amounts[0]),
                        ratings.index(rating_text) + 1,
                        availability,
                    )
                    book = (
                        product_url,
                        book_id,
                        title,
                        *parsed_fields,
                        category,
                        image_url,
                        self.captures[crawl_date, url]["fetched_at"],
                    )
                yield (crawl_date, url, card_no), book

    def run(self):
        """Return the cleaned books per crawl, the counts per crawl, and the stored books after all upserts."""
        crawled_cards = list(self.met_cards())
        cleaned = []
        runs = []
        stored = {}
        for crawl_date in sorted({crawl_date for crawl_date, _ in self.captures}):
            scraped = [
                book for location, book in crawled_cards if location[0] == crawl_date
            ]
            books = {book[0]: book for book in reversed(scraped) if book}
            num_inserted = len(books.keys() - stored.keys())
            stored |= books
            cleaned += [(crawl_date, *book) for book in books.values()]
            runs.append(
                (
                    crawl_date,
                    len(scraped),
                    scraped.count(None),
                    len(books),
                    len(books),
                    num_inserted,
                    len(books) - num_inserted,
                    len(stored),
                )
            )
        return cleaned, runs, list(stored.values())
