"""Parse category links, product cards and the next-page link from captured HTML pages."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.entities import html5

# CSS selectors for the shop's pages. Only tags, classes and descendant combinators are supported.
CATEGORY_LINK = "div.side_categories ul li ul li a"
NEXT_LINK = "li.next a"
CARD = "article.product_pod"
CARD_LINK = "h3 a"
CARD_IMAGE = "img"
CARD_PRICE = "p.price_color"
CARD_RATING = "p.star-rating"
CARD_AVAILABILITY = "p.instock.availability"

# The HTML elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tags that implicitly close an open <p>, and the scope boundaries that stop implicit closing of <p> or <li>.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table ul""".split()
)
_SCOPE_TAGS = frozenset("button caption object table td template th".split())
_SCOPE_BOUNDARIES = {
    "p": _SCOPE_TAGS,
    "li": _SCOPE_TAGS | _BLOCK_TAGS - {"address", "div", "li", "p"},
}

# Scheme, authority, path, query and fragment of a URL, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)

# Matches a text run and the markup that follows it. As in a browser, unclosed markup extends to the end
# of the page, so nothing is scanned twice. This is several times faster than ``html.parser``.
_TOKEN = re.compile(
    r"""(?P<text> (?: [^<]++ | <(?![a-z/!?]) )*+ )
        (?: <(?P<code> script|style ) (?=[\s/>]) .*? (?: </(?P=code)(?=[\s/>])[^>]*+>? | \Z )
          | <(?P<slash> /? ) (?P<tag> [a-z][^\s/>]*+ )
             (?P<attributes> (?: [^>=]++ | =\s*+(?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) )*+ ) >?
          | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
          | <[^>]*+>?
          | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)

_DOCUMENT_ROOT = -1

# Parsed pages use several times more memory as Python objects than in Arrow, so a batch is flushed at either limit.
_PAGES_AT_ONCE = 128
_CHARACTERS_AT_ONCE = 256 << 10


class Page:
    """A parsed HTML page whose elements are identified by the token index of their start tag.

    An end tag closes the innermost matching open element and its descendants; unmatched end tags are
    ignored. End tags for ``p`` and ``li`` are optional. Methods accept ``None`` for a missing element.
    """

    def __init__(self, html: str):
        self._tokens = _TOKEN.findall(html)
        self._starts: dict[str, list[int]] = defaultdict(list)
        self._ends: dict[int, int] = {}
        self._attributes: dict[str, dict[str, str]] = {}
        open_tags: list[str] = []
        open_indices: dict[str, list[int]] = defaultdict(list)

        def close_element(
            tag: str, index: int, boundaries: frozenset[str] = frozenset()
        ) -> None:
            if open_indices[tag] and not any(
                open_indices[name][-1:] > open_indices[tag][-1:] for name in boundaries
            ):
                closed_tag = None
                while closed_tag != tag:
                    closed_tag = open_tags.pop()
                    self._ends[open_indices[closed_tag].pop()] = index

        for index, (_, _, slash, tag, _) in enumerate(self._tokens):
            tag = tag.lower()
            if slash:
                close_element(tag, index)
            elif tag:
                for tag_to_close in (
                    ("li", "p") if tag == "li" else ("p",) if tag in _BLOCK_TAGS else ()
                ):
                    close_element(tag_to_close, index, _SCOPE_BOUNDARIES[tag_to_close])
                self._starts[tag].append(index)
                open_tags.append(tag)
                open_indices[tag].append(index)
                if tag in _VOID_TAGS:
                    close_element(tag, index)

    def select(self, selector: str, within: int = _DOCUMENT_ROOT) -> list[int]:
        """Return the elements matching ``selector`` in document order."""
        matches = [within]
        for step in selector.split():
            tag, *classes = step.split(".")
            starts, scopes, matches, scan_end = self._starts[tag], matches, [], 0
            for scope in scopes:
                if scope + 1 >= scan_end:
                    scan_end = self._end(scope)
                    matches += starts[
                        bisect_left(starts, scope + 1) : bisect_left(starts, scan_end)
                    ]
            for name in classes:
                matches = [
                    element
                    for element in matches
                    if name in self.attribute(element, "class").split()
                ]
        return matches

    def first(self, selector: str, within: int = _DOCUMENT_ROOT) -> int | None:
        return next(iter(self.select(selector, within)), None)

    def attribute(self, element: int | None, name: str) -> str:
        """Return the attribute's first value, or '' if it has none."""
        raw_attrs = "" if element is None else self._tokens[element][-1]
        if raw_attrs not in self._attributes:
            pairs = reversed(_ATTRIBUTE.findall(raw_attrs))
            self._attributes[raw_attrs] = {
                key.lower(): _unescape_attribute("".join(value))
                for key, *value in pairs
            }
        return self._attributes[raw_attrs].get(name, "")

    def text(self, element: int | None, separator: str = "") -> str:
        """Return the element's stripped, non-empty text nodes joined by ``separator``."""
        inner_tokens = (
            []
            if element is None
            else self._tokens[element + 1 : self._end(element) + 1]
        )
        return separator.join(
            filter(None, [unescape(token[0]).strip() for token in inner_tokens])
        )

    def _end(self, element: int) -> int:
        return self._ends.get(element, len(self._tokens))


def _unescape_attribute(value: str) -> str:
    """Decode HTML entities. A named entity with no semicolon must match in full and not be followed by '='."""
    entity_pattern = r"&(#\w+;?|[A-Za-z0-9]++(?:;|(?!=)))"
    return re.sub(
        entity_pattern,
        lambda m: unescape(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0],
        value,
    )


def resolve_url(base_url: str, link: str) -> str:
    """Resolve ``link`` against ``base_url`` to an absolute URL (RFC 3986, section 5.2)."""
    base_scheme, base_authority, base_path, base_query, _ = _URL_PARTS.match(
        base_url
    ).groups("")
    scheme, authority, path, query, fragment = _URL_PARTS.match(
        link.strip(" \t\n\r\f")
    ).groups("")
    if not scheme and not authority:
        if not path:
            return (
                base_scheme
                + base_authority
                + base_path
                + (query or base_query)
                + fragment
            )
        authority = base_authority
        if not path.startswith("/"):
            path = base_path.rpartition("/")[0] + "/" + path
    if "/." in path:
        root, *segments = path.split("/")
        resolved_segments: list[str] = []
        for segment in segments:
            if segment == "..":
                del resolved_segments[-1:]
            elif segment != ".":
                resolved_segments.append(segment)
        path = "/".join(
            [root, *resolved_segments, *([""] if segments[-1] in (".", "..") else [])]
        )
    return (scheme or base_scheme) + authority + path + query + fragment


def read_page(url: str, html: str | None) -> dict:
    """Parse a page into its ``links``, ``cards`` and ``next_url``. Missing card fields default to ''."""
    page = Page(html or "")
    links = [
        {
            "category": " ".join(page.text(link).split()),
            "category_url": resolve_url(url, href),
        }
        for link in page.select(CATEGORY_LINK)
        if (href := page.attribute(link, "href"))
    ]
    card_links = ((card, page.first(CARD_LINK, card)) for card in page.select(CARD))
    next_link = page.first(NEXT_LINK)
    return {
        "links": links,
        "cards": [
            _parse_card(url, page, card, link)
            for card, link in card_links
            if link is not None
        ],
        "next_url": (
            None
            if next_link is None
            else resolve_url(url, page.attribute(next_link, "href"))
        ),
    }


def read_pages(pages: Iterable[tuple[str, str]]) -> Iterator[list[dict]]:
    """Apply ``read_page`` to each (URL, HTML) pair in order, yielding batches limited by page count and HTML size."""
    batch, char_count = [], 0
    for url, html in pages:
        batch.append(read_page(url, html))
        char_count += len(html)
        if len(batch) == _PAGES_AT_ONCE or char_count >= _CHARACTERS_AT_ONCE:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def _parse_card(url: str, page: Page, card: int, link: int) -> dict:
    image_src = page.attribute(page.first(CARD_IMAGE, card), "src")
    return {
        "title": page.attribute(link, "title") or page.text(link),
        "price_text": page.text(page.first(CARD_PRICE, card)),
        "rating_text": "".join(
            page.attribute(page.first(CARD_RATING, card), "class").split()[1:2]
        ),
        "availability": page.text(page.first(CARD_AVAILABILITY, card), " "),
        "product_url": resolve_url(url, page.attribute(link, "href")),
        "image_url": image_src and resolve_url(url, image_src),
    }
