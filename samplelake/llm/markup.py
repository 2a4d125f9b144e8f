"""Split HTML into one line of text per block element and classify each line by its enclosing markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Line kinds: boilerplate, unclassified, or a paragraph inside an explicitly marked article.
FURNITURE, UNDECIDED, PARAGRAPH = range(3)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
TAG_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    rf"|(?P<raw>script|style|title|textarea)(?=[\s>]){_ATTRIBUTES_PATTERN}>?(?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML elements grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form head header hgroup hr
    html legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
HIDDEN_TAGS = frozenset(
    "noscript template svg iframe object canvas audio video select button".split()
)

# Tags, roles and class name tokens that indicate boilerplate. Layout tags may also wrap the article.
LAYOUT_TAGS = frozenset("header nav form".split())
ASIDE_TAGS = frozenset("aside footer menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar complementary widget related share sharing
    social comment comments reply replies cookie cookies consent notice alert dialog modal popup newsletter
    subscribe""".split()
)
# Tokens indicating that a class name describes a layout or topic, not boilerplate ("has-sidebar", "tag-cookies").
QUALIFIER_WORDS = frozenset("has with without no tag category".split())
ARTICLE_NAMES = frozenset(
    "articlebody article-body article-content entry-content post-content".split()
)


class Line(NamedTuple):
    """The whitespace-normalized text of a block and its kind (``FURNITURE``, ``UNDECIDED`` or ``PARAGRAPH``)."""

    text: str
    kind: int


class _Scope(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    name: str = ""
    unshown: bool = False
    frame: str = ""
    aside: bool = False
    article: bool = False
    block: str = ""
    link: bool = False


def parse_page(page: str) -> tuple[str, list[Line]]:
    """Return a page's title and classified lines, tolerating unbalanced tags and decoding character references.

    If the markup identifies an article, all text outside it except the headline is boilerplate. Otherwise,
    lines that contain only links are boilerplate.
    """
    parser, title, position = _PageParser(), "", 0
    for tag in TAG_PATTERN.finditer(page):
        if tag.start() > position:
            parser.text(page[position : tag.start()])
        position = tag.end()
        raw_tag, content, closing, name, attributes = tag.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            title = title or content
    parser.text(page[position:])
    parser.end_line()

    has_article = any(
        scope.article and not scope.frame and not scope.aside
        for _, scope, _ in parser.lines
    )
    has_article_h1 = any(
        scope.article and scope.block == "h1" for _, scope, _ in parser.lines
    )

    def classify_line(scope: _Scope, only_links: bool) -> int:
        if scope.frame or scope.aside:
            return FURNITURE
        if scope.article:
            return (
                PARAGRAPH
                if scope.block in PROSE_TAGS or scope.block == "article"
                else UNDECIDED
            )
        return (
            FURNITURE
            if only_links or has_article and (has_article_h1 or scope.block != "h1")
            else UNDECIDED
        )

    return title, [
        Line(text, classify_line(scope, only_links))
        for text, scope, only_links in parser.lines
    ]


class _PageParser:
    """Track the stack of open elements and collect the text between block boundaries."""

    def __init__(self):
        self.lines = []
        self._scopes, self._open = [_Scope()], Counter()
        self._pieces = []
        self._line_scope = None
        self._only_links = True

    def text(self, text: str) -> None:
        scope = self._scopes[-1]
        if not scope.unshown:
            self._pieces.append(text := html.unescape(text))
            if text.strip(" \t\n\r\f\v"):
                self._line_scope = self._line_scope or scope
                self._only_links &= scope.link or not any(map(str.isalnum, text))

    def end_line(self) -> None:
        if self._pieces:
            if text := b" ".join("".join(self._pieces).encode().split()).decode():
                self.lines.append(
                    (text, self._line_scope, self._only_links and self._line_scope.link)
                )
            self._pieces, self._line_scope, self._only_links = [], None, True

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
            if name != "br" and self._open["p"]:
                self.close("p")
            if (
                name in PROSE_TAGS
                and name != "blockquote"
                and self._scopes[-1].name == name
            ):
                self.close(name)
        if name not in VOID_TAGS and not (
            name in HIDDEN_TAGS and attributes.endswith("/")
        ):
            self._scopes.append(_child_scope(self._scopes[-1], name, attributes))
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while self._open[name] and closed_tag != name:
            closed_tag = self._scopes.pop().name
            self._open[closed_tag] -= 1


def _child_scope(parent: _Scope, name: str, attributes: str) -> _Scope:
    _, skip_text, layout_tag, in_aside, in_article, block_tag, in_link = parent
    is_hidden, is_boilerplate, is_main = (
        _classify_attributes(attributes)
        if attributes and name not in ("html", "body")
        else (False,) * 3
    )
    if name == "main" or is_main:
        layout_tag, in_aside, in_article = "", False, True
    elif name in ASIDE_TAGS or is_boilerplate and name in BLOCK_TAGS:
        in_aside = True
    elif name == "article":
        layout_tag, in_article = "", True
    elif name in LAYOUT_TAGS:
        layout_tag = name
    elif name == "h1" and in_article and layout_tag == "header":
        layout_tag = ""
    skip_text = (
        skip_text
        or is_hidden
        or name in HIDDEN_TAGS
        or is_boilerplate
        and name not in BLOCK_TAGS
        and block_tag != "pre"
    )
    return _Scope(
        name,
        skip_text,
        layout_tag,
        in_aside,
        in_article,
        name if name in BLOCK_TAGS else block_tag,
        in_link or name == "a",
    )


def _classify_attributes(attributes: str) -> tuple[bool, bool, bool]:
    """Return whether the attributes mark an element as hidden, as boilerplate, and as main content."""
    is_hidden = is_boilerplate = is_main = False
    for key, value in ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if key in ("class", "id", "role", "itemprop"):
            for label in value.strip("\"'").split():
                words = re.findall("[a-z0-9]+", label)
                is_boilerplate |= not BOILERPLATE_WORDS.isdisjoint(
                    words
                ) and QUALIFIER_WORDS.isdisjoint(words)
                is_main |= label in ARTICLE_NAMES or (key, label) == ("role", "main")
        elif key == "hidden" or key == "style" and HIDDEN_STYLE_PATTERN.search(value):
            is_hidden = True
    return is_hidden, is_boilerplate, is_main and not is_boilerplate
