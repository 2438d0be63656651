"""Parse HTML into text blocks and their enclosing elements, tolerating malformed markup as a browser would."""

import html
import re
from dataclasses import dataclass

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    r"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tokens in class names, ids and roles that identify boilerplate and article content, respectively.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar "
    "widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


@dataclass(eq=False)
class Element:
    """An HTML element with inherited state, such as its nearest block (``box``) and boilerplate (``chrome``)."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    box: "Element | None" = None
    chrome: "Element | None" = None
    in_article: bool = False
    in_link: bool = False
    unread: bool = False
    classes: str = ""

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        ancestors = [self]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return ancestors


@dataclass
class Block:
    """The text between two block-level tags, with its containing block-level element."""

    text: str
    link_share: float
    box: Element


def parse_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        start, end = match.span()
        if start > position:
            parser.add_text(page[position:start])
        position = end
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.current = Element("")
        self.current.box = self.current
        self.open_counts: dict[str, int] = {}
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0

    def add_text(self, raw_text: str) -> None:
        element = self.current
        if not element.unread and element.chrome is element.box.chrome:
            text = html.unescape(raw_text)
            self.pieces.append(text)
            if element.in_link:
                self.linked += len(text.strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, min(1.0, self.linked / len(text)), self.current.box)
                )
            self.pieces, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.box.tag, ()):
                self.close(self.current.box.tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and attributes.endswith("/")):
            return
        parent = self.current
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            parent.box,
            parent.chrome,
            parent.in_article,
            parent.in_link,
            parent.unread,
        )
        if is_block:
            element.box = element
        if tag not in ("html", "body"):
            _classify_element(element, attributes)
        self.current = element
        self.open_counts[tag] = self.open_counts.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_counts.get(tag):
            element = self.current
            if element.box is element:
                if tag not in _BLOCK_TAGS and not element.unread:
                    return
                self.end_block()
            self.current = element.parent
            self.open_counts[element.tag] -= 1
            if element.tag == tag:
                return


def _classify_element(element: Element, attributes: str) -> None:
    """Flag an element in place as a link, hidden, boilerplate or article content, based on its tag and attributes."""
    tag, name_tokens = element.tag, set()
    for attribute, raw_value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute == "class":
            element.classes = raw_value.strip("\"'")
        if attribute in ("class", "id", "role"):
            for name in raw_value.strip("\"'").split():
                if not name.startswith(_LAYOUT_PREFIXES):
                    name_tokens.update(
                        token.lower() for token in _NAME_PART.findall(name)
                    )
        elif attribute == "href":
            element.in_link = True
        elif attribute == "hidden" or (
            attribute == "style" and _INVISIBLE_STYLE.search(raw_value)
        ):
            element.unread = True

    if tag in _SKIPPED_TAGS:
        element.unread = True
    elif tag == "main":
        element.chrome, element.in_article = None, True
    elif tag == "header" or "header" in name_tokens:
        if not element.in_article:
            element.chrome = element
    elif tag in _BOILERPLATE_TAGS or (
        tag not in HEADINGS and not name_tokens.isdisjoint(_BOILERPLATE_NAMES)
    ):
        element.chrome = element
    elif tag == "article" or not name_tokens.isdisjoint(_ARTICLE_NAMES):
        element.in_article = True
