"""Parse a web page into text blocks and the tree of block-level elements that contain them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags by role: page layout, prose structure, elements that never contain article text,
# and void elements.
LAYOUT_TAGS = set(
    "article aside center div footer form header main nav section".split()
)
_PROSE_TAGS = set(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr
    li ol p pre summary table tbody td tfoot th thead tr ul""".split()
)
_NON_CONTENT_TAGS = set(
    """aside audio button canvas datalist dialog footer iframe label menu nav noembed noframes
    noscript object script select style svg template textarea title video""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | _PROSE_TAGS

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate boilerplate (in English, then German, French and
# Spanish), that indicate the article, or that only describe an element's position or shape.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    anzeige kommentar kommentare werbung commentaire commentaires publicite
    anuncio comentario comentarios publicidad""".split()
)
_ARTICLE_WORDS = set("article entry main post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "text"}
_PART_WORDS = set(
    """area articles bar block bottom box container form left links list page posts reader right
    section site slot thread top user wrap wrapper""".split()
)
_LAYOUT_WORDS = _BOILERPLATE_WORDS | _CONTENT_WORDS | _PART_WORDS

# Map compound names such as commentlist or cookiebar to their boilerplate keyword.
_BOILERPLATE_COMPOUNDS = {
    word + part: word for word in _BOILERPLATE_WORDS for part in _PART_WORDS
}

# Modifier classes such as has-sidebar or tag-social do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|layout|no|tag|with)[-_]\S*")

# Weight of an element that is probably boilerplate, but might wrap the whole page.
_BOILERPLATE_WEIGHT = 0.005

# Keep digits inside a token, so that a generated class such as x3ad7f matches no keyword.
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+(?:\d+[a-z]+)*|[A-Z]+(?![a-z])")
_TRUNCATED_TAG_PATTERN = re.compile(r"<[A-Za-z/!][^<>]*\Z")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element or the root. ``blocks`` counts the text blocks in its subtree.

    ``weight`` is its content likelihood in (0, 1], based on its own and its ancestors' markup.
    ``landmark`` is the nearest ancestor-or-self that is marked as the article.
    """

    parent: "Element | None" = None
    tag: str = ""
    label: str = ""
    weight: float = 1.0
    landmark: "Element | None" = None
    blocks: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    shown: bool


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks in document order and their containing elements, parents first."""
    parser = _BlockParser()
    truncated_tag = _TRUNCATED_TAG_PATTERN.match(html, html.rfind("<"))
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.blocks += element.blocks
    return parser.blocks, [element for element in parser.elements if element.blocks]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self._stack = [_OpenElement("", self.elements[0], False, True)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._stack[-1].element.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._stack[-1].element.tag)
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, element, in_link, is_visible = self._stack[-1]
        attributes = dict(attrs)
        names, weight = (
            _get_names_and_weight(tag, attributes, element)
            if is_visible
            else (set(), 0.0)
        )
        if tag in _BLOCK_TAGS:
            label = attributes.get("class") or attributes.get("id") or ""
            combined_weight = max(element.weight * weight, _BOILERPLATE_WEIGHT**3)
            element = Element(element, tag, label, combined_weight, element.landmark)
            has_article_name = names <= _CONTENT_WORDS and names & _ARTICLE_WORDS
            if tag in ("article", "main") or tag in LAYOUT_TAGS and has_article_name:
                element.landmark = element
            self.elements.append(element)
        in_link = in_link or tag == "a" and "href" in attributes
        is_visible = weight > 0 if tag in _BLOCK_TAGS else weight == 1
        self._stack.append(_OpenElement(tag, element, in_link, is_visible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "p":
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._stack.pop()
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._stack[-1].shown:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._stack[-1].in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as browsers do; some versions of the base class raise instead."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text as a new block."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._stack[-1].element
                element.blocks += 1
                self.blocks.append(
                    Block(element, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _break_line(self) -> None:
        """Treat one line break as whitespace and two consecutive ones as a paragraph boundary."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True


def _get_names_and_weight(
    tag: str, attrs: dict[str, str | None], parent: Element
) -> tuple[set[str], float]:
    """Return the tokens in an element's class, id and role, and its markup-based content weight."""
    if tag in _NON_CONTENT_TAGS or tag == "header" and not parent.landmark:
        return set(), 0.0
    weight = _BOILERPLATE_WEIGHT if tag == "form" else 1.0
    if not attrs:
        return set(), weight
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
        return set(), 0.0
    if attrs.get("aria-hidden") == "true":
        weight = _BOILERPLATE_WEIGHT
    # In code and headings, classes and ids describe the text itself, not its role in the page.
    if (
        parent.tag == "pre"
        or tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        and "class" not in attrs
    ):
        return set(), weight
    labels = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    names = _tokenize_labels(labels)
    # A section id or an aria-label may be a title, such as side-effects or "Social history".
    if tag == "section" and attrs.keys() == {"id"} and not names <= _LAYOUT_WORDS:
        names -= _BOILERPLATE_WORDS
    if (aria_label := attrs.get("aria-label")) and _tokenize_labels(
        aria_label
    ) <= _LAYOUT_WORDS:
        names |= _tokenize_labels(aria_label)
    if _BOILERPLATE_WORDS.isdisjoint(names) and (
        "header" not in names or parent.landmark
    ):
        return names, weight
    return names, 0.0 if _CONTENT_WORDS.isdisjoint(names) else _BOILERPLATE_WEIGHT


def _tokenize_labels(labels: str) -> set[str]:
    words = map(
        str.lower, _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", labels))
    )
    return {_BOILERPLATE_COMPOUNDS.get(word, word) for word in words}
