"""Parse an HTML page into text blocks annotated with metadata from their elements.

Source line breaks are ignored because most pages are minified. Each page is parsed in a single
linear-time pass, even if it is malformed or deeply nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
            (?:[^>]*+(?<=/)> | .*?(?:</(?P=unseen)\s*>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# Tags grouped by their effect on text: containers define the page layout, and every block tag starts a new line.
_CONTAINER_TAGS = set(
    "body main article section div center td th nav aside header footer form dialog".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LIST_AND_TABLE_TAGS = set(
    "ul ol li dl dt dd menu table caption thead tbody tfoot tr".split()
)
_ITEM_TAGS = {"li", "dt", "dd", "td", "th"}
_TEXT_BLOCK_TAGS = set(
    "p pre blockquote address figure figcaption details summary fieldset br hr".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | HEADING_TAGS | _LIST_AND_TABLE_TAGS | _TEXT_BLOCK_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS - {"br"}, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)

# Boilerplate indicators: tags, ARIA roles, and words commonly used in class names and ids.
_BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog button select label object video audio canvas".split()
)
_BOILERPLATE_ROLES = set(
    "navigation menu menubar toolbar banner contentinfo complementary search dialog alertdialog alert comment".split()
)
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu toc breadcrumb breadcrumbs pagination pager headerlink toolbar topbar foot footer
    copyright side sidebar aside widget related recommended bio tags share sharing social notice disclaimer cookie
    cookies consent gdpr banner popup modal ad ads adsbygoogle advert adverts advertisement advertising advertorial
    sponsor sponsored promo newsletter subscribe subscription signup login comment comments reply replies
    discussion""".split()
)
_HEADER_WORDS = set("head header masthead logo brand".split())
_ARTICLE_WORDS = set("article post entry story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Modifier classes like "has-sidebar" or "tag-cookies" don't identify an element's purpose.
_MODIFIER_CLASS = re.compile(
    r"(?:has|no|with|layout|tag|category)[-_](?!_).*|.*[-_](?:enabled|disabled|layout)"
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names like "sitefooter" or "commentlist" add a layout prefix or suffix to the keyword.
_LAYOUT_AFFIX = re.compile(
    "^(?:site|page|main|sub|top|left|right|user)|(?:bar|box|list|slot|unit|area|links|form)$"
)
_HIDDEN_CLASSES = set(
    "hidden d-none sr-only visually-hidden screen-reader-text".split()
)
# Subheadings that introduce comments, related content or ads.
_BOILERPLATE_TITLE = re.compile(
    r"""[\W\d]*+(?:(?:readers?'?\s|user\s)?comments|kommentare|commentaires|comentarios
      | (?<=\d\s)(?:comment|reply|replies|responses?) | leave\sa\s(?:comment|reply)
      | related(?:\s(?:articles|posts|stories))? | share(?:\sthis)? | advertisement)[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with references to its nearest ``block``, nearest container (``box``) and outermost ``article``.

    ``suspect`` is the nearest element whose name or tag suggests boilerplate but that may still wrap the article.
    Each of these references may point to the element itself.
    """

    tag: str
    parent: Element | None = None
    block: Element | None = None
    box: Element | None = None
    article: Element | None = None
    suspect: Element | None = None
    in_furniture: bool = False
    in_link: bool = False
    in_main: bool = False
    id: str = ""
    classes: str = ""
    heads_page: bool = False
    named_content: bool = False
    n_blocks: int = 0

    @property
    def outer_box(self) -> Element:
        """The enclosing container. The root element returns itself."""
        return self.parent.box

    @property
    def is_marked(self) -> bool:
        """Whether semantic markup identifies this element as part of an article or the main content."""
        return self.in_main or self.article is not None

    def child(self, tag: str) -> Element:
        """Create a child element that inherits this element's context."""
        element = Element(tag, self, self.block, self.box, self.article, self.suspect)
        element.in_furniture, element.in_link, element.in_main = (
            self.in_furniture,
            self.in_link,
            self.in_main,
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        if tag in _CONTAINER_TAGS:
            element.box = element
        return element


@dataclass(eq=False, slots=True)
class TextBlock:
    """A block of text, with its preceding menu count and flags for skipped text just before or a menu just after."""

    text: str
    element: Element
    is_link: bool
    after_skipped_text: bool
    menus_before: int
    before_menu: bool = False


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Return text blocks in page order, excluding hidden text, link lists and boilerplate identified by tag or role."""
    page = _OVERLONG_CHAR_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", page.removeprefix("\N{BYTE ORDER MARK}")
    )
    parser, position = _TextBlockParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        if match["slash"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return [] if parser.has_empty_article() else parser.blocks


class _TextBlockParser:
    """Tracks the open elements of a page and collects its text blocks."""

    def __init__(self) -> None:
        self.top = Element("body")
        self.top.block = self.top.box = self.top.parent = self.top
        self.open_tags: Counter[str] = Counter()
        self.fragments: list[str] = []
        self.link_lengths: list[int] = []
        self.blocks: list[TextBlock] = []
        self.skipped_text, self.menus = False, 0
        self.has_marks = self.has_marked_text = False

    def has_empty_article(self) -> bool:
        """Return whether the page has article or main markup with no text and no heading suggests content elsewhere."""
        headings = (
            block
            for block in self.blocks
            if block.element.tag in HEADING_TAGS and not block.element.suspect
        )
        return self.has_marks and not self.has_marked_text and not any(headings)

    def add_text(self, raw_text: str) -> None:
        current, suspect = self.top, self.top.suspect
        self.has_marked_text = self.has_marked_text or (
            current.is_marked and not raw_text.isspace()
        )
        if current.in_furniture or (
            suspect and suspect.block is current.block and suspect is not current.block
        ):
            self.skipped_text = True
            self.menus += current.in_link
            return
        self.fragments.append(text := html.unescape(raw_text))
        if current.in_link:
            self.link_lengths.append(len(text.strip()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.top.block.tag, ()):
                self.close(self.top.block.tag)
            if (
                tag in HEADING_TAGS
                and self.top.tag.startswith("below ")
                and f"below {tag}" <= self.top.tag
            ):
                self.close(self.top.tag)
            self.top.box.n_blocks += 1
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS:
            return
        self.top = self.top.child(tag)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        is_code = tag == "span" and (self.open_tags["pre"] or self.open_tags["code"])
        if tag not in ("html", "body") and not is_code:
            _classify(self.top, attributes)
        self.has_marks |= self.top.is_marked and not (
            self.top.suspect or self.top.in_furniture
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag] and (
            tag in _BLOCK_TAGS or self.top.tag not in _BLOCK_TAGS
        ):
            closed, self.top = self.top, self.top.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                if (
                    tag in HEADING_TAGS
                    and tag != "h1"
                    and self.blocks
                    and self.blocks[-1].element is closed
                ):
                    self.follow_subheading(self.blocks[-1])
                return

    def follow_subheading(self, heading: TextBlock) -> None:
        """Flag content under titles like "3 comments" as suspect, and unflag a section whose id is its title's slug."""
        section = self.top
        words = heading.text.lower().split()
        if _BOILERPLATE_TITLE.fullmatch(heading.text):
            # Open a synthetic element that closes with its parent or at the next heading of equal or higher rank.
            self.open(f"below {heading.element.tag}", "")
            self.top.suspect = heading.element.suspect = self.top
        elif (
            section.suspect is section
            and section.is_marked
            and len(words) > 1
            and section.id == "-".join(words)
        ):
            if not _extract_name_words(section.classes) & _BOILERPLATE_WORDS:
                section.suspect = heading.element.suspect = section.parent.suspect

    def end_block(self) -> None:
        if not self.fragments:
            return
        text = " ".join("".join(self.fragments).split())
        block = self.top.block
        is_link = 3 * sum(self.link_lengths) > 2 * len(text)
        # Inside an article, an isolated link item is content; only consecutive link items count as a menu.
        follows_text = self.blocks and not self.skipped_text
        follows_link = (
            follows_text
            and self.blocks[-1].is_link
            and self.blocks[-1].element.tag in _ITEM_TAGS
        )
        is_isolated_item = (
            block.article
            and block.tag in _ITEM_TAGS
            and follows_text
            and not follows_link
        )
        allow_link = block.tag in HEADING_TAGS or (
            (block.tag == "p" or is_isolated_item) and len(self.link_lengths) == 1
        )
        if is_link and not allow_link:
            if follows_link:
                self.blocks.pop()
            if follows_text:
                self.blocks[-1].before_menu = True
            self.skipped_text = True
            self.menus += 1
        elif text:
            self.blocks.append(
                TextBlock(text, block, is_link, self.skipped_text, self.menus)
            )
            self.skipped_text = False
        self.fragments, self.link_lengths = [], []


def _extract_name_words(names: str) -> set[str]:
    """Tokenize class names and ids into lowercase words, ignoring modifier classes."""
    semantic_names = (
        name for name in names.split() if not _MODIFIER_CLASS.fullmatch(name)
    )
    words = {
        word.lower() for name in semantic_names for word in _NAME_PART.findall(name)
    }
    return words | _BOILERPLATE_WORDS.intersection(
        _LAYOUT_AFFIX.sub("", word) for word in words
    )


def _classify(element: Element, attributes: dict[str, str]) -> None:
    """Set an element's content and boilerplate flags from its tag and attributes."""
    tag = element.tag
    role = attributes.get("role", "").lower()
    element.id, element.classes = attributes.get("id", ""), attributes.get("class", "")
    element.in_link |= tag == "a" and "href" in attributes
    # Heading and anchor ids repeat their text, so only container and list ids are used.
    is_container = tag in _CONTAINER_TAGS or tag in ("ul", "ol")
    other_names = (
        f"{element.id} {attributes.get('itemprop', '')}" if is_container else ""
    )
    words = (
        _extract_name_words(f"{element.classes} {other_names}") if attributes else set()
    )
    element.named_content = bool(words & _CONTENT_WORDS)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    is_header = tag == "header" or words & (
        _HEADER_WORDS - {"head", "header"} if tag in HEADING_TAGS else _HEADER_WORDS
    )
    is_attribution = tag == "footer" and element.parent.tag == "blockquote"
    if (
        (tag in _BOILERPLATE_TAGS and not is_attribution)
        or role in _BOILERPLATE_ROLES
        or is_hidden
    ):
        element.in_furniture = True
    elif is_header and not (element.is_marked or words & _ARTICLE_WORDS):
        element.suspect, element.heads_page = element, True
    elif tag == "main" or role == "main":
        element.suspect, element.in_main = None, True
    elif (
        tag == "form"
        or words & _BOILERPLATE_WORDS
        or _has_boilerplate_attributes(attributes)
    ):
        element.suspect = element
    elif tag == "article" and element.article:
        element.suspect = (
            element  # Treat a nested article as a comment on the outer article.
        )
    elif tag == "article" or attributes.get("itemprop") == "articleBody":
        element.article = element.article or element


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    """Return whether ARIA attributes, CSS visibility classes or ad attributes indicate boilerplate."""
    return bool(attributes) and bool(
        attributes.get("aria-hidden") == "true"
        or _BOILERPLATE_TITLE.fullmatch(attributes.get("aria-label", ""))
        or _HIDDEN_CLASSES.intersection(attributes.get("class", "").split())
        or attributes.keys() & {"data-ad", "data-ad-slot", "data-ad-unit"}
    )
