"""Convert a page's text blocks into a sequence of lines, with gaps that mark layout changes.

Containers whose names suggest boilerplate are dropped unless they wrap the article. Each remaining line
is annotated with its number of content signals, which is used to weight the text distribution.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise

from snowloom.llm.markup import HEADING_TAGS, Element, TextBlock, extract_text_blocks

MAX_BYLINE_CHARS = 60
_SENTENCE_ENDS = (".", "!", "?", "。")


@dataclass(frozen=True, slots=True)
class Line:
    """A text block and its container (``box``). ``gap`` is the number of layout changes before it, capped at 2.

    ``signs`` counts the signals that it belongs to the article. It is -1 inside a comment thread or teaser list.
    """

    text: str
    box: Element
    gap: int
    signs: int
    is_headline: bool


def extract_text_lines(html: str) -> list[Line]:
    """Return a page's lines in document order, excluding those its markup identifies as non-article content."""
    blocks = extract_text_blocks(html)
    headline = _find_headline(blocks) or _find_fallback_headline(blocks)
    blocks = _remove_boilerplate(blocks, headline)
    post_by_block = _map_blocks_to_posts(blocks, headline)
    lines = []
    for previous, block in pairwise([None, *blocks]):
        if previous is None:
            gap = 0
        elif post_by_block.get(previous) is not post_by_block.get(block):
            gap = 2
        else:
            gap = (
                0
                if previous is headline
                else _layout_gap(previous.element, block, headline)
            )
        n_signals = (
            -1
            if block in post_by_block
            else _count_content_signals(block.element, headline)
        )
        lines.append(
            Line(block.text, block.element.box, gap, n_signals, block is headline)
        )
    return lines


def _find_headline(blocks: list[TextBlock]) -> TextBlock | None:
    """Return the ``h1`` most likely to be the article headline rather than a site name or sidebar title."""
    has_marked_text = any(
        block.element.is_marked and not block.element.suspect for block in blocks
    )
    candidates, next_block = [], None
    for block in reversed(blocks[2:] if _opens_with_tagline(blocks) else blocks):
        element = block.element
        is_boilerplate = has_marked_text and element.suspect and not element.is_marked
        if (
            element.tag == "h1"
            and not is_boilerplate
            and not _is_site_name(block, next_block)
        ):
            candidates.append(block)
        if not element.suspect:
            next_block = block

    def rank_candidate(block: TextBlock) -> tuple[bool, ...]:
        element = block.element
        return (
            element.suspect is None,
            element.article is not None,
            element.in_main,
            block.menus_before > 0,
        )

    return max(reversed(candidates), key=rank_candidate, default=None)


def _find_fallback_headline(blocks: list[TextBlock]) -> TextBlock | None:
    """Return the only ``h2`` of a page with no content signals, if it starts one of the most text-heavy containers."""
    content_blocks = [block for block in blocks if not block.element.suspect]
    headings = [block for block in content_blocks if block.element.tag == "h2"]
    if len(headings) != 1 or any(
        _count_content_signals(block.element, None) for block in content_blocks
    ):
        return None
    heading_box = headings[0].element.box
    chars_per_box = Counter()
    for block in content_blocks:
        chars_per_box[block.element.box] += len(block.text)
    first_block = next(
        block
        for block in content_blocks
        if _has_near_ancestor(block, heading_box) or block.element.box is heading_box
    )
    return (
        first_block
        if first_block is headings[0]
        and 2 * chars_per_box[heading_box] >= max(chars_per_box.values())
        else None
    )


def _opens_with_tagline(blocks: list[TextBlock]) -> bool:
    """Return whether only a site name and a tagline precede the first menu, and an ``h2`` directly follows it."""
    if len(blocks) < 3 or blocks[1].menus_before or not blocks[2].menus_before:
        return False
    site_name = blocks[0].element
    after_menu = blocks[2].element
    return (
        after_menu.tag == "h2"
        and after_menu.box is not site_name.box
        and not (after_menu.suspect or site_name.is_marked)
    )


def _is_site_name(heading: TextBlock, next_block: TextBlock | None) -> bool:
    """Return whether a heading is separate from the following text and is in a header, a link, or above the first menu."""
    element = heading.element
    if element.suspect and element.suspect.heads_page:
        return (
            next_block is None
            or next_block.element.box is not element.suspect.outer_box
            or next_block.element.tag in HEADING_TAGS
        )
    if (
        element.is_marked
        or heading.menus_before
        or next_block is None
        or next_block.element.box is element.box
    ):
        return False
    return heading.is_link or next_block.menus_before > 0


def _remove_boilerplate(
    blocks: list[TextBlock], headline: TextBlock | None
) -> list[TextBlock]:
    """Drop suspected boilerplate and any blocks outside the headline's article or the declared main content."""
    articles = {block.element.article for block in blocks} - {None}
    # Ancestors of the headline or the only article are wrappers, even if they are forms or named like sidebars.
    wrapper = (
        headline.element
        if headline
        else articles.pop() if len(articles) == 1 else _find_page_form(blocks)
    )
    allowlist: set[Element | None] = {None}
    while wrapper not in allowlist:
        allowlist.add(wrapper)
        wrapper = wrapper.parent
    article = headline.element.article if headline else None
    has_main = any(
        block.element.in_main and block.element.suspect in allowlist for block in blocks
    )
    content_blocks = []
    prev_skipped = False
    headline_box = None
    for block, next_block in pairwise([*blocks, None]):
        element = block.element
        if block is headline:
            headline_box = element.box
        elif (
            element.suspect
            and element.suspect.heads_page
            and element.suspect.outer_box is headline_box
        ):
            allowlist.add(
                element.suspect
            )  # A header after the headline belongs to a section or table.
        in_content = (
            element.article is article if article else element.in_main or not has_main
        )
        is_copyright = (
            block.text.startswith("©")
            and not element.is_marked
            and (prev_skipped or block.after_skipped_text)
        )
        is_boilerplate = (
            element.suspect not in allowlist
            or is_copyright
            or _is_menu_heading(block, next_block)
        )
        should_keep = block is headline or (in_content and not is_boilerplate)
        if should_keep:
            content_blocks.append(
                replace(block, after_skipped_text=True)
                if prev_skipped and block is not headline
                else block
            )
        prev_skipped = not should_keep
    return content_blocks


def _is_menu_heading(block: TextBlock, next_block: TextBlock | None) -> bool:
    """Return whether a block is the heading of a section that contains only links."""
    element = block.element
    if not block.before_menu or element.tag not in HEADING_TAGS:
        return False
    if next_block is None or not _has_near_ancestor(next_block, element.box):
        return True
    return (
        next_block.element.tag in HEADING_TAGS and next_block.element.tag <= element.tag
    )


def _find_page_form(blocks: list[TextBlock]) -> Element | None:
    """Return the form that wraps the whole page, including its boilerplate, if there is no text outside it."""
    if not all(block.element.suspect for block in blocks):
        return None
    outer_suspects = (block.element.suspect.parent.suspect for block in blocks)
    return next(
        (
            outer
            for outer in outer_suspects
            if outer and outer.tag == "form" and not outer.parent.suspect
        ),
        None,
    )


def _map_blocks_to_posts(
    blocks: list[TextBlock], headline: TextBlock | None
) -> dict[TextBlock, Element]:
    """Map each block in a thread to its post. Posts are similar siblings that each start with a byline or link."""
    post_starts = {}
    for index, (first, second) in enumerate(pairwise(blocks)):
        post = _find_post_container(first, second)
        if (
            post
            and first is not headline
            and not (index and _has_near_ancestor(blocks[index - 1], post))
        ):
            post_starts[post] = index
    if len(post_starts) < 2:
        return {}
    post_by_block = {}
    thread_sizes = Counter(map(_sibling_signature, post_starts))
    excluded_signatures = {
        _sibling_signature(box)
        for block in blocks
        for box in _nearest_ancestors(block)
        if box not in post_starts
    }
    for post, start in post_starts.items():
        prev_block = blocks[start - 1] if start else None
        if prev_block is headline:
            excluded_signatures.add(
                _sibling_signature(post)
            )  # Comments don't precede the article body.
        if (
            thread_sizes[_sibling_signature(post)] < 2
            or _sibling_signature(post) in excluded_signatures
        ):
            continue
        if prev_block and prev_block.element.tag in HEADING_TAGS:
            post_by_block.setdefault(prev_block, post)
        for index in range(start, len(blocks)):
            if not _has_near_ancestor(blocks[index], post):
                break
            post_by_block[blocks[index]] = post
    return post_by_block


def _find_post_container(first: TextBlock, second: TextBlock) -> Element | None:
    """Return the container or list item holding both blocks, if the first looks like a comment byline or teaser link."""
    is_label = len(first.text) <= MAX_BYLINE_CHARS and not first.text.endswith(
        _SENTENCE_ENDS
    )
    is_byline = first.is_link or (
        is_label and first.element.tag not in ("h1", "h2", "h3")
    )
    if (
        not is_byline
        or first.element is second.element
        or second.element.tag in ("li", "dd", "td", "th", "pre")
    ):
        return None
    if (
        first.element.is_marked
        and first.element.tag in HEADING_TAGS
        and not first.is_link
    ):
        return None
    post = next(
        (
            element
            for element in _nearest_ancestors(first)
            if _has_near_ancestor(second, element)
        ),
        None,
    )
    is_post = post and (
        post.tag in ("div", "section", "article")
        or (post.tag == "li" and not post.article)
    )
    return post if is_post else None


def _nearest_ancestors(block: TextBlock) -> tuple[Element, ...]:
    # Limit the lookup depth to keep the runtime linear on deeply nested pages.
    parent = block.element.parent
    return block.element, parent, parent.parent, parent.parent.parent


def _has_near_ancestor(block: TextBlock, element: Element) -> bool:
    return element in _nearest_ancestors(block)


def _sibling_signature(box: Element) -> tuple[Element, str, str]:
    """Return the grouping key shared by similar sibling containers."""
    return box.outer_box, box.tag, box.classes


def _count_content_signals(element: Element, headline: TextBlock | None) -> int:
    """Count one for content markup or naming, one for being near the headline, and one more if it follows a menu."""
    box = element.box
    n_signals = int(element.is_marked or box.named_content)
    if headline:
        headline_box = headline.element.box
        is_child = box.outer_box is headline_box and headline_box.tag != "body"
        if (
            box is headline_box
            or is_child
            or (
                box.classes
                and _sibling_signature(box) == _sibling_signature(headline_box)
            )
        ):
            n_signals += 1 + (headline.menus_before > 0)
    return n_signals


def _layout_gap(previous: Element, block: TextBlock, headline: TextBlock | None) -> int:
    """Return the layout distance (0 to 2) between a block and the previous one."""
    if previous.article or block.element.article:
        return 0 if previous.article is block.element.article else 2
    prev_box = previous.box
    box = block.element.box
    skip_penalty = int(block.after_skipped_text)
    if prev_box is box:
        return skip_penalty
    if prev_box.outer_box is box.outer_box:
        # Similar siblings are paragraphs or table cells if each holds one block, or sections if under a headline.
        same_classes = prev_box.classes == box.classes
        are_sections = prev_box.tag == box.tag == "section"
        below_headline = headline and headline.element.box is prev_box.outer_box
        if (same_classes and max(prev_box.n_blocks, box.n_blocks) <= 1) or (
            below_headline and (same_classes or are_sections)
        ):
            return skip_penalty
    return (
        1 + skip_penalty
        if prev_box.outer_box is box or box.outer_box is prev_box
        else 2
    )
