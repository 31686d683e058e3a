"""Main-text extraction from web pages by scoring their element trees.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each container's
score is discounted by its link density. The highest-scoring container is selected, along with any siblings
that appear to continue the same article.
"""

import re
from collections import Counter, defaultdict
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from bytetally.llm.frames import scalar_arrow_udf
from bytetally.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    parse,
    extract_text,
)

# Elements that contain no readable text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object option script select style svg template textarea title
    video""".split()
)
# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot advert advertisement advertising adverts aside banner breadcrumb breadcrumbs
    byline comment commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies
    reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class or id keywords that indicate article content.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element it is set on.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Block elements treated as paragraphs; any other block element is a container.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
_ARTICLE_PART_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table ul".split()
)
_LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。！？")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT, _MAX_LENGTH_POINTS = 100, 3
_ARTICLE_BONUS = 25
_SIBLING_SHARE, _MIN_SIBLING_POINTS = 0.2, 10
_MAX_LINK_DENSITY = 0.5
_MAX_SIGNATURE_CHARS, _THREAD_SHARE = 40, 0.1


def _name_words(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    # Ignore a heading's id, which is just an anchor that repeats its text.
    element_id = "" if element.tag in HEADING_TAGS else element.attributes.get("id", "")
    names = _DESCRIPTIVE_NAME.sub(
        "", f"{element.attributes.get('class', '')} {element_id}"
    )
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _is_invisible(element: Element) -> bool:
    attributes = element.attributes
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        element.tag in _NON_TEXT_TAGS
        or hidden
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


def _is_boilerplate(element: Element) -> bool:
    if (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    # In syntax-highlighted code, a class such as "comment" is a token type, not boilerplate.
    in_code = element.parent is not None and element.parent.tag in ("code", "pre")
    words = _name_words(element) - (
        {"header"} if element.tag in HEADING_TAGS else set()
    )
    return not in_code and not _BOILERPLATE_WORDS.isdisjoint(words)


class _SubtreeStats:
    """Per-subtree counts of all characters, link characters, characters outside nested blocks, and landmarks."""

    def __init__(self, root: Element):
        self.chars = Counter()
        self.linked = Counter()
        self.loose = Counter()
        self.landmarks = Counter()
        self.loose_commas = Counter()
        for element in reversed(list(root.walk())):
            direct_text = "".join(
                child.strip() for child in element.children if isinstance(child, str)
            )
            self.chars[element] += len(direct_text)
            self.loose[element] += len(direct_text)
            self.loose_commas[element] += sum(map(direct_text.count, _COMMAS))
            self.landmarks[element] += element.tag in ("h1", "main")
            if element.tag == "a" and "href" in element.attributes:
                self.linked[element] = self.chars[element]
            inline_counters = (
                () if element.tag in BLOCK_TAGS else (self.loose, self.loose_commas)
            )
            for counter in (self.chars, self.linked, self.landmarks, *inline_counters):
                counter[element.parent] += counter[element]

    def link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.chars[element], 1)

    def prose(self, element: Element) -> int:
        return self.chars[element] - self.linked[element]


def _is_page_wrapper(element: Element, root: Element, stats: _SubtreeStats) -> bool:
    """Return whether the element wraps the page, as a form or a layout named after its sidebar does on some sites."""
    if element.tag == "form" and stats.chars[element] == stats.chars[root]:
        return True
    return (
        element.tag != "header"
        and stats.landmarks[element] > 0
        and 2 * stats.prose(element) > stats.prose(root)
    )


def _find_article_headings(element: Element) -> list[Element]:
    """Return the headings in an article header. Unlike the byline, they are part of the article text."""
    words = _name_words(element)
    if element.tag != "header" and "header" not in words:
        return []
    if words.isdisjoint(("article", "entry", "post")) and all(
        node.tag != "article" for node in element.lineage()
    ):
        return []
    return [
        node
        for node in element.walk()
        if node.tag in HEADING_TAGS and node is not element
    ]


def _remove_boilerplate(root: Element) -> None:
    """Clear the contents of invisible and boilerplate elements in place."""
    for element in root.walk():
        if _is_invisible(element):
            element.children = []
    stats = _SubtreeStats(root)
    for element in root.walk():
        if _is_boilerplate(element) and not _is_page_wrapper(element, root, stats):
            element.children = _find_article_headings(element)
            for heading in element.children:
                heading.parent, element.tag = element, "hgroup"


def _is_comment_thread(element: Element, stats: _SubtreeStats) -> bool:
    """Detect a comment thread regardless of class: mostly posts that begin or end with a name or date."""

    def is_signature(part: Element) -> bool:
        is_short = (
            part.tag not in HEADING_TAGS and stats.chars[part] <= _MAX_SIGNATURE_CHARS
        )
        return is_short and not extract_text([part]).endswith(_SENTENCE_ENDS)

    def is_post(child: Element) -> bool:
        parts = [part for part in child.elements() if stats.chars[part]]
        has_body = len(parts) > 1 and any(part.tag in BLOCK_TAGS for part in parts)
        return has_body and (is_signature(parts[0]) or is_signature(parts[-1]))

    groups = defaultdict(list)
    for child in element.elements():
        if child.tag in ("article", "div", "li") and is_post(child):
            groups[
                child.attributes.get("class"), *(part.tag for part in child.elements())
            ].append(stats.chars[child])
    return any(
        len(lengths) > 1 and 2 * sum(lengths) > stats.chars[element]
        for lengths in groups.values()
    )


def _score_containers(root: Element, stats: _SubtreeStats) -> dict[Element, float]:
    scores: Counter[Element] = Counter()
    in_thread = set()
    for element in root.walk():
        if element.parent in in_thread or _is_comment_thread(element, stats):
            in_thread.add(element)
        if element.tag in BLOCK_TAGS and (chars := stats.loose[element]):
            score = (
                1
                + stats.loose_commas[element]
                + min(chars / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
            )
            score *= min(chars / _FULL_PARAGRAPH_CHARS, 1) * (
                _THREAD_SHARE if element in in_thread else 1
            )
            # Text directly inside a container is scored as a child paragraph of that container.
            ancestors = islice(element.lineage(), element.tag in _PARAGRAPH_TAGS, None)
            for weight, ancestor in zip(_ANCESTOR_WEIGHTS, ancestors):
                scores[ancestor] += weight * score
    return {
        element: score * (1 - stats.link_density(element))
        for element, score in scores.items()
    }


def _select_best_container(
    scores: dict[Element, float], stats: _SubtreeStats
) -> Element:
    def adjusted_score(element: Element) -> float:
        is_article = element.tag in (
            "article",
            "main",
        ) or not _ARTICLE_WORDS.isdisjoint(_name_words(element))
        return scores[element] + is_article * _ARTICLE_BONUS * (
            1 - stats.link_density(element)
        )

    best = max(scores, key=adjusted_score)
    best = next(
        (ancestor for ancestor in best.lineage() if ancestor.tag == "article"), best
    )
    # For a list, a quotation or an element in a plain wrapper, the relevant siblings are higher up the tree.
    while best.parent and best.tag != "article":
        if (
            best.tag not in _ARTICLE_PART_TAGS
            and stats.chars[best] < stats.chars[best.parent]
        ):
            break
        best = best.parent
    return best


def _expand_to_siblings(
    best: Element, scores: dict[Element, float], stats: _SubtreeStats
) -> list[Element]:
    min_score = max(_MIN_SIBLING_POINTS, _SIBLING_SHARE * scores.get(best, 0))

    def is_paragraph(element: Element) -> bool:
        return stats.loose[element] == stats.chars[element] and extract_text(
            [element]
        ).endswith(_SENTENCE_ENDS)

    def should_include(sibling: Element) -> bool:
        if (
            sibling is best
            or stats.link_density(sibling) > _MAX_LINK_DENSITY
            or _is_comment_thread(sibling, stats)
        ):
            return sibling is best
        same_kind = sibling.tag == best.tag and sibling.attributes.get(
            "class"
        ) == best.attributes.get("class")
        if best.tag in ("article", "main"):
            # These are self-contained, so only include high-scoring siblings with the same tag and class.
            return same_kind and scores.get(sibling, 0) >= min_score
        same_series = same_kind and (
            best.tag == "section"
            or "class" in best.attributes
            or best_is_paragraph
            and is_paragraph(sibling)
        )
        return (
            same_series
            or sibling.tag in _ARTICLE_PART_TAGS
            or scores.get(sibling, 0) >= min_score
        )

    best_is_paragraph = is_paragraph(best)
    return (
        [sibling for sibling in best.parent.elements() if should_include(sibling)]
        if best.parent
        else [best]
    )


def _extract_article_text(html: bytes | None) -> str:
    root = parse((html or b"").decode("utf-8-sig", "replace"))
    _remove_boilerplate(root)
    stats = _SubtreeStats(root)
    scores = _score_containers(root, stats)
    selected = (
        _expand_to_siblings(_select_best_container(scores, stats), scores, stats)
        if scores
        else []
    )
    for container in selected:
        for element in container.walk():
            if (
                element.tag in _LINK_LIST_TAGS
                and stats.link_density(element) > _MAX_LINK_DENSITY
            ):
                element.children = []
    return extract_text(selected)


def main_text(html_col: str) -> Column:
    """Return a page's article text as a single line, with character references decoded."""
    return scalar_arrow_udf(_extract_article_text, "string")(
        col(html_col).cast("binary")
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's article text, without menus, headers, footers, sidebars, notices, ads, forms and comments.

    Null, empty and boilerplate-only pages yield an empty string. Long pages are not truncated, and malformed
    markup is repaired. Ties go to the container that was scored first. Rows are processed independently and
    are not deduplicated. An existing ``output_col`` is overwritten, and all other columns pass through.
    """
    return pages.withColumn(output_col, main_text(html_col))
