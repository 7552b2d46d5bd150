"""Main content extraction: identify the wrapper slots that contain the article.

The article is the region with the most non-link text that varies across a site's pages. Adverts and
comments vary too, so element tags, classes, ids and roles are also considered. Both signals are used
to locate the article; neither removes the article's own headings or prose.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

from farflung.llm.markup import HEADING_TAGS, NOISE_WORDS
from farflung.llm.trees import iter_preorder
from farflung.llm.wrappers import GROUP_LABEL, PAGE_LABEL, TEXT_LABEL, WrapperNode

# Tags, and words in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_DISCUSSION_WORDS = frozenset("comment comments replies reply".split())
_BOILERPLATE_WORDS = (NOISE_WORDS | _DISCUSSION_WORDS).union(
    """alert breadcrumb breadcrumbs complementary contentinfo dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup related sidebar social
    subscribe widget""".split()
)
# Layout container tags, and tags for prose, lists and tables.
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_PROSE_TAGS = HEADING_TAGS.union(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Text shorter than this is treated as a timestamp, teaser or advert rather than an article.
_SNIPPET_CHARS = 200
# Weight multiplier for an element that contains the title or is marked up as the article.
_CUE_FACTOR = 4


@dataclass(eq=False)
class _Region:
    """A subtree of the current page, with the wrapper's mean character counts per page.

    Its ``children`` and totals exclude nested boilerplate.
    """

    tag: str
    words: list[str]
    part: WrapperNode
    in_article: bool
    children: list[_Region] = field(default_factory=list)
    varying: float = 0.0
    fixed: float = 0.0
    linked: float = 0.0
    has_title: bool = False
    has_heading: bool = False
    has_body: bool = False
    is_marked: bool = False

    @property
    def weight(self) -> float:
        return (self.varying + self.fixed / 1000) * _CUE_FACTOR ** (
            self.has_title + self.is_marked
        )

    @property
    def is_furniture(self) -> bool:
        if self.tag not in _BOILERPLATE_TAGS and _BOILERPLATE_WORDS.isdisjoint(
            self.words
        ):
            return False
        # A header inside an article may contain the article's title.
        may_hold_article = (
            self.tag in _CONTAINER_TAGS or self.tag == "header" and self.in_article
        )
        return not (may_hold_article and self.has_title and self.varying > self.linked)

    def add(self, child: _Region) -> None:
        self.children.append(child)
        self.varying += child.varying
        self.fixed += child.fixed
        self.linked += child.linked
        self.has_title |= child.has_title
        self.has_heading |= child.has_heading
        self.has_body |= child.has_body and self.tag not in HEADING_TAGS
        self.is_marked |= child.is_marked


def find_article_blocks(wrapper: WrapperNode) -> list[int]:
    """Return the article's block indices, given a site wrapper generalised with one page."""
    n_site_pages = wrapper.pages
    regions, parents = _build_regions(wrapper, n_site_pages)
    if regions[0].varying < min(
        regions[0].fixed, _SNIPPET_CHARS
    ) and not _find_misclassified_containers(regions, parents):
        # The site's pages are all captures of the same page, so shared text is not template text.
        regions, parents = _build_regions(wrapper, n_site_pages := math.inf)
    if exempt_indices := _find_misclassified_containers(regions, parents):
        regions, _ = _build_regions(wrapper, n_site_pages, exempt_indices)
    slots = (
        slot for region in _find_article_regions(regions[0]) for slot in _slots(region)
    )
    return sorted(block for slot in slots for block in slot.blocks)


def _matched_children(parent: WrapperNode) -> list[WrapperNode]:
    def get_children(node: WrapperNode) -> tuple[WrapperNode, ...]:
        return node.children if node is parent or node.label == GROUP_LABEL else ()

    _, *descendants = iter_preorder(parent, get_children)
    return [
        child
        for child in descendants
        if child.blocks is not None and child.label != GROUP_LABEL
    ]


def _build_regions(
    page: WrapperNode, n_site_pages: float, exempt_indices: frozenset[int] = frozenset()
) -> tuple[list[_Region], list[int]]:
    """Return all regions, parents before children, and the index of each region's parent.

    Regions in ``exempt_indices`` are kept even if they are classified as boilerplate.
    """
    regions = [_Region(PAGE_LABEL, [], page, False)]
    parents = [0]
    for index, parent in enumerate(regions):
        for node in _matched_children(parent.part) if parent.part.children else ():
            tag, *words = node.label.split(".")
            regions.append(
                _Region(tag, words, node, parent.in_article or tag == "article")
            )
            parents.append(index)
            _set_region_features(regions[-1], n_site_pages)

    for index in reversed(range(len(regions))):
        region = regions[index]
        region.children.reverse()
        # A fixed title with nearly constant text indicates repeated captures of the same article.
        has_fixed_title = any(
            child.tag == "h1" and child.fixed for child in region.children
        )
        if (
            has_fixed_title
            and region.varying < _SNIPPET_CHARS
            and not region.is_furniture
        ):
            region.varying, region.fixed = region.varying + region.fixed, 0.0
        if index and (index in exempt_indices or not region.is_furniture):
            regions[parents[index]].add(region)
    return regions, parents


def _set_region_features(region: _Region, n_site_pages: float) -> None:
    """Set a region's own features, excluding those aggregated from its children."""
    tag, node = region.tag, region.part
    region.has_title, region.has_heading = tag == "h1", tag in HEADING_TAGS
    region.is_marked = tag in ("article", "main")
    if tag == TEXT_LABEL:
        non_link_chars, region.linked = (
            node.chars - node.linked
        ) / node.pages, node.linked / node.pages
        region.has_body = non_link_chars > region.linked
        is_on_most_pages = node.checksum is not None and node.pages > max(
            1, n_site_pages / 2
        )
        if is_on_most_pages and not region.in_article:
            region.fixed = non_link_chars
        else:
            region.varying = non_link_chars


def _find_misclassified_containers(
    regions: list[_Region], parents: list[int]
) -> frozenset[int]:
    """Return the indices of an article container misclassified as boilerplate, and its ancestors.

    A form or a "sidebar-layout" may wrap a whole page. Comment sections are never selected.
    """
    *titles, article = _find_article_regions(regions[0])
    if article.has_body and article.is_marked and (article.has_title or titles):
        return frozenset()
    best_index = 0
    weight_threshold = _CUE_FACTOR * article.weight * article.has_body
    eligible = {0}
    for index, region in enumerate(regions):
        is_discussion = region.is_furniture and not _DISCUSSION_WORDS.isdisjoint(
            region.words
        )
        if (
            parents[index] in eligible
            and region.tag in _CONTAINER_TAGS
            and not is_discussion
        ):
            eligible.add(index)
            is_long = region.varying + region.fixed > _SNIPPET_CHARS
            is_article = region.has_body and (
                region.has_heading or region.is_marked or is_long
            )
            if region.is_furniture and is_article and region.weight > weight_threshold:
                best_index = index
                weight_threshold = region.weight
    return frozenset(
        iter_preorder(best_index, lambda index: [parents[index]] * bool(index))
    ) - {0}


def _find_article_regions(region: _Region) -> list[_Region]:
    """Return any titles preceding the article region, followed by the region itself."""
    titles = []
    while article_child := _find_article_child(region):
        preceding = region.children[: region.children.index(article_child)]
        titles = (
            []
            if article_child.has_title
            else titles + [r for r in preceding if r.tag == "h1"]
        )
        region = article_child
    return [*titles, region]


def _find_article_child(region: _Region) -> _Region | None:
    """Return the child that contains the whole article, or None if there is none."""
    containers = [child for child in region.children if child.tag in _CONTAINER_TAGS]
    if region.tag == "article" or not containers:
        return None
    best = max(
        containers,
        key=lambda child: (child.is_marked and child.has_title, child.weight),
    )
    if best.is_marked and best.has_title:
        return best
    if not best.has_title:
        paragraphs = (child for child in region.children if child.tag == "p")
        has_own_prose = any(
            p.varying or p.fixed and not region.fixed for p in paragraphs
        )
        if (
            has_own_prose
            and not best.is_marked
            or region.has_title
            and region.tag != PAGE_LABEL
        ):
            return None
    return (
        best
        if 2 * best.weight > sum(child.weight for child in region.children)
        else None
    )


def _slots(article: _Region) -> Iterator[WrapperNode]:
    """Yield a region's text slots, skipping link lists and template text outside prose tags."""
    drop_template_text = article.varying > article.fixed > 0

    def get_content_children(entry: tuple[_Region, bool]) -> list[tuple[_Region, bool]]:
        region, drop_fixed = entry
        drop_fixed = drop_fixed and region.fixed > 0 and region.tag not in _PROSE_TAGS
        return [(child, drop_fixed) for child in region.children if not _is_menu(child)]

    for region, drop_fixed in iter_preorder(
        (article, drop_template_text), get_content_children
    ):
        if region.tag == TEXT_LABEL and not (drop_fixed and region.fixed):
            yield region.part


def _is_menu(region: _Region) -> bool:
    is_text = region.tag == TEXT_LABEL or region.tag in _PROSE_TAGS
    return not is_text and region.linked > 2 * (region.varying + region.fixed)
