"""Wrapper induction with union-free regular expressions over tokens (Crescenzi et al., 2001).

A site's wrapper is initialized from one page and generalised with each additional page. Text
mismatches become *slots* (variable fields). On a tag mismatch, a node that repeats its neighbour
becomes a repeated group, and any other node becomes optional.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

from farflung.llm.markup import CLOSE, OPEN, tokens
from farflung.llm.trees import fold_postorder, iter_preorder

TEXT_LABEL, GROUP_LABEL, PAGE_LABEL = "#text", "#group", "#page"

# Without a class or id, these elements are distinguished by the key of their first child.
_LAYOUT_TAGS = frozenset("center div section table tbody td tr".split())
# Longer groups are only searched for where a prefix of this many nodes recurs.
_SHORT_GROUP_PARTS = 4
_MAX_KEY_CHARS = 100

_get_children = attrgetter("children")


class WrapperNode(NamedTuple):
    """A node in a wrapper tree: an element, a text node, or a group of nodes.

    Attributes:
        label: the element's label, or ``TEXT_LABEL``, ``GROUP_LABEL`` or ``PAGE_LABEL``.
        key: the alignment key; nodes align if their keys are equal.
        pages: the number of pages containing the node.
        chars, linked: a text node's total and link-text character counts across those pages.
        checksum: the text's checksum if it is identical on every page; None marks a slot.
        blocks: a text node's block indices on the current page; None if the page lacks the node.
    """

    label: str
    key: str
    children: tuple[WrapperNode, ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    linked: int = 0
    checksum: int | None = 0
    blocks: tuple[int, ...] | None = ()


def parse_page(page: str) -> tuple[WrapperNode, list[str]]:
    """Parse a page into its wrapper, with repeats collapsed, and its text blocks."""
    blocks, labels, siblings = [], [], [[]]
    for kind, value, n_linked in tokens(page):
        if kind == OPEN:
            labels.append(value)
            siblings.append([])
        elif kind == CLOSE:
            label = labels.pop()
            children = _collapse_repeats(siblings.pop())
            key = (
                f"{label}>{children[0].key}"
                if children and label in _LAYOUT_TAGS
                else label
            )
            siblings[-1].append(WrapperNode(label, _shorten_key(key), children))
        else:
            stats = 1, len(value), n_linked, zlib.crc32(value.encode()), (len(blocks),)
            siblings[-1].append(
                WrapperNode(TEXT_LABEL, TEXT_LABEL, (), False, False, *stats)
            )
            blocks.append(value)
    return WrapperNode(PAGE_LABEL, PAGE_LABEL, _collapse_repeats(siblings[0])), blocks


def generalise(a: WrapperNode, b: WrapperNode, same_page: bool = False) -> WrapperNode:
    """Merge two nodes with equal keys into one that matches everything either of them matches."""

    def merge_nodes(
        match: tuple[WrapperNode, ...], children: list[WrapperNode]
    ) -> WrapperNode:
        if len(match) == 1:
            return match[0]._replace(optional=True)
        a, b = match
        if same_page:
            checksum = a.checksum + b.checksum
        else:
            checksum = a.checksum if a.checksum == b.checksum else None
        return WrapperNode(
            a.label,
            a.key,
            tuple(children),
            a.optional or b.optional,
            a.repeated or b.repeated,
            max(a.pages, b.pages) if same_page else a.pages + b.pages,
            a.chars + b.chars,
            a.linked + b.linked,
            checksum,
            b.blocks if a.blocks is None else a.blocks + (b.blocks or ()),
        )

    return fold_postorder(
        (a, b),
        lambda match: _align_children(*match) if len(match) == 2 else (),
        merge_nodes,
    )


def format_wrapper(wrapper: WrapperNode) -> str:
    """Format a wrapper's structure as a pattern, such as ``<h1>#text</h1>(<p>#text</p>)+``."""

    def expand_node(node: WrapperNode | str) -> list[WrapperNode | str]:
        if isinstance(node, str):
            return []
        inner = [TEXT_LABEL] if node.label == TEXT_LABEL else [*node.children]
        if node.label not in (TEXT_LABEL, GROUP_LABEL, PAGE_LABEL):
            inner = [f"<{node.label}>", *inner, f"</{node.label.partition('.')[0]}>"]
        if node.repeated:
            return ["(", *inner, ")*" if node.optional else ")+"]
        return ["(", *inner, ")?"] if node.optional else inner

    return "".join(
        item for item in iter_preorder(wrapper, expand_node) if isinstance(item, str)
    )


def dumps(wrapper: WrapperNode) -> str:
    """Serialize a wrapper to a JSON list of nodes in preorder, omitting per-page block indices."""
    nodes = iter_preorder(wrapper, _get_children)
    records = [
        [node.label, node.key, len(node.children), *node[3:-1]] for node in nodes
    ]
    return json.dumps(records, separators=(",", ":"))


def loads(stored: str) -> WrapperNode:
    """Deserialize a wrapper written by :func:`dumps`."""
    stack = []
    for label, key, n_children, *rest in reversed(json.loads(stored)):
        children = tuple(stack.pop() for _ in range(n_children))
        stack.append(WrapperNode(label, key, children, *rest, blocks=None))
    return stack.pop()


def prune_wrapper(wrapper: WrapperNode, max_nodes: int) -> WrapperNode:
    """Keep the top ``max_nodes`` nodes by page count. Ties go to shallower, then earlier nodes."""
    nodes = [*wrapper.children]
    for node in nodes:
        nodes += node.children
    if len(nodes) <= max_nodes:
        return wrapper
    retained_ids = set(map(id, sorted(nodes, key=lambda node: -node.pages)[:max_nodes]))
    return fold_postorder(
        wrapper,
        lambda node: (child for child in node.children if id(child) in retained_ids),
        lambda node, children: node._replace(children=tuple(children)),
    )


def _shorten_key(key: str) -> str:
    return key if len(key) <= _MAX_KEY_CHARS else f"#{zlib.crc32(key.encode())}"


def _collapse_repeats(nodes: list[WrapperNode]) -> tuple[WrapperNode, ...]:
    """Collapse consecutive repeats of a node sequence into repeated groups, shortest first."""
    width = 1
    while width <= len(nodes) // 2:
        keys, collapsed, start = [node.key for node in nodes], [], 0
        while start < len(nodes):
            end = start + width
            while _is_tandem_repeat(keys, end - width, width):
                end += width
            if end > start + width:
                repeats = [
                    _make_group(nodes[i : i + width]) for i in range(start, end, width)
                ]
                collapsed.append(_merge_repeats(repeats)._replace(repeated=True))
                start = end
            else:
                collapsed.append(nodes[start])
                start += 1
        nodes = collapsed
        width = (
            width + 1
            if width < _SHORT_GROUP_PARTS
            else _find_next_repeat_width(nodes, width)
        )
    return tuple(nodes)


def _is_tandem_repeat(keys: list[str], start: int, width: int) -> bool:
    indices = range(start, start + width)
    return start + 2 * width <= len(keys) and all(
        keys[i] == keys[i + width] for i in indices
    )


def _find_next_repeat_width(nodes: list[WrapperNode], prev_width: int) -> int:
    """Return the smallest tandem repeat width above ``prev_width``, or ``len(nodes)`` if none."""
    keys = [node.key for node in nodes]
    min_width = len(nodes)
    last_seen = {}
    for pos in range(len(keys)):
        prefix = tuple(keys[pos : pos + _SHORT_GROUP_PARTS])
        start, last_seen[prefix] = last_seen.get(prefix, pos), pos
        if prev_width < pos - start < min_width and _is_tandem_repeat(
            keys, start, pos - start
        ):
            min_width = pos - start
    return min_width


def _merge_repeats(repeats: Sequence[WrapperNode]) -> WrapperNode:
    mid = len(repeats) // 2
    if not mid:
        return repeats[0]
    return generalise(
        _merge_repeats(repeats[:mid]), _merge_repeats(repeats[mid:]), same_page=True
    )


def _make_group(nodes: Sequence[WrapperNode]) -> WrapperNode:
    if len(nodes) == 1:
        return nodes[0]
    key = _shorten_key(f"({' '.join(node.key for node in nodes)})")
    blocks = None if all(node.blocks is None for node in nodes) else ()
    return WrapperNode(
        GROUP_LABEL, key, tuple(nodes), pages=max(n.pages for n in nodes), blocks=blocks
    )


def _group_matching_runs(
    nodes: Sequence[WrapperNode], others: Sequence[WrapperNode]
) -> list[WrapperNode]:
    """Group runs of nodes that match a group in ``others``, so that the two can be aligned."""
    group_keys = {
        tuple(c.key for c in node.children)
        for node in others
        if node.label == GROUP_LABEL
    }
    keys, regrouped, start = tuple(node.key for node in nodes), [], 0
    widths = sorted(set(map(len, group_keys)) - {0}, reverse=True)
    while start < len(nodes):
        width = next(
            (width for width in widths if keys[start : start + width] in group_keys), 1
        )
        regrouped.append(_make_group(nodes[start : start + width]))
        start += width
    return regrouped


def _align_children(
    a: WrapperNode, b: WrapperNode
) -> Iterator[tuple[WrapperNode, ...]]:
    """Align two nodes' children by key, yielding matched pairs and unmatched 1-tuples.

    On a mismatch, advance to the match that skips the fewest children.
    """
    if [node.key for node in a.children] == [node.key for node in b.children]:
        yield from zip(a.children, b.children)
        return

    left = _group_matching_runs(a.children, b.children)
    right = _group_matching_runs(b.children, a.children)
    positions_by_key = defaultdict(list)
    for pos, node in enumerate(right):
        positions_by_key[node.key].append(pos)
    i = j = 0
    while True:
        next_i, next_j = len(left), len(right)
        for candidate in range(i, len(left)):
            if candidate + j >= next_i + next_j:
                break
            matches = positions_by_key[left[candidate].key]
            idx = bisect_left(matches, j)
            if idx < len(matches) and candidate + matches[idx] < next_i + next_j:
                next_i, next_j = candidate, matches[idx]
        yield from zip((*left[i:next_i], *right[j:next_j]))
        if next_i == len(left):
            return
        yield left[next_i], right[next_j]
        i, j = next_i + 1, next_j + 1
