"""Tree traversal without recursion, since unclosed HTML tags can cause arbitrarily deep nesting."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

Node, Value = TypeVar("Node"), TypeVar("Value")


def iter_preorder(
    root: Node, get_children: Callable[[Node], Sequence[Node]]
) -> Iterator[Node]:
    """Yield nodes in pre-order (document order), each before its children."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += reversed(get_children(node))


def fold_postorder(
    root: Node,
    get_children: Callable[[Node], Iterable[Node]],
    combine: Callable[[Node, list[Value]], Value],
) -> Value:
    """Apply ``combine(node, child_values)`` bottom-up and return the root's value."""
    stack = [(root, iter(get_children(root)), [])]
    while True:
        node, children, child_values = stack[-1]
        if (child := next(children, None)) is not None:
            stack.append((child, iter(get_children(child)), []))
            continue
        stack.pop()
        if not stack:
            return combine(node, child_values)
        stack[-1][2].append(combine(node, child_values))
