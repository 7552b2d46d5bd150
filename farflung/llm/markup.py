"""Tokenise HTML, even if malformed, into a well-nested stream of block-level tokens."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

OPEN, CLOSE, TEXT = range(3)
Token = tuple[int, str, int]

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose id is usually generated from their text.
_ANCHOR_TAGS = HEADING_TAGS | {"a", "span"}
# Elements that delimit a text block. All other tags are stripped, and their text is kept.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# End tag patterns for elements whose content is skipped because it is not readable text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "button iframe noscript script select style svg template textarea title".split()
}
# Elements with optional end tags: tag -> (tags it implicitly closes, enclosing container tags).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
# Void elements, and elements whose class, id or role describes the whole page.
_NOISE_EXEMPT_TAGS = frozenset(
    "area base body br col embed head html img input link meta source track wbr".split()
)
# Words in a class, id or role that mark an element as noise, even within a sentence.
NOISE_WORDS = frozenset(
    """ad ads advert advertisement banner consent cookie cookies hidden promo share sponsor
    sponsored""".split()
)
# Prefixes of names like "has-sidebar" or "category-social", which don't describe the element itself.
_QUALIFIERS = frozenset("category has no tag topic with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def tokens(page: str) -> Iterator[Token]:
    """Yield ``(OPEN, label, 0)``, ``(CLOSE, "", 0)`` and ``(TEXT, block, n_link_chars)`` tokens.

    A label is the tag and the words of its class, id and role, joined by dots. A block has its
    character references decoded and its whitespace collapsed, and is never empty.
    """
    state = _ParserState()
    for text, is_end, tag, attributes in _iter_texts_and_tags(page):
        state.add_text(text)
        if tag in _BLOCK_TAGS or not tag:
            yield from state.block_tag(tag, is_end, attributes)
        else:
            yield from state.inline_tag(tag, is_end, attributes)


def _iter_texts_and_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. An unnamed end tag marks the end of the page."""
    position = 0
    while match := _MARKUP.search(page, position):
        slash, tag, attributes = match.groups("")
        text = page[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not slash
            and not attributes.endswith("/")
        ):
            end_match = _SKIPPED_TAG_END_PATTERNS[tag].search(page, position)
            position = (
                end_match.end()
                if end_match
                else len(page) if tag in ("script", "style") else position
            )
            attributes = ""
        yield text, bool(slash), tag or "!", attributes
    yield page[position:], True, "", ""


class _ParserState:
    """Tracks the stack of open elements and the current text block.

    Text in an inline noise element (``_intrusion``) is dropped without ending the block. If the
    element turns out to contain blocks, it becomes a container. It is identified by its tag and the
    number of enclosing open elements with the same tag.
    """

    def __init__(self):
        self._open: list[str | tuple[str, int]] = []
        self._depths: defaultdict[str | tuple[str, int], list[int]] = defaultdict(list)
        self._n_inline: Counter[str] = Counter()
        self._pieces = []
        self._n_linked = 0
        self._in_link = False
        self._intrusion = None
        self._intrusion_words = set()

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._intrusion:
            self._pieces.append(html.unescape(raw_text))
            self._n_linked += len(self._pieces[-1]) * self._in_link

    def block_tag(self, tag: str, is_end: bool, attributes: str) -> Iterator[Token]:
        depth = self._depth_after(tag, is_end)
        noise_container = (
            self._intrusion if not is_end and depth == len(self._open) else None
        )
        yield from self._closed_down_to(depth)
        self._in_link &= not is_end
        if noise_container:
            yield self._opened(noise_container, "div", self._intrusion_words)
        if not is_end and tag != "hr":
            yield self._opened(tag, tag, _name_words(tag, attributes))

    def inline_tag(self, tag: str, is_end: bool, attributes: str) -> Iterator[Token]:
        if tag == "a":
            self._in_link = not is_end
        elif tag == "br":
            self.add_text(" ")
        if is_end:
            self._n_inline[tag] -= 1
            element = tag, self._n_inline[tag]
            if element == self._intrusion:
                self._intrusion = None
            elif self._depths.get(element):
                yield from self._closed_down_to(self._depths[element][-1])
        elif tag not in _NOISE_EXEMPT_TAGS and not attributes.endswith(
            ('"/', "'/", " /")
        ):
            words = _name_words(tag, attributes)
            if not self._intrusion and not NOISE_WORDS.isdisjoint(words):
                self._intrusion, self._intrusion_words = (
                    tag,
                    self._n_inline[tag],
                ), words
            self._n_inline[tag] += 1

    def _opened(
        self, element: str | tuple[str, int], tag: str, words: set[str]
    ) -> Token:
        self._depths[element].append(len(self._open))
        self._open.append(element)
        return OPEN, ".".join([tag, *sorted(words)]), 0

    def _closed_down_to(self, depth: int) -> Iterator[Token]:
        if text := " ".join("".join(self._pieces).split()):
            yield TEXT, text, min(self._n_linked, len(text))
        self._pieces, self._n_linked, self._intrusion = [], 0, None
        while len(self._open) > depth:
            self._depths[self._open.pop()].pop()
            yield CLOSE, "", 0

    def _depth_after(self, tag: str, is_end: bool) -> int:
        """Return how many of the currently open elements remain open after this tag."""
        depth = len(self._open)
        if not tag or not depth:
            return 0
        if is_end:
            return self._depths[tag][-1] if self._depths[tag] else depth
        if tag in _IMPLICIT_CLOSE_RULES:
            item_depth, container_depth = map(
                self._innermost, _IMPLICIT_CLOSE_RULES[tag]
            )
            if item_depth > container_depth:
                return item_depth
        return depth - (self._open[-1] == "p" or self._open[-1] in HEADING_TAGS)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self._depths[tag] or [-1])[-1] for tag in tags)


def _name_words(tag: str, attributes: str) -> set[str]:
    words = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if (
            attribute in ("class", "role")
            or attribute == "id"
            and tag not in _ANCHOR_TAGS
        ):
            for name in value.split():
                parts = [word.lower() for word in _NAME_WORD.findall(name)]
                words.update(parts if _QUALIFIERS.isdisjoint(parts[:1]) else ())
        elif attribute == "hidden" or attribute == "style" and _INVISIBLE.search(value):
            words.add("hidden")
    return words
