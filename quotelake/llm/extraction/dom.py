"""Parse web pages into a flat list of block element nodes and text nodes."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from quotelake.llm.extraction.cues import CUE_BITS, extract_cues

# Block-level elements, void elements (no end tag), and elements whose content is skipped.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Open blocks that a start tag implicitly closes. Any block-level tag closes the first group.
_CLOSED_BY_ANY_BLOCK = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
_IMPLICITLY_CLOSED_BY = {
    "li": _CLOSED_BY_ANY_BLOCK | {"li"},
    "dt": _CLOSED_BY_ANY_BLOCK | {"dt", "dd"},
    "dd": _CLOSED_BY_ANY_BLOCK | {"dt", "dd"},
    "td": _CLOSED_BY_ANY_BLOCK | {"td", "th"},
    "th": _CLOSED_BY_ANY_BLOCK | {"td", "th"},
    "tr": _CLOSED_BY_ANY_BLOCK | {"td", "th", "tr"},
}


@dataclass
class Forest:
    """DOM nodes for a batch of pages in document order; node ``i``'s subtree is ``i:ends[i]``.

    A root is its own parent. Only text nodes have text, with whitespace collapsed.
    """

    roots: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        forest = cls()
        for html in pages:
            parser = _PageParser(forest)
            # Treat marked sections as comments, as browsers do; HTMLParser rejects some of them.
            parser.feed(html.replace("<![", "<! ["))
            parser.close()
        return forest

    def add(self, parent: int, cues: int, text: str = "", link_chars: int = 0) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.cues.append(cues)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state inherited by the text inside it."""

    tag: str
    node: int
    block_level: int
    inline_cues: int = 0
    is_link: bool = False
    is_unread: bool = False


class _PageParser(HTMLParser):
    """Parses one page into a forest, recovering from missing and unmatched end tags."""

    def __init__(self, forest: Forest):
        super().__init__()
        self._forest = forest
        forest.roots.append(forest.add(len(forest.parents), 0))
        self._stack = [_OpenElement("", forest.roots[-1], 0)]
        self._open_tags = Counter()
        self._follows_break = False
        self._run = []
        self._run_links = 0
        self._run_cues = -1

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        cues = extract_cues(tag, attributes)
        top = self._stack[-1]
        if is_block := tag in _BLOCK_TAGS and not top.is_unread:
            self._end_run()
            while self._stack[top.block_level].tag in _IMPLICITLY_CLOSED_BY.get(
                tag, _CLOSED_BY_ANY_BLOCK
            ):
                self._close_from(top.block_level)
                top = self._stack[-1]
        self._forest.cues[top.node] |= cues & CUE_BITS["control"]
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS:
            return
        if is_block:
            node = self._forest.add(top.node, cues | top.inline_cues)
            element = _OpenElement(tag, node, len(self._stack), 0, top.is_link)
        else:
            is_link = (
                top.is_link
                or tag == "a"
                and any(name == "href" for name, _ in attributes)
            )
            is_skipped = (
                top.is_unread or tag in _SKIPPED_TAGS or bool(cues & CUE_BITS["hidden"])
            )
            cues |= top.inline_cues
            element = _OpenElement(
                tag, top.node, top.block_level, cues, is_link, is_skipped
            )
        self._stack.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        top = self._stack[-1]
        if tag in _BLOCK_TAGS and not top.is_unread:
            self._end_run()
        if not self._open_tags[tag]:
            return
        # An inline end tag does not close blocks that were opened inside the element.
        stop_level = 0 if tag in _BLOCK_TAGS else top.block_level
        for level in range(len(self._stack) - 1, stop_level, -1):
            if self._stack[level].tag == tag:
                self._close_from(level)
                return

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if top.is_unread:
            return
        self._run.append(data)
        if not data.isspace():
            self._follows_break = False
            self._run_links += len(data) * top.is_link
            self._run_cues &= top.inline_cues

    def close(self) -> None:
        # Unparsed input starting with "<" is a truncated tag or comment, so discard it.
        if len(self.rawdata) > 1 and self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        self._close_from(0)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and consecutive breaks as a block boundary."""
        self._run.append(" ")
        if self._follows_break:
            self._end_run()
        self._follows_break = True

    def _close_from(self, level: int) -> None:
        if level <= self._stack[-1].block_level:
            self._end_run()
        while len(self._stack) > level:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            self._forest.ends[element.node] = len(self._forest.ends)

    def _end_run(self) -> None:
        """Flush buffered text to a text node, keeping only the inline cues that cover all of it."""
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            cues = self._run_cues | CUE_BITS["text"]
            link_chars = min(self._run_links, len(text))
            self._forest.add(self._stack[-1].node, cues, text, link_chars)
        self._run, self._run_links, self._run_cues = [], 0, -1
