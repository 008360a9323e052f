"""Parse HTML into a tree of block elements with text runs as leaves. Malformed markup is parsed in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"

# Elements that a browser renders as separate boxes. All others are treated as inline.
BLOCK_TAGS = """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table
    td th tr ul""".split()
# Elements whose content is excluded from the page text.
_HIDDEN_TAGS = "iframe noembed noframes noscript script select style svg template textarea title".split()
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _HIDDEN_TAGS
}
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- .*? (?:-->|\Z)
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)


@dataclass(slots=True)
class Node:
    """An element or text node. `chars` and `link_chars` include all descendants."""

    parent: int
    tag: str
    attributes: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """A parsed page, with nodes in document order (parents first). The first node is the root and is its own parent."""

    nodes: list[Node] = field(default_factory=lambda: [Node(0, "body")])
    title: str = ""


def parse(markup: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and collapsing whitespace within each text run."""
    builder = _TreeBuilder()
    position = int(markup.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            builder.add_text(markup[position : match.start()])
        closing, tag, attributes = match.groups("")
        tag, position = tag.lower(), match.end()
        if closing:
            builder.close(tag)
        elif tag in _END_TAGS and not attributes.endswith("/"):
            end_match = _END_TAGS[tag].search(markup, position)
            if tag == "title" and not builder.page.title:
                builder.page.title = " ".join(
                    _decode(markup[position : end_match.start()]).split()
                )
            position = end_match.end()
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(markup[position:])
    return builder.finish()


def _decode(text: str) -> str:
    # Python cannot parse integers with thousands of digits, and no valid code point needs more than seven.
    return (
        html.unescape(re.sub(r"&#[0-9]{99,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._path, self._open = [0], Counter()
        self._run: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, raw: str) -> None:
        self._run.append(text := _decode(raw))
        if self._in_link:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAG_SET or "-" in tag:
            self._end_run()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current := self.page.nodes[self._path[-1]].tag
            ) == "p" or current in tags_to_close:
                self._pop()
            self.page.nodes.append(Node(self._path[-1], tag, attributes))
            self._path.append(len(self.page.nodes) - 1)
            self._open[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self._end_run()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAG_SET or "-" in tag:
            self._end_run()
            while self._open[tag] and self._pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "br":
            self._run.append(" ")

    def finish(self) -> Page:
        self._end_run()
        for node in self.page.nodes[:0:-1]:
            parent = self.page.nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
        return self.page

    def _pop(self) -> str:
        tag = self.page.nodes[self._path.pop()].tag
        self._open[tag] -= 1
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.nodes.append(
                    Node(
                        self._path[-1],
                        TEXT,
                        text=text,
                        chars=len(text),
                        link_chars=link_chars,
                    )
                )
            self._run, self._link_chars = [], 0
