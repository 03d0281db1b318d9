"""Parse HTML into text blocks, each with its tag path of block-level elements from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, split into text structure tags and page layout tags.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section".split()
)
# Sentinel name token that marks a hidden element.
HIDDEN = "[hidden]"
# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe an element's state or topic, not its role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")


@dataclass(eq=False)
class TagPath:
    """A path from the root, where each step is a tag plus its class, id and role tokens.

    ``spans`` holds the range of block indices for each non-empty element matching the path.
    """

    parent: TagPath | None = None
    tag: str = ""
    names: frozenset[str] = frozenset()
    children: dict[tuple[str, frozenset[str]], TagPath] = field(default_factory=dict)
    spans: list[range] = field(default_factory=list)


@dataclass
class Block:
    """Decoded, whitespace-normalized text delimited by block tags or double line breaks."""

    path: TagPath
    text: str
    n_link_chars: int

    @property
    def n_plain_chars(self) -> int:
        return len(self.text) - self.n_link_chars


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the blocks in document order and all tag paths, parents first. Never raises."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks, parser.paths


class _BlockParser(HTMLParser):
    """Text block parser that tolerates missing and unmatched end tags, as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.paths = [TagPath()]
        self._path = self.paths[0]
        self._n_open = Counter()
        self._parts = []
        self._n_link_chars = 0
        self._in_link = False
        self._unseen_tag, self._unseen_depth = "", 0
        self._first_blocks, self._after_break = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
        elif tag in TEXT_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
            while self._path.tag == "p" or self._path.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            self._enter(tag, _extract_name_tokens(attributes))
        elif tag in _SKIPPED_TAGS or (tag == "span" and _is_hidden(attributes)):
            self._unseen_tag, self._unseen_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen_tag
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self._end_block()
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._n_link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._path.parent:
            self._leave()

    def _enter(self, tag: str, names: frozenset[str]) -> None:
        if (tag, names) not in self._path.children:
            self.paths.append(TagPath(self._path, tag, names))
            self._path.children[tag, names] = self.paths[-1]
        self._path = self._path.children[tag, names]
        self._n_open[tag] += 1
        self._first_blocks.append(len(self.blocks))

    def _leave(self) -> str:
        if span := range(self._first_blocks.pop(), len(self.blocks)):
            self._path.spans.append(span)
        tag, self._path = self._path.tag, self._path.parent
        self._n_open[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._path, text, self._n_link_chars))
        self._parts, self._n_link_chars, self._after_break = [], 0, False


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    names = frozenset(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _STATE_CLASS_PATTERN.sub("", raw_names)
        )
    )
    return names | {HIDDEN} if _is_hidden(attributes) else names


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
