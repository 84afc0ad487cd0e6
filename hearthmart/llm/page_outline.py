"""Parse an HTML page into text blocks and the hashes of the subtrees that contain them.

The parser tolerates malformed or truncated markup. Boilerplate that can be identified from the markup is dropped
here; boilerplate that only shows as repetition across a site is detected by ``find_site_templates``.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# Content scopes, ordered by how strongly the markup identifies a block as main content.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags, roles and class or id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# No code point needs this many digits, and Python refuses to parse very long integers.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")


class Block(NamedTuple):
    text: str
    scope: int
    is_links: bool


class Subtree(NamedTuple):
    """A block-level element, identified by a hash of its tags and text, with the range of blocks it contains."""

    hash: int
    scope: int
    blocks: range


@dataclass(slots=True)
class _Element:
    tag: str
    scope: int
    is_furniture: bool
    first_block: int
    content: list[bytes] = field(default_factory=list)


class Outline:
    """A parsed page: its text ``blocks`` in document order and its non-empty ``subtrees``."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", UNMARKED, False, 0)]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._in_link = self._has_link = self._has_prose = False
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def main_text(self, excluded_hashes: frozenset[int] = frozenset()) -> str:
        """Join the highest-scope blocks outside the excluded subtrees, dropping unmarked link-only blocks as menus."""
        remaining, cursor = [], 0
        for excluded in sorted(
            (tree.blocks for tree in self.subtrees if tree.hash in excluded_hashes),
            key=lambda r: r.start,
        ):
            remaining += self.blocks[cursor : excluded.start]
            cursor = max(cursor, excluded.stop)
        remaining += self.blocks[cursor:]
        max_scope = max((block.scope for block in remaining), default=UNMARKED)
        return " ".join(
            text
            for text, scope, is_links in remaining
            if scope == max_scope and (max_scope or not is_links)
        )

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_furniture:
            self._text.append(
                text := unescape(
                    _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            self._has_link |= self._in_link
            self._has_prose = (
                self._has_prose or not self._in_link and any(map(str.isalnum, text))
            )

    def _start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if tag in _VOID_TAGS or tag not in _BLOCK_TAGS and attributes.endswith("/"):
            self._add_text(" " * (tag in ("br", "hr")))
            return
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            self._end_block()
        parent = self._open[-1]
        scope, is_boilerplate = (
            (parent.scope, True)
            if parent.is_furniture
            else _classify_element(tag, attributes, parent.scope)
        )
        if (
            tag in _BLOCK_TAGS
            or is_boilerplate != parent.is_furniture
            or self._open_tags.get(tag)
        ):
            self._open.append(_Element(tag, scope, is_boilerplate, len(self.blocks)))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags.get(tag):
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _close_innermost(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.content:
            content = b"\0".join(
                [f"{element.scope}{element.tag}".encode(), *element.content]
            )
            self._open[-1].content.append(
                digest := blake2b(content, digest_size=8).digest()
            )
            blocks = range(element.first_block, len(self.blocks))
            self.subtrees.append(
                Subtree(int.from_bytes(digest, signed=True), element.scope, blocks)
            )
        return element.tag

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._open[-1].scope,
                        self._has_link and not self._has_prose,
                    )
                )
                self._open[-1].content.append(text.encode())
            self._text, self._has_link, self._has_prose = [], False, False


def _classify_element(tag: str, attributes: str, parent_scope: int) -> tuple[int, bool]:
    """Return an element's scope and whether it is boilerplate."""
    words, role, is_hidden = (), "", False
    if attributes and tag not in ("html", "body"):
        values = {
            name: "".join(groups)
            for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        # Ignore heading ids: they repeat the heading text, which can contain any keyword.
        element_id = "" if re.fullmatch("h[1-6]", tag) else values.get("id", "")
        words = re.findall(
            "[a-z]+",
            _LAYOUT_CLASS_PATTERN.sub("", f"{values.get('class', '')} {element_id}"),
        )
        role = values.get("role", "")
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
    # A header inside the main content holds its title, so it is not boilerplate.
    is_page_header = parent_scope == UNMARKED and (tag == "header" or "header" in words)
    has_boilerplate_marker = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    element_scope = (
        IN_ARTICLE
        if "article" in (tag, role)
        else IN_MAIN if "main" in (tag, role) else UNMARKED
    )
    return (
        max(parent_scope, element_scope),
        is_hidden or is_page_header or has_boilerplate_marker,
    )
