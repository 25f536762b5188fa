"""Parse an HTML page into text blocks and their tag paths, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""([^<]++)
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\2\b[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <[!?/][^>]*+>?
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that contain body text, and elements that divide a page into regions.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = _HEADINGS | frozenset(
    """p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption details
    summary""".split()
)
_REGION_TAGS = frozenset(
    "main article section div center hgroup header footer nav aside form fieldset menu dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "header footer nav aside form menu dialog button select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Names with these prefixes or suffixes (e.g. "has-sidebar", "comments-open") are modifiers, not the element's purpose.
_MODIFIER_PREFIXES = frozenset("has no with without is tag category".split())
_STATE_SUFFIXES = frozenset("open closed enabled disabled".split())
# Boilerplate markers that can also appear on an article's wrapper, e.g. "sidebar-right" or a page-wide form.
_LAYOUT_MARKERS = frozenset(
    "<form> footer header menu nav navbar navigation sidebar widget".split()
)
_HEADLINE_AND_BODY = frozenset({"h1", "p"})
_HIDDEN = "hidden"


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root. Elements are distinguished by tag and by class, id and role keywords."""

    tag: str
    parent: TagPath | None = None
    in_article: bool = False
    furniture: bool = False
    marks: frozenset[str] = frozenset()
    children: dict[tuple, TagPath] = field(default_factory=dict)

    def mark(self, markers: frozenset[str]) -> None:
        """Store the boilerplate markers and update the boilerplate flag, ``furniture``.

        Every element except ``main`` also inherits the flag from its parent.
        """
        self.marks = markers
        self.furniture = _HIDDEN in markers or (
            self.tag != "main" and (self.parent.furniture or bool(markers))
        )


@dataclass
class Block:
    """A contiguous block of text, with a count of the characters inside links."""

    path: TagPath
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


class Page:
    """A parsed HTML page, with ``blocks`` in document order and ``paths`` listing parents before children."""

    def __init__(self, markup: str) -> None:
        self.paths, self.blocks = [TagPath("body")], []
        self._path = self.paths[0]
        self._open_tags = Counter()
        self._in_link = False
        self._open_blocks: list[Block | None] = [None]
        for token in _TOKEN.finditer(markup):
            text, _, closing, tag, attributes, bracket = token.groups()
            if text or bracket:
                self._add_text(html.unescape(text or bracket))
            elif closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        for block in self.blocks:
            block.text = " ".join("".join(block.parts).split())
        self.blocks = [block for block in self.blocks if block.text]
        if not any(
            block.path.in_article and not block.path.furniture for block in self.blocks
        ):
            self._unmark_frames()

    def _unmark_frames(self) -> None:
        """Clear layout markers from article wrappers: elements with a headline, paragraphs and most of the text."""
        char_counts = Counter()
        content_tags = defaultdict(frozenset)
        for block in self.blocks:
            char_counts[block.path] += len(block.text)
            content_tags[block.path] = _HEADLINE_AND_BODY & {block.path.tag}
        root, *paths = self.paths
        for path in reversed(paths):
            char_counts[path.parent] += char_counts[path]
            content_tags[path.parent] |= content_tags[path]
        for path in paths:
            is_wrapper = (
                content_tags[path] == _HEADLINE_AND_BODY
                and 2 * char_counts[path] > char_counts[root]
            )
            path.mark(path.marks - _LAYOUT_MARKERS if is_wrapper else path.marks)

    def _add_text(self, text: str) -> None:
        block = self._open_blocks[-1]
        if block is None:
            block = self._open_blocks[-1] = Block(self._path)
            self.blocks.append(block)
        block.parts.append(text)
        if self._in_link:
            block.link_chars += len(" ".join(text.split()))

    def _open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._open_blocks[-1] = None
        elif tag in FLOW_TAGS or tag in _REGION_TAGS:
            while (
                self._path.tag == "p"
                or self._path.tag in _HEADINGS
                or self._path.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._open_blocks[-1] = None
            self._enter(tag, *_parse_attributes(attributes))
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and not self._open_tags["pre"]
        ):
            # Give inline boilerplate its own path without splitting the enclosing block.
            keywords, is_hidden = _parse_attributes(attributes)
            if (
                is_hidden
                or tag in _BOILERPLATE_TAGS
                or keywords & _BOILERPLATE_WORDS
                or self._open_tags[tag]
            ):
                self._enter(tag, keywords, is_hidden)

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag == "p":
            self._open_blocks[-1] = None

    def _enter(self, tag: str, keywords: frozenset[str], is_hidden: bool) -> None:
        parent = self._path
        child_key = (tag, keywords, is_hidden)
        if child_key not in parent.children:
            markers = keywords & _BOILERPLATE_WORDS | {
                f"<{name}>" for name in _BOILERPLATE_TAGS & {tag}
            }
            if parent.in_article:
                markers -= {"header", "<header>"}
            path = parent.children[child_key] = TagPath(
                tag, parent, parent.in_article or tag in ("article", "main")
            )
            path.mark(markers | {_HIDDEN} if is_hidden else markers)
            self.paths.append(path)
        self._path = parent.children[child_key]
        self._open_tags[tag] += 1
        self._open_blocks.append(None)

    def _leave(self) -> str:
        tag, self._path, self._in_link = self._path.tag, self._path.parent, False
        self._open_tags[tag] -= 1
        self._open_blocks.pop()
        return tag


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    if not attributes:
        return frozenset(), False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    split_names = (
        [part.lower() for part in _NAME_PART.findall(name)] for name in names
    )
    non_modifiers = (
        parts
        for parts in split_names
        if parts
        and parts[0] not in _MODIFIER_PREFIXES
        and parts[-1] not in _STATE_SUFFIXES
    )
    keywords = frozenset(word for parts in non_modifiers for word in parts)
    return (
        keywords,
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower(),
    )
