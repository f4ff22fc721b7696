"""Extract text blocks and subtree hashes from possibly malformed HTML in a single, non-recursive pass."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import xxhash

# HTML element categories: void (no content), raw text (content is not page text) and block (ends a text block).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)

# Start tag -> (tags it implicitly closes, container tags). A more recently opened container prevents the close.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)

_TOKEN_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(?<![a-zA-Z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Content zones, ordered by how strongly the markup identifies the content as the article.
OUTSIDE, MAIN, ARTICLE = range(3)


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attribute string into a dict keyed by lowercase name."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def _is_boilerplate(tag: str, attributes: dict[str, str], zone: int) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and zone == OUTSIDE:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    class_and_id = _LAYOUT_MODIFIER_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = (
        set()
        if tag in HEADING_TAGS
        else {word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)}
    )
    return bool(
        words & BOILERPLATE_KEYWORDS
        or (
            "header" in words
            and zone == OUTSIDE
            and not words & {"article", "entry", "post"}
        )
        or attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


@dataclass(slots=True)
class _Element:
    tag: str
    zone: int
    furniture: bool
    first_block: int
    content: list[str] = field(default_factory=list)


class ParsedPage:
    """A parsed HTML page, excluding elements whose markup identifies them as boilerplate.

    `blocks` holds (text, zone, is link-only) for each text block. `subtrees` holds
    (hash, zone, start block, end block) for each block element that contains text. The hash covers the
    subtree's tags and text but not its attributes, which vary across pages that share a template.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[str, int, bool]] = []
        self.subtrees: list[tuple[int, int, int, int]] = []
        self._open = [_Element("", OUTSIDE, False, 0)]
        self._depths: dict[str, list[int]] = {}
        self._text: list[str] = []
        self._has_prose = False

        position = 0
        while token := _TOKEN_PATTERN.search(html, position):
            if token.start() > position:
                self._add_text(html[position : token.start()])
            position = token.end()
            tag = (token[2] or "").lower()
            if token[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not token[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, token[3])
        self._add_text(html[position:])
        self._end_block()
        self._close_from(1)

    def _depth_of(self, tags: Collection[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in IMPLIED_END_TAGS:
            close_depth, container_depth = map(self._depth_of, IMPLIED_END_TAGS[tag])
            if close_depth > container_depth:
                self._close_from(close_depth)
        if tag in BLOCK_TAGS:
            self._end("p")
        elif tag == "br":
            self._text.append(" ")
        if (
            tag in VOID_TAGS
            or raw_attributes.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent = self._open[-1]
        attributes = parse_attributes(raw_attributes)
        declared_zone = (
            MAIN if tag == "main" or attributes.get("role") == "main" else OUTSIDE
        )
        zone = ARTICLE if tag == "article" else max(parent.zone, declared_zone)
        is_boilerplate = (
            parent.furniture and declared_zone != MAIN
        ) or _is_boilerplate(tag, attributes, zone)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_Element(tag, zone, is_boilerplate, len(self.blocks)))

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if depth := self._depth_of(HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.content:
                digest = (
                    xxhash.xxh3_64_intdigest(
                        "\n".join([element.tag, *element.content]).encode()
                    )
                    >> 1
                )
                self._open[-1].content.append(str(digest))
                if element.tag in BLOCK_TAGS:
                    self.subtrees.append(
                        (digest, element.zone, element.first_block, len(self.blocks))
                    )

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].furniture:
            self._text.append(text := unescape(raw_text))
            self._has_prose = (
                self._has_prose
                or not self._depths.get("a")
                and any(map(str.isalnum, text))
            )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._open[-1].content.append(text)
            link_only = (
                not self._has_prose
                and any(map(str.isalnum, text))
                and not self._depth_of(HEADING_TAGS)
            )
            self.blocks.append((text, self._open[-1].zone, link_only))
        self._text, self._has_prose = [], False

    def main_text(self, template_subtrees: Collection[tuple[int, int]] = ()) -> str:
        """Return the text blocks outside the given (hash, zone) template subtrees, joined by blank lines.

        If article or main content remains, keep only the highest zone. Otherwise, drop link-only blocks as navigation.
        """
        depth_deltas = Counter()
        for digest, zone, start, end in self.subtrees:
            if (digest, zone) in template_subtrees:
                depth_deltas.update({start: 1, end: -1})
        template_depths = accumulate(
            depth_deltas[index] for index in range(len(self.blocks))
        )
        content_blocks = [
            block for block, depth in zip(self.blocks, template_depths) if not depth
        ]
        best_zone = max((zone for _, zone, _ in content_blocks), default=OUTSIDE)
        return "\n\n".join(
            text
            for text, zone, link_only in content_blocks
            if zone == best_zone and (zone or not link_only)
        )
