"""Segment HTML pages into flat text blocks and compute shallow features for boilerplate detection."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from muletrace.llm.html_names import Role, parse_attributes, tokenize_name, infer_role

TEXT_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "element_rank",
    "ends_sentence",
    "follows_title",
)
REGION_HINTS = ("in_article", "in_furniture", "page_marks_furniture")
FEATURES = TEXT_FEATURES + REGION_HINTS

# HTML tag categories: block-level tags start a new line, void tags have no content, and the content of skipped tags
# is ignored. Unknown tags are treated as inline, as in a browser.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS_PATTERN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object|video|audio|canvas|annotation"
_OPTIONAL_END_TAGS = set("p li dt dd td th tr".split())
_ELEMENT_RANKS = (
    {"li": 1}
    | dict.fromkeys(("p", "blockquote", "pre"), 2)
    | dict.fromkeys(_HEADING_TAGS, 3)
    | {"h1": 4}
)

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED_TAGS_PATTERN})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?""",
    re.IGNORECASE | re.DOTALL,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_SENTENCE_ENDS = tuple(".!?:;…。")


@dataclass(slots=True)
class TextBlock:
    """The text between two block-level tags, with its enclosing element and region hints.

    ``in_furniture`` is 2 in an explicit boilerplate region, 1 in an ambiguously named region, and 0 otherwise.
    """

    text: str
    words: int
    link_density: float
    element: str
    in_furniture: int = 0
    in_article: bool = False


@dataclass(slots=True)
class _Line:
    parts: list[str] = field(default_factory=list)
    linked_words: int = 0


class _Element(NamedTuple):
    """An open element, its nearest block-level tag (possibly its own), and any line buffer it ``interrupted``."""

    tag: str
    attributes: str
    role: Role | None
    container: str
    first_block: int
    interrupted: _Line | None


class _BlockParser:
    """Build blocks from text and tags, closing unclosed elements and ignoring unmatched end tags like a browser.

    Inline boilerplate, such as an ad in a ``span``, becomes a separate block without splitting the surrounding line.
    """

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.regions: dict[Role, list[tuple[int, int]]] = defaultdict(list)
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._roles: dict[tuple[str, str], Role | None] = {}
        self._line = _Line()
        self._in_link = False
        self._after_break = False

    def text(self, raw_text: str) -> None:
        self._line.parts.append(
            decoded := unescape(_OVERLONG_REFERENCE.sub("�", raw_text))
        )
        self._after_break = self._after_break and decoded.isspace()
        if self._in_link:
            self._line.linked_words += len(decoded.split())

    def tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "br" and not self._after_break:
            self._line.parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_LEVEL_TAGS or tag == "br":
            self._end_block()
        if self._open_tags[tag] and (
            is_end_tag or tag in _OPTIONAL_END_TAGS and self._container == tag
        ):
            self._close(tag)
        if not is_end_tag and tag not in _VOID_TAGS and tag != "br":
            self._start(tag, attributes)
        if tag == "a":
            self._in_link = not is_end_tag and "href" in parse_attributes(attributes)

    def finish(self) -> None:
        self._close(None)
        self._end_block()

    @property
    def _container(self) -> str:
        return self._open[-1].container if self._open else ""

    def _start(self, tag: str, attributes: str) -> None:
        if (tag, attributes) not in self._roles:
            self._roles[tag, attributes] = infer_role(tag, attributes)
        role = self._roles[tag, attributes]
        container = tag
        interrupted_line = None
        if tag not in _BLOCK_LEVEL_TAGS:
            # Inside code blocks, a class such as "comment" describes the code, not a page region.
            if (
                self._open_tags["pre"]
                or self._open_tags["code"]
                or role is Role.DOUBTFUL
            ):
                role = None
            if not (role or self._open_tags[tag] or tag == "code"):
                return
            container = self._container
            if role is Role.FURNITURE:
                interrupted_line, self._line = self._line, _Line()
        self._open.append(
            _Element(
                tag, attributes, role, container, len(self.blocks), interrupted_line
            )
        )
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        if self._line.parts:
            if words := "".join(self._line.parts).split():
                link_density = min(1.0, self._line.linked_words / len(words))
                self.blocks.append(
                    TextBlock(
                        " ".join(words), len(words), link_density, self._container
                    )
                )
                self._in_link = False
            self._line, self._after_break = _Line(), False

    def _close(self, tag: str | None) -> None:
        while self._open:
            element = self._open[-1]
            if element.interrupted or element.tag in _BLOCK_LEVEL_TAGS:
                self._end_block()
                self._line = element.interrupted or self._line
            self._open_tags[self._open.pop().tag] -= 1
            if element.role and element.first_block < len(self.blocks):
                role = Role.DOUBTFUL if self._is_anchor(element) else element.role
                self.regions[role].append((element.first_block, len(self.blocks)))
            if element.tag == tag:
                return

    def _is_anchor(self, element: _Element) -> bool:
        """Return whether the only boilerplate signal is an id matching the heading, as in documentation anchors."""
        heading = self.blocks[element.first_block]
        if (
            element.role not in (Role.FURNITURE, Role.HEADER)
            or heading.element not in _HEADING_TAGS
        ):
            return False
        attributes = parse_attributes(element.attributes)
        id_tokens = tokenize_name(attributes.pop("id", ""))
        other_attrs = " ".join(
            f'{name}="{value}"' for name, value in attributes.items()
        )
        return (
            id_tokens == tokenize_name(heading.text)
            and "comments" not in id_tokens
            and not infer_role(element.tag, other_attrs)
        )


def _build_coverage_mask(size: int, spans: list[tuple[int, int]]) -> list[bool]:
    deltas = [0] * (size + 1)
    for start, end in spans:
        deltas[start] += 1
        deltas[end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _mark_regions(
    blocks: list[TextBlock], regions: dict[Role, list[tuple[int, int]]]
) -> None:
    """Set ``in_furniture`` and ``in_article`` on the blocks in place.

    A region containing a title, paragraphs and most of the page's words is treated as a wrapper, not boilerplate.
    Within the main content, ``article`` elements take precedence if they contain its title or at least half its words.
    """
    cum_words, cum_titles, cum_paragraphs = (
        list(accumulate(map(count_fn, blocks), initial=0))
        for count_fn in (
            lambda b: b.words,
            lambda b: b.element == "h1",
            lambda b: b.element == "p",
        )
    )

    def is_wrapper(start: int, end: int) -> bool:
        has_title_and_body = (
            cum_titles[end] > cum_titles[start]
            and cum_paragraphs[end] > cum_paragraphs[start]
        )
        return (
            has_title_and_body
            and 2 * (cum_words[end] - cum_words[start]) > cum_words[-1]
        )

    boilerplate_roles = (Role.HEADER, Role.FURNITURE, Role.DOUBTFUL)
    spans = [regions[Role.ARTICLE], regions[Role.MAIN]]
    spans += (
        [span for span in regions[role] if not is_wrapper(*span)]
        for role in boilerplate_roles
    )
    article_blocks, main_blocks = [], []
    for block, in_article, in_main, in_header, in_boilerplate, in_ambiguous in zip(
        blocks, *(_build_coverage_mask(len(blocks), s) for s in spans)
    ):
        is_boilerplate = (
            in_boilerplate
            or in_header
            and not ((in_article or in_main) and block.element in _HEADING_TAGS)
        )
        block.in_furniture = 2 if is_boilerplate else int(in_ambiguous)
        if (in_article or in_main) and not is_boilerplate:
            (article_blocks if in_article else main_blocks).append(block)
    has_title = any(block.element == "h1" for block in article_blocks)
    use_article_only = has_title or sum(block.words for block in article_blocks) >= sum(
        block.words for block in main_blocks
    )
    content_blocks = (
        article_blocks if use_article_only else article_blocks + main_blocks
    )
    if content_blocks and not any(block.element == "h1" for block in content_blocks):
        content_blocks += [block for block in blocks if _is_title_candidate(block)][-1:]
    for block in content_blocks:
        block.in_article = True


def _is_title_candidate(block: TextBlock) -> bool:
    return block.element == "h1" and block.in_furniture < 2


def parse_blocks(html: str) -> list[TextBlock]:
    """Parse a page into ordered text blocks, decoding character references and collapsing whitespace.

    Accepts any string, including malformed HTML. A single ``<br>`` counts as whitespace; two in a row end a block.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if tag:
            parser.tag(tag.lower(), attributes, bool(slash))
    parser.text(html[position:])
    parser.finish()
    _mark_regions(parser.blocks, parser.regions)
    return parser.blocks


def compute_block_features(blocks: list[TextBlock]) -> list[tuple]:
    """Return one feature tuple per block, in ``FEATURES`` order.

    ``element_rank`` is 4 for a title, 3 for other headings, 2 for paragraphs, 1 for list items, and 0 otherwise.
    ``in_article`` is 1 inside the article, -1 outside it, and 0 if the page has no article markup.
    """
    padding = TextBlock("", 0, 0.0, "")
    non_article_value = -any(block.in_article for block in blocks)
    has_boilerplate_markup = any(block.in_furniture == 2 for block in blocks)
    title_index = next(
        (index for index, block in enumerate(blocks) if _is_title_candidate(block)), 0
    )
    return [
        (
            *(
                block.words,
                block.link_density,
                prev_block.words,
                prev_block.link_density,
                next_block.words,
                next_block.link_density,
            ),
            *(
                _ELEMENT_RANKS.get(block.element, 0),
                block.text.endswith(_SENTENCE_ENDS),
                index >= title_index,
            ),
            *(
                1 if block.in_article else non_article_value,
                block.in_furniture,
                has_boilerplate_markup,
            ),
        )
        for index, (prev_block, block, next_block) in enumerate(
            zip([padding, *blocks], blocks, [*blocks[1:], padding])
        )
    ]
