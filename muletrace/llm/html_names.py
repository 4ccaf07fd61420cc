"""Infer the roles of page regions from HTML tags and attributes. The roles are heuristic and can be wrong."""

from __future__ import annotations

import re
from enum import Enum, auto


class Role(Enum):
    """The role implied by an element's markup. ``FURNITURE`` denotes boilerplate."""

    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    # Ambiguous: the name contains a boilerplate keyword but may describe a content topic, such as "side-effects".
    DOUBTFUL = auto()


# Semantic HTML tags and ARIA roles that identify boilerplate.
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog search".split())
_BOILERPLATE_ROLES = set(
    "navigation banner complementary contentinfo dialog alertdialog search form menu".split()
)

# Common class and id keywords: boilerplate, ambiguous, generic position or container, and article. The ambiguous
# keywords are also ordinary content topics, so they are only a weak signal in an id.
_BOILERPLATE_WORDS = re.compile(
    r"ads?|adsense|adsbygoogle|adv|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|"
    r"gdpr|header|masthead|menu\w*|modal|nav|navbar|navigation|newsletter|pagination|popup|promo|sidebar|sponsored|"
    r"subscribe|toolbar|topbar|widgets?"
)
_AMBIGUOUS_WORDS = re.compile(
    r"dialog|discussion|foot|notice|promotions?|related|repl(y|ies)|respond|search|share|sharing|side|social|sponsors?"
)
_CONTAINER_WORDS = set(
    "area article articles bar block body bottom box btn button buttons col column container content entry form global "
    "icons inline inner item items left link links list main media mobile module outer page panel post posts primary "
    "reader right secondary section signup site slot sticky stories text thread title tools top unit user wrap "
    "wrapper".split()
)
_ARTICLE_WORDS = re.compile(r"article\w*|content|entry|main|post|story")
_LAYOUT_NAME = re.compile(r"(?:has|no|with|without|tag|category)[-_]")

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict. Duplicate names keep their first value, as in a browser."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


def tokenize_name(name: str) -> list[str]:
    """Split a name such as ``ad-slot_2`` or ``adSlot`` into lowercase word tokens."""
    return [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]


def _infer_role_from_name(name: str, is_id: bool) -> Role | None:
    tokens = set() if _LAYOUT_NAME.match(name) else set(tokenize_name(name))
    strong_matches, weak_matches = (
        set(filter(pattern.fullmatch, tokens))
        for pattern in (_BOILERPLATE_WORDS, _AMBIGUOUS_WORDS)
    )
    if not strong_matches and not weak_matches:
        return Role.MAIN if any(map(_ARTICLE_WORDS.fullmatch, tokens)) else None
    only_keywords = tokens <= strong_matches | weak_matches | _CONTAINER_WORDS
    is_unambiguous = (
        only_keywords and (strong_matches or len(tokens) > 1)
        if is_id
        else only_keywords or strong_matches
    )
    if not is_unambiguous:
        return Role.DOUBTFUL
    return (
        Role.HEADER if strong_matches | weak_matches == {"header"} else Role.FURNITURE
    )


def infer_role(tag: str, raw_attributes: str) -> Role | None:
    """Infer an element's role from its tag and ``raw_attributes``. Hidden elements count as boilerplate."""
    if tag in ("html", "body"):
        return None
    attributes = parse_attributes(raw_attributes)
    aria_role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if (
        is_hidden
        or attributes.get("aria-hidden") == "true"
        or tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
    ):
        return Role.FURNITURE
    names = [
        tag,
        aria_role,
        *attributes.get("class", "").split(),
        attributes.get("itemprop"),
    ]
    roles = {_infer_role_from_name(name, is_id=False) for name in names if name}
    if "id" in attributes:
        roles.add(_infer_role_from_name(attributes["id"], is_id=True))
    if "article" in (tag, aria_role):
        roles.add(Role.ARTICLE)
    precedence = (Role.FURNITURE, Role.HEADER, Role.ARTICLE, Role.DOUBTFUL, Role.MAIN)
    return next((role for role in precedence if role in roles), None)
