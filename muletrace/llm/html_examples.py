"""A small synthetic training set for the built-in block classifier.

Hand-written, hand-labelled fragments of typical markup are assembled into pages and run through the same parser as
real pages. Pages have semantic markup for all, some or none of their regions, and some ids and classes are misleading,
so the classifier cannot rely on markup hints alone.
"""

from __future__ import annotations

import random
import re

from muletrace.llm.html_blocks import compute_block_features, parse_blocks

# Fragment syntax: {+40} expands to about 40 content words, {-40} to about 40 boilerplate words, and [...] to a link.
_TITLES = ("<h1>{+8}</h1>",) * 5 + (
    "<h1>{+3}.</h1>",
    "<h1>[{+7}]</h1>",
    "<h1>{+1}</h1>",
    "",
)
_PARAGRAPHS = (
    "<p>{+70}.</p>",
    "<p>{+35}.</p><p>{+3}.</p>",
    "<p>{+150}.</p>",
    "<p>{+12}.</p>",
    "<p>{+6}</p>",
    "<p>{+30} [{+3}] {+20}.</p>",
    "<p>{+9} [{+2}] {+4} [{+3}] {+8}</p>",
    "<h2>{+4}</h2><p>{+50}.</p>",
    "<blockquote>{+25}.</blockquote>",
    "<pre>{+14}</pre>",
    "<p>{+8}:</p><ul><li>{+6}<li>{+11}.<li>{+4} [{+2}] {+5}</ul>",
    "<div>{+80}.</div>",
)
# Content that is only distinguishable from boilerplate inside article markup.
_ATYPICAL_CONTENT = (
    "<h2>[{+4}]</h2><p>{+40}.</p>",
    "<h3>[{+2}]</h3><p>{+5}.</p>",
    "<p>{+1} [{+6}].</p>",
    "<p>[{+5}] {+1}</p>",
    "<p>[{+8}].</p>",
    "<p>[{+4}]</p>",
    "<ol><li>[{+5}] {+4}.<li>[{+3}] {+6}<li>{+2} [{+6}].</ol>",
    "<table><tr><th>{+1}<th>{+2}<tr><td>{+1}<td>{+7}<tr><td>[{+2}]<td>{+1}</table>",
    "<figure><figcaption>{+9}</figcaption></figure>",
    "<dl><dt>{+1}<dd>{+15}.</dl>",
    "<div>{+3}</div>",
    "<div>{+9}</div><div>{+12}.</div>",
    "<h3>{+2}</h3>",
)
# Content sections whose id or class looks like boilerplate.
_MISLEADING_CONTENT = (
    "<section id='search-strategy'><h2>{+2}</h2><p>{+60}.</p><p>{+20} [{+2}].</p></section>",
    "<div id='social'><h3>{+1}</h3><p>{+8}.</p><ul><li>{+3}<li>{+9}.</ul></div>",
    "<section class='market-share'><p>{+45}.</p><table><tr><td>{+1}<td>{+2}</table></section>",
    "<h2 id='foot-care'>[{+2}]</h2><p id='reply'>{+4}</p>",
    "<div id='cookie-dough'><p>{+2} [{+4}].</p><pre>{+10}</pre>{+20}.</div>",
)
# Each boilerplate category is a pair of (opening tag variants, inner HTML fragments).
_MENU = (
    (
        "nav",
        "div role=navigation",
        "div id=main-menu",
        "div class=breadcrumbs",
        "header",
    ),
    (
        "<li>[{-1}]<li>[{-2}]<li>[{-1}]<li>[{-1}]",
        "[{-1}] [{-2}] [{-1}] [{-1}]",
        "<p>[{-1}] {-1} [{-2}] [{-2}]</p>",
    ),
)
_FINE_PRINT = (
    ("footer", "div class=site-footer", "div class=ad", "header", "div id=top-banner"),
    ("{-9}", "{-12}.", "{-3}", "{-7} [{-2}]", "<div>{-5}</div>[{-1}] [{-2}]"),
)
_TEASERS = (
    (
        "aside",
        "div class=related-posts",
        "div id=related",
        "div class=more-on-social",
        "div class=share",
    ),
    (
        "<ul><li>[{-7}]<li>[{-9}]<li>[{-5}]</ul>",
        "<ul><li>[{-1}]<li>[{-2}?]<li>[{-1}]<li>[{-3}!]</ul>",
    ),
)
_RELATED_LINKS = (
    ("div id=related", "aside", "nav"),
    (
        "<h3>{-2}</h3><li>[{-6}]<li>[{-8}].<li>[{-6}]",
        "<h3>[{-6}]</h3><h3>[{-8}]</h3>",
        "<p>[{-2}]<p>[{-5}.]<p>[{-1}]",
    ),
)
# Boilerplate that resembles content. Only used on pages where the markup distinguishes the two.
_PROSE_BOILERPLATE = (
    (
        "section id=comments",
        "div class=cookie-notice",
        "aside",
        "form",
        "div hidden",
        "div class='adSlot wide'",
    ),
    (
        "<h2>{-2}</h2><p>{-45}.<p>{-10}.",
        "<p>{-35} [{-2}].</p>",
        "<div>[{-2}] {-3}</div>{-70}.",
        "<p>[{-3}]</p>",
    ),
)
_MASTHEAD = (
    ("div id=masthead", "div role=banner", "aside"),
    ("<h1>{-5}</h1>", "<h1>[{-2}]</h1><p>{-6}</p>", "<h1>[{-7}]</h1><p>{-30}.</p>"),
)
_OTHER_STORIES = (
    ("div",),
    tuple(fragment.replace("+", "-") for fragment in _PARAGRAPHS + _ATYPICAL_CONTENT),
)
_INLINE_ADVERTS = (
    "<p>{+20} <span class=ad>{-5}</span> {+9}.</p>",
    "<ins class=advert>{-12}.</ins>",
)
_ARTICLE_TAGS = ("article", "article", "main", "div class=post-content")

_NUM_PAGES = 400


def _wrap_in_tag(opening_tag: str, content: str) -> str:
    return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"


def _generate_page_template(
    rng: random.Random, names_article: bool, names_furniture: bool
) -> str:
    def sample_boilerplate(categories: list[tuple], count: int) -> list[str]:
        sampled = rng.choices(categories, k=count)
        return [
            _wrap_in_tag(
                rng.choice(tags) if names_furniture else "div", rng.choice(fragments)
            )
            for tags, fragments in sampled
        ]

    body = rng.choices(_PARAGRAPHS, k=rng.choice([1, 2, 5, 8])) + rng.sample(
        _MISLEADING_CONTENT, rng.randrange(2)
    )
    body += sample_boilerplate(
        [_TEASERS, *[_PROSE_BOILERPLATE, _FINE_PRINT] * names_furniture],
        rng.randrange(2),
    )
    body += rng.sample(_ATYPICAL_CONTENT, rng.randrange(4) * names_article)
    body += rng.sample(_INLINE_ADVERTS, rng.randrange(2) * names_furniture)
    rng.shuffle(body)
    body.insert(names_article and rng.random() < 0.4, rng.choice(_TITLES))
    article = _wrap_in_tag(
        rng.choice(_ARTICLE_TAGS) if names_article else "div", "".join(body)
    )
    outer_categories = [
        _MENU,
        _FINE_PRINT,
        _FINE_PRINT,
        _RELATED_LINKS,
        *[_PROSE_BOILERPLATE] * (names_article + names_furniture),
    ]
    outer_categories += [_MASTHEAD] * names_furniture + [
        _OTHER_STORIES
    ] * 3 * names_article
    return "".join(
        [
            *sample_boilerplate(outer_categories, rng.randrange(4)),
            article,
            *sample_boilerplate(outer_categories, rng.randrange(4)),
        ]
    )


def generate_labelled_blocks() -> list[tuple[float, ...]]:
    """Generate deterministic training rows: the block features followed by the label (1 for content)."""
    rows, rng = [], random.Random(0)

    def expand_placeholder(placeholder: re.Match) -> str:
        return " ".join(
            placeholder[1] * max(1, round(int(placeholder[2]) * rng.uniform(0.4, 1.6)))
        )

    for page_index in range(_NUM_PAGES):
        template = _generate_page_template(
            rng, names_article=page_index % 2 == 0, names_furniture=page_index % 4 < 2
        )
        blocks = parse_blocks(
            re.sub(r"{([-+])(\d+)}", expand_placeholder, template)
            .replace("[", "<a href=#>")
            .replace("]", "</a>")
        )
        rows += (
            tuple(map(float, (*row, block.text[0] == "+")))
            for row, block in zip(compute_block_features(blocks), blocks)
        )
    return rows
