import math
import random
import re
import time
from collections import Counter
from html import unescape

import pytest
from pyspark.sql.functions import col, lit

from muletrace.llm import queries
from muletrace.llm.corpus import Corpus
from muletrace.llm.html_blocks import (
    FEATURES,
    TEXT_FEATURES,
    compute_block_features,
    parse_blocks,
)
from muletrace.llm.html_extraction import (
    BlockClassifier,
    extract_block_features,
    extract_content,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.support import table

# Synthetic page templates. {article} is the main content; {menu}, {short} and {long} are boilerplate.
SEMANTIC_LAYOUTS = [
    """<header><h1>{short}</h1><nav>{menu}</nav></header><main><article>{article}<footer>{short}</footer></article>
    <section id="comments"><h2>{short}</h2><article><p>{long}</p></article></section></main>
    <aside><p>{long}</p></aside>""",
    """<body class="has-sidebar"><div class="cookie-notice"><p>{long}</p><button>OK</button></div>
    <div id=menu>{menu}</div><div class="post-content">{article}<div class="adSlot">{long}</div></div>
    <div class="comment"><p>{long}</p></div>
    <form><label>{short}</label><textarea>{long}</textarea></form><div class='site-footer'>{short}</div>""",
    """<form id="page"><div role="navigation">{menu}</div><div>{article}</div><div hidden>{long}</div>
    <div class="sidebar">{long}</div></form>""",
    """<div>{menu}</div><div><p>{long}</p></div><ARTICLE>{article}<ul>{menu}</ul></ARTICLE><div><p>{long}</p></div>""",
    """<div id="content"><div>{short}</div><article>{article}</article><div><p>{long}</p></div></div>""",
]
NON_SEMANTIC_LAYOUTS = [
    "<div>{menu}</div><div>{short}</div><div>{article}</div><div>{menu}</div><div>{short}</div>",
    "<table><tr><td>{short}<td>{menu}<tr><td>{article}<tr><td>{menu}<td>{short}</table>",
]


def page(rng: random.Random, layout: str) -> tuple[str, list[str]]:
    blocks = [
        generate_prose(rng, rng.randint(3, 10)),
        *(generate_prose(rng, rng.choice([2, 9, 25, 60, 110])) for _ in range(6)),
    ]
    blocks.insert(1, generate_prose(rng, 150))
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    menu = "".join(
        f"<li><a href='/{n}'>{generate_prose(rng, rng.randint(1, 3))}</a></li>"
        for n in range(5)
    )
    return (
        layout.format(
            article=article,
            menu=menu,
            short=generate_prose(rng, 6),
            long=generate_prose(rng, 50),
        ),
        blocks,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.built_in(spark)


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a &amp;lt;\n\t b&#233;&nbsp;<b>c</b>d<p>1 < 2 &lt;p&gt;",
            ["a &lt; bé cd", "1 < 2 <p>"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>no</p> --><STYLE>p{}</STYLE>yes",
            ["yes"],
        ),
        (
            "<div title='a > b'>one<br>line<br> <br>two</span></div></div>end<script>x",
            ["one line", "two", "end"],
        ),
        pytest.param(
            "&#" + "9" * 5000 + "; &#xD800;",
            ["\ufffd \ufffd"],
            id="impossible references",
        ),
        ("<p>icon<svg/> stays<img alt=x></p><p>cut <a href='", ["icon stays", "cut"]),
    ],
)
def test_parsing_matches_browser_behaviour(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_block_features_include_adjacent_blocks():
    features = compute_block_features(
        parse_blocks("<li><a href=x>a b</a><p>c <a href=y>d</a> e f<p><a name=z>g</a>")
    )
    assert [row[:6] for row in features] == [
        (2, 1, 0, 0, 4, 0.25),
        (4, 0.25, 2, 1, 1, 0),
        (1, 0, 4, 0.25, 0, 0),
    ]


@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
def test_extracts_exact_article_from_semantic_layouts(classifier, layout):
    rng = random.Random(16)
    for html, blocks in (page(rng, layout) for _ in range(30)):
        assert extract_content(classifier.tree, html) == "\n".join(blocks)


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS)
def test_high_precision_and_recall_on_non_semantic_layouts(classifier, layout):
    rng = random.Random(17)
    num_correct = 0
    num_extracted = 0
    num_expected = 0
    for html, blocks in (page(rng, layout) for _ in range(100)):
        lines = extract_content(classifier.tree, html).split("\n")
        num_correct = num_correct + len(set(lines) & set(blocks))
        num_extracted = num_extracted + len(lines)
        num_expected = num_expected + len(blocks)
    assert num_correct > 0.95 * num_extracted and num_correct > 0.95 * num_expected


@pytest.mark.parametrize(
    "unit", ["<div class=ad>x", "</b></div>", "<", "<a x='", "<svg ", "<p>word "]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_blocks(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_includes_title_preceding_article_body(classifier):
    html = "<div>Site name</div><h1>The title</h1><div class='post-body'><p>Some text.</p></div><div>Small print</div>"
    assert extract_content(classifier.tree, html) == "The title\nSome text."


ARTICLE_PARTS = [
    *(
        (
            f'<section id="{name}"><h2>{heading}</h2><p>It is kept.</p></section>',
            f"{heading}\nIt is kept.",
        )
        for name, heading in {
            "discussion": "Discussion",
            "related-work": "2 Related work",
            "side-effects": "Side effects",
            "binary-search": "How to halve",
            "cookies": "Cookies",
        }.items()
    ),
    (
        '<p title="the hidden cost" data-id="ad" style="overflow: hidden">It is shown.</p>',
        "It is shown.",
    ),
    ('<h2><a href="#m">Our method</a></h2>', "Our method"),
    (
        '<p>See <a href="/r">the full annual report</a>.</p>',
        "See the full annual report.",
    ),
    (
        '<p>One <ins class="advert">Buy now</ins>whole <span class="ad">Sale</span> line.</p>',
        "One whole line.",
    ),
    ("<p>No <span hidden>secret <span>nested</span> words</span>gap.</p>", "No gap."),
    (
        "<p>Let <math><mi>x</mi></math> be <label>a</label> <my-term>number</my-term>.</p>",
        "Let x be a number.",
    ),
    ('<pre><code>x = 1 <span class="comment"># why</span></code></pre>', "x = 1 # why"),
    ("<ad-slot><div>Cheap flights to everywhere.</div></ad-slot><p>On.</p>", "On."),
    (
        '<section id="comments"><h2>Comments</h2><p>What a fine piece this is.</p></section><p>On.</p>',
        "On.",
    ),
    (
        '<div id="related"><li><a href=a>One more story</a><li><a href=b>And another story</a></div><p>On.</p>',
        "On.",
    ),
]


@pytest.mark.parametrize("markup, text", ARTICLE_PARTS)
def test_removes_only_boilerplate_from_article(classifier, markup, text):
    for num_words in (4, 30, 120):
        paragraph = generate_prose(random.Random(num_words), num_words)
        html = f"<article><h1>The title</h1><p>{paragraph}</p>{markup}<p>{paragraph}</p></article>"
        assert (
            extract_content(classifier.tree, html)
            == f"The title\n{paragraph}\n{text}\n{paragraph}"
        )


def test_reachable_leaves_agree_for_unambiguous_features(classifier):
    def collect_predictions(node, **feature_bounds: tuple) -> set[bool]:
        if isinstance(node, bool):
            return {node}
        low, high = feature_bounds.get(FEATURES[node.feature], (-math.inf, math.inf))
        branches = [node.at_most] * (low <= node.threshold) + [node.above] * (
            high > node.threshold
        )
        return set().union(
            *(collect_predictions(branch, **feature_bounds) for branch in branches)
        )

    assert collect_predictions(
        classifier.tree, in_article=(1, 1), in_furniture=(0, 1), link_density=(0, 0.5)
    ) == {True}
    assert collect_predictions(
        classifier.tree, in_article=(-1, 0), in_furniture=(2, 2)
    ) == {False}


def test_classifier_fit_on_empty_data_keeps_all_blocks(spark):
    empty_df = extract_block_features(
        table(spark, "page_id long, html string")
    ).withColumn("label", lit(1))
    assert (
        extract_content(BlockClassifier.fit(empty_df).tree, "<nav>menu</nav><p>text")
        == "menu\ntext"
    )


def test_main_text_handles_edge_case_pages(spark, classifier):
    long_text = generate_prose(random.Random(18), 300_000)
    htmls = [
        *EDGE_CASE_TEXTS[:3],
        "<nav>menu only</nav>",
        *[f"<article><p>{long_text}</article>"] * 2,
    ]
    pages_df = with_clashing_columns(table(spark, "html string", *zip(htmls)))
    assert [
        row[0] for row in pages_df.select(classifier.main_text("html")).collect()
    ] == ["", "", "", "", long_text, long_text]
    assert pages_df.limit(0).select(classifier.main_text("html")).isEmpty()


def test_classifier_learns_custom_labels(spark):
    rng = random.Random(19)
    htmls = [page(rng, NON_SEMANTIC_LAYOUTS[0])[0] for _ in range(9)]
    pages_df = table(
        spark, "page_id long, html string", *enumerate(htmls), (None, None)
    )
    link_classifier = BlockClassifier.fit(
        extract_block_features(pages_df).withColumn("label", col("link_density") > 0.5)
    )
    assert (
        extract_content(
            link_classifier.tree, "<p>plain words</p><p><a href=x>a link</a></p>"
        )
        == "a link"
    )


def expected_article_lines(html: str) -> list[str]:
    parts = re.split(
        "<[^>]+>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    return [" ".join(unescape(part).split()) for part in parts if part.strip()]


def test_main_texts_query_returns_article_text(spark, large_sample_dir):
    rows_by_id = {
        row.page_id: row
        for row in queries.main_texts(spark, large_sample_dir).collect()
    }
    for page_id, url, html in Corpus(spark, large_sample_dir).pages.collect():
        text = "\n".join(expected_article_lines(html))
        assert rows_by_id[page_id] == (page_id, url, text, len(text))


def test_high_precision_and_recall_with_text_features_only(spark, sample_dir):
    tree = BlockClassifier.built_in(spark, TEXT_FEATURES).tree
    num_correct = 0
    num_extracted = 0
    num_expected = 0
    for (html,) in Corpus(spark, sample_dir).pages.select("html").collect():
        actual = Counter(extract_content(tree, html).split("\n"))
        expected = Counter(expected_article_lines(html))
        num_correct = num_correct + (actual & expected).total()
        num_extracted = num_extracted + actual.total()
        num_expected = num_expected + expected.total()
    assert num_correct >= 0.95 * num_extracted and num_correct >= 0.95 * num_expected
