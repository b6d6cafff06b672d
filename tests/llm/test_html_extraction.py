"""Tests for main-content extraction from HTML. The pages defined here are synthetic."""

import html
import re
from itertools import count, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caretally.llm.dom import Forest
from caretally.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    derive_node_labels,
    extract_batch_texts,
    starter_extractor,
)
from caretally.llm.page_features import extract_features
from caretally.llm.queries import page_texts
from caretally.llm.starter_pages import generate_starter_pages
from caretally.llm.tree_model import (
    CONTENT,
    FRAME,
    STATES,
    TreeFeatures,
    TreeModel,
    Trees,
)
from tests.llm.corpora import make_docs_df
from tests.llm.site_pages import MENU, PAGES
from tests.support import values

FIRST = (
    "The council met on Tuesday and agreed, after a long debate, to mend the old bridge. "
    * 3
)
SECOND_PARAGRAPH = (
    "Work starts in May, and the road stays closed until the end of the summer holidays. "
    * 2
)
BOILERPLATE_TEXT = (
    "Some words of about the length of a remark that have nothing to do with the story."
)
ARTICLE_HTML = f"<h1>Bridge to be mended</h1><p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Bridge to be mended\n\n{FIRST.strip()}\n\n{SECOND_PARAGRAPH.strip()}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
COMMENT_HTML = f'<div class="comment"><b>Sam</b><p>{BOILERPLATE_TEXT * 4}</p></div>'

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}"
    f"</article></main><aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer>",
    "named boxes": f'<div id="topNav">{NAV_LINKS_HTML}</div><div class="cookie-note">{BOILERPLATE_TEXT}</div>'
    f'<div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div></div><div id="footer">{BOILERPLATE_TEXT}</div>',
    "unnamed boxes": f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{BOILERPLATE_TEXT}</div>'
    f'<div class="x3">{ARTICLE_HTML}</div><div class="x4"><p>{BOILERPLATE_TEXT}</p>{NAV_LINKS_HTML}</div><div>{BOILERPLATE_TEXT}</div>',
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div><h3>Views</h3>"
    + f"<div><b>Sam</b><p>{BOILERPLATE_TEXT * 3}</p></div>" * 6
    + "</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{BOILERPLATE_TEXT}<tr><td>&copy; Gazette</table>",
    "a flood of comments": f'<article>{ARTICLE_HTML}</article><div id="comments">{COMMENT_HTML * 500}</div>',
    "inserts": f"<article><header><h1>Bridge to be mended</h1></header><div class=ad>{BOILERPLATE_TEXT}</div>"
    f"<p>{FIRST}</p><aside>{BOILERPLATE_TEXT}</aside><form><p>{BOILERPLATE_TEXT}</p><input></form><p>{SECOND_PARAGRAPH}</p>"
    f'<p style="display: none">{BOILERPLATE_TEXT}</p><footer>{BOILERPLATE_TEXT}</footer>{COMMENT_HTML * 3}</article>',
    "all in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "misleading wrapper": f"<div class=layout-sidebar><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{BOILERPLATE_TEXT}</aside></div>",
    "roles": f"<div role=banner>{BOILERPLATE_TEXT}</div><div role=main>{ARTICLE_HTML}</div>"
    f"<div role=complementary><p>{BOILERPLATE_TEXT * 9}</p></div><div role=contentinfo>{BOILERPLATE_TEXT}</div>",
    "split story": f"<div class=story><h1>Bridge to be mended</h1><p>{FIRST}</p></div>"
    f"<div class=ad>{BOILERPLATE_TEXT}</div><div class=story><p>{SECOND_PARAGRAPH}</p></div>",
    "story in the body": f"<div id=nav>{NAV_LINKS_HTML}</div>{ARTICLE_HTML}<div id=footer>{BOILERPLATE_TEXT}</div>",
    "no layout": ARTICLE_HTML,
}


def extract_page_text(page):
    return extract_batch_texts([page], starter_extractor())[0][0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = '<head><title>Gazette</title><script>var a = "</p><p>x";</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page) == ARTICLE_TEXT


def test_drops_boilerplate_only_page_but_keeps_short_content():
    template = f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{BOILERPLATE_TEXT}</div>{{}}<footer>{BOILERPLATE_TEXT}</footer>"
    assert extract_page_text(template.format("")) == ""
    assert (
        extract_page_text(template.format("<article><h1>No.</h1><p>No.</article>"))
        == "No.\n\nNo."
    )
    assert extract_page_text("just text") == "just text"


def test_decodes_entities_and_normalizes_blocks():
    page = (
        f"<article>{ARTICLE_HTML}<H2>Fish &amp; chips&#33;</H2><p>\n un<b>closed<br>tags &lt;p&gt; 1 < 2"
        '<p>see <a href="x" title="a > b">this</a><button>Like</button>,&nbsp; <!-- <p>no -->now'
        "<ul><li>one point<li>another point</ul>"
    )
    extra_blocks = ["Fish & chips!", "unclosed tags <p> 1 < 2", "see this, now"]
    extra_blocks += ["one point", "another point"]
    assert extract_page_text(page) == "\n\n".join([ARTICLE_TEXT, *extra_blocks])


def make_article_page(before="", within=""):
    article = ARTICLE_HTML.replace(
        f"<p>{SECOND_PARAGRAPH}", f"{within}<p>{SECOND_PARAGRAPH}"
    )
    return f"<body>{before}<nav>{NAV_LINKS_HTML}</nav><article>{article}</article><footer>{BOILERPLATE_TEXT}</footer>"


def expected_article_text(*blocks):
    title, first, second = ARTICLE_TEXT.split("\n\n")
    return "\n\n".join([title, first, *blocks, second])


@pytest.mark.parametrize(
    "markup",
    [
        '<header><svg><path d="M0"></header>',
        "<svg><text>logo",
        '<div><video src="a.mp4"></div>',
        '<video src="a.mp4">',
        "<video><source src=a><p>Your browser is too old.</p></video>",
        "<script src=/js/>var x</script>",
        '<script src="a.js"/>',
        "<iframe src=a>",
        "<svg><svg><text>inner</text></svg><svg/><text>outer</text></svg>",
        "<svg><foreignObject><p>label</p></foreignObject><title/></svg>",
        "<template><template><p>inner</p></template><p>outer</p></template>",
    ],
)
def test_skips_non_text_elements_without_losing_surrounding_content(markup):
    assert extract_page_text(make_article_page(before=markup)) == ARTICLE_TEXT
    assert extract_page_text(make_article_page(within=markup)) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "name",
    "scandinavia shareholders discussion related-work results response cookie-dough".split(),
)
def test_keeps_section_regardless_of_anchor_id(name):
    section = (
        f'<section id="{name}"><h2>Part two</h2><p>{BOILERPLATE_TEXT}</p></section>'
    )
    heading = f'<h2 id="{name}">Part two</h2><p>{BOILERPLATE_TEXT}</p>'
    for markup in (section, heading):
        assert extract_page_text(
            make_article_page(within=markup)
        ) == expected_article_text("Part two", BOILERPLATE_TEXT)


@pytest.mark.parametrize("name", ["id=comments", "id=discussion", "class=commentlist"])
def test_removes_comment_section(name):
    page = f"<article>{ARTICLE_HTML}<section {name}><h3>Views</h3>{COMMENT_HTML * 3}</section></article>"
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("markup", "block"),
    [
        (
            '<p>closed at <span class="share-price">$4</span> on Monday',
            "closed at $4 on Monday",
        ),
        (
            '<p>closed <span class="share-button">Share</span> on Monday',
            "closed on Monday",
        ),
        ("<p>one <x-term>two</x-term> three</p>", "one two three"),
        ("<p><x-term>one</x-term> <o:p/><math><mi>x</mi></math></p>", "one x"),
        (
            "<p>see <a href=x><svg><use href=y></a> this <svg><g/></svg>one",
            "see this one",
        ),
        (f"<p>&#{'0' * 5000}65;&#x{'0' * 200}42; &#{'9' * 5000};", "AB \ufffd"),
    ],
    ids=range(6),
)
def test_inline_markup_does_not_split_sentences(markup, block):
    assert extract_page_text(make_article_page(within=markup)) == expected_article_text(
        block
    )


@pytest.mark.parametrize("depth", [3, 31, 33, 1000])
def test_handles_nested_wrappers_and_unclosed_tags_at_any_depth(depth):
    assert (
        extract_page_text("<div>" * depth + make_article_page() + "</div>" * depth)
        == ARTICLE_TEXT
    )
    unclosed_html = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}{f'<div>{BOILERPLATE_TEXT}' * depth}</article>"
    assert extract_page_text(unclosed_html) == "\n\n".join(
        [ARTICLE_TEXT, *[BOILERPLATE_TEXT] * depth]
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    trees = Trees(parents, np.array([0, 1, 2, 2, 1, 0, 1]))
    features = TreeFeatures(trees, rng.integers(0, 5, (7, 2)), rng.random(7))
    model = TreeModel(rng.normal(size=(5, 4, 3)))
    transitions, unary_scores = model.potentials(features)
    nodes, expected = np.arange(7), np.zeros((7, 3))
    for states in map(np.array, product(STATES, repeat=7)):
        parent_states = np.where(parents < 0, FRAME, states[parents])
        factors = transitions[nodes, parent_states, states] * np.exp(
            unary_scores[nodes, states]
        )
        expected[nodes, states] += factors.prod()
    np.testing.assert_allclose(model.marginals(features), expected / expected[0].sum())


def test_node_label_accuracy_on_held_out_layouts():
    forest = Forest.parse(generate_starter_pages(300, seed=1))
    features = extract_features(forest)
    predicted = starter_extractor().marginals(features)[:, CONTENT] > 0.5
    is_correct = predicted == (derive_node_labels(forest, features) == CONTENT)
    assert np.average(is_correct, weights=features.text_shares) > 0.97


def test_common_site_layouts_keep_all_content_and_rarely_leak_boilerplate():
    block_ids, mismatched_sites = count(), []
    for site, layout in PAGES.items():
        page = re.sub(
            r"{(keep|drop)}",
            lambda match: f"{match[1]}{next(block_ids)} {BOILERPLATE_TEXT}",
            layout,
        )
        blocks = extract_page_text(page.format(menu=MENU)).split("\n\n")
        expected_blocks = [
            f"{name} {BOILERPLATE_TEXT}" for name in re.findall(r"keep\d+", page)
        ]
        assert set(expected_blocks) <= set(blocks), site
        mismatched_sites += [site] * (blocks != expected_blocks)
    assert len(mismatched_sites) <= 1


def test_fit_extractor_learns_custom_content_labels(spark):
    page = f'<article>{ARTICLE_HTML}</article><footer data-label="content">{BOILERPLATE_TEXT}</footer>'
    model = fit_extractor(make_docs_df(spark, [(1, page)] * 20 + [(2, None)], "html"))
    assert extract_batch_texts([page], model)[0] == [BOILERPLATE_TEXT]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def parse_article(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        normalized = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, normalized))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], page["url"], parse_article(page["html"])) for page in pages
    )
    assert values(page_texts(spark, sample_dir), "page_id", "url", "text") == expected


def test_returns_one_row_per_edge_case_page(spark):
    malformed_pages = ["<", "<![if x]><a b='", "<script>open", "<!--"]
    malformed_pages += ["</p></div>&#" + "9" * 5000, "<p" * 9999]
    rows = [
        (1, None),
        (2, ""),
        (3, "<div>" * 3000 + ARTICLE_HTML),
        (4, "<article>" + ARTICLE_HTML + "<p>Yes.</p>" * 20_000),
        *[(None, ARTICLE_HTML)] * 2,
        *[(5, page) for page in malformed_pages],
    ]
    pages_df = make_docs_df(spark, rows, "html", "page_id").withColumn(
        "url", F.col("lang")
    )
    actual = values(extract_main_text(pages_df, starter_extractor()), "page_id", "text")
    assert actual[:5] == [(None, ARTICLE_TEXT)] * 2 + [
        (1, ""),
        (2, ""),
        (3, ARTICLE_TEXT),
    ]
    assert actual[5] == (4, ARTICLE_TEXT + "\n\nYes." * 20_000)
    assert len(actual) == len(rows)
    assert extract_main_text(pages_df.limit(0), starter_extractor()).count() == 0
