"""Test HTML extraction on hand-written pages and held-out layouts. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.extraction import Extractor, extract_main_text
from quotelake.llm.extraction.boosting import BoostedTrees
from quotelake.llm.extraction.dom import Forest
from quotelake.llm.extraction.extractor import decode, general_extractor
from quotelake.llm.extraction.layouts import generate_example_pages
from tests.builders import make_dataframe, read_rows
from tests.comparison import to_multiset, get_physical_plan
from tests.llm.corpora import with_conflicting_columns

TITLE = "The ferry returns"
FIRST_PARAGRAPH = "After nine winters in a shed, the old ferry crossed the lake again on Sunday morning."
SECOND_PARAGRAPH = (
    "Volunteers had replaced every plank, and the engine started at the second attempt."
)
READER_COMMENT = "I remember taking that boat to school, and I am sure it was much slower in those days."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/us'>About</a></ul>"

LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Lake Post</a></h1><p>News since long ago</p></header>
        <nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article><section id=comments><h2>Comments</h2>
        {f"<article><p>{READER_COMMENT}</p></article>" * 6}</section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>&copy; Lake Post</footer>""",
    "class names": f"""<div class=cookie-banner>We use cookies. <button>Fine</button></div>
        <div id=topNav>{NAV_LINKS_HTML}</div><div class="page with-sidebar">
        <div class=post-body>{ARTICLE_HTML}</div>
        <div class=sidebar><h3>About</h3><p>{READER_COMMENT}</p></div></div>
        <div class=comment-list><div class=comment><p>{READER_COMMENT}</p></div></div>
        <div class=site-footer>All rights reserved</div>""",
    "no names": f"<div class=a1>{NAV_LINKS_HTML}</div><div class=a2>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}Imprint</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Back</a></table>",
    "furniture inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class=ad-slot>Buy a boat today, and pay for it next summer.</div>
        <form><p>Get our weekly letter</p><input></form><p>{SECOND_PARAGRAPH}</p>
        <div style="display: none">{READER_COMMENT}</div><div class=share>{NAV_LINKS_HTML}</div>
        <div class=comments><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></article>""",
    "form around all": f"<form><input type=hidden><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "bare": f"<html><head><title>Lake Post</title><body>{ARTICLE_HTML}",
}


def extract_text_blocks(page):
    return [text for text in Forest.parse([page]).texts if text]


def pages(spark, rows):
    records = (dict(zip(("page_id", "html", "text"), row)) for row in rows)
    return make_dataframe(
        spark, records, "page_id long, url string, html string, text string"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(layout):
    assert general_extractor().extract([LAYOUTS[layout]]) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


def test_generalizes_to_held_out_layouts():
    held_out_pages, expected = zip(*generate_example_pages(400, seed=99))
    extracted = general_extractor().extract(held_out_pages)
    extracted_blocks, expected_blocks = (
        {
            (page_idx, block)
            for page_idx, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (extracted, expected)
    )
    assert len(extracted_blocks & expected_blocks) >= 0.98 * max(
        len(extracted_blocks), len(expected_blocks)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n <b>bo</b>ld<br>next</p>",
            ["a &lt; b é bold next"],
        ),
        (
            "<p><b>open<p>second</b> part<li>item<li>more",
            ["open", "second part", "item", "more"],
        ),
        (
            "<div>before<p>inside</p>after</div></div></p>end",
            ["before", "inside", "after", "end"],
        ),
        ("<script>x='<p>no</p>'</script><style>p{}</style>a<!-- <p>no -->b", ["ab"]),
        (
            "<![if x]>1 < 2<![bad[ y ]]><svg><text>no</text></svg><a href='cut",
            ["1 < 2"],
        ),
        ("<div><button>no<div>no</div></div>yes<br/>yes<!-- cut", ["yes yes"]),
        ("<td>one<br>line<br>\n<br>next", ["one line", "next"]),
    ],
)
def test_parses_malformed_html_like_a_browser(page, expected):
    assert extract_text_blocks(page) == expected


def test_decode_maximizes_score_without_selecting_orphan_nodes():
    forest = Forest.parse(["<div><p>a</p><p>b</p></div><ul><li>c</ul>"])
    masks = np.array(list(itertools.product([False, True], repeat=len(forest.parents))))
    valid_masks = masks[(masks <= masks[:, forest.parents]).all(axis=1)]
    for logits in np.random.default_rng(0).normal(size=(50, len(forest.parents))):
        assert (
            decode(forest, logits) == valid_masks[(valid_masks @ logits).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[2] > -0.5)
    trees = BoostedTrees.fit(
        features[:, :4000].copy(), labels[:4000], trees=30, depth=3, seed=0
    )
    assert (
        (trees.logits(features[:, 4000:].copy()) > 0) == labels[4000:]
    ).mean() > 0.96


def test_extractor_learns_site_specific_layout(spark):
    def make_page(page_id):
        expected_text = f"Recipe {page_id} " + "stir " * (page_id % 7)
        return (
            page_id,
            f"<article>{FIRST_PARAGRAPH}</article><aside>{expected_text}</aside>",
            expected_text.strip(),
        )

    extractor = Extractor.fit_pages(
        pages(spark, map(make_page, range(80))), max_pages=50
    )
    assert extractor.extract([make_page(500)[1]]) == [make_page(500)[2]]


def test_handles_null_empty_large_and_duplicate_pages(spark):
    paragraphs = [f"{FIRST_PARAGRAPH} {i}" for i in range(20_000)]
    rows = [
        (1, None, ""),
        (2, "", ""),
        *[(None, FIRST_PARAGRAPH, FIRST_PARAGRAPH)] * 2,
        (3, f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>", ""),
        (4, f"<article><p>{'<p>'.join(paragraphs)}</article>", "\n\n".join(paragraphs)),
        (5, "<div><span>" * 5000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [(*row[:2], "replaced") for row in rows])
    )
    assert to_multiset(
        extract_main_text(pages_df).select("page_id", "html", "text")
    ) == to_multiset(rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_pages_match_reference_without_shuffle(spark, sample_dir):
    def build_expected_row(row):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row["html"])[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return row["page_id"], row["url"], text, len(text)

    result = queries.page_texts(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        map(build_expected_row, read_rows(sample_dir, "pages"))
    )
    assert "Exchange" not in get_physical_plan(result)
