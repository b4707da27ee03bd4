"""Tests for main-text extraction from synthetic HTML pages with different layouts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapledger.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    learn_weights,
)
from tests.llm.corpus import LONG_TEXT, make_df, generate_prose

STORY = generate_prose(random.Random(1), 40)
ASIDE = generate_prose(random.Random(2), 60)
ARTICLE = f"<h1>Hi</h1><p>{STORY}</p><p>Fish &amp; ch<b>ips</b>&#33;\n &lt;p&gt;<br>{STORY}<p>Bye."
EXPECTED = f"Hi\n{STORY}\nFish & chips! <p>\n{STORY}\nBye."
HEAD = "<!DOCTYPE html><head><title>No</title><script>a='</p><p>no'</script><style>p{}</style>"
MENU = "<ul><li><a href='/a>b'>Home</a><li><a href=/b>About us</a></ul>"

LAYOUTS = {
    "semantic": f"{HEAD}<nav>{MENU}</nav><article>{ARTICLE}</article><footer>{ASIDE}</footer>",
    "cut short": f"{HEAD}<!-- <p>{ASIDE} --><div class=ad>{ASIDE}</div><ARTICLE>{ARTICLE}<a href='",
    "classes": f"<div id=siteHeader><h1>Site</h1></div><div class='cookie-bar'>{ASIDE}</div>"
    f"<div class='post has-comments tag-social'>{ARTICLE}</div>"
    f"<div class=comments><p class=content>{ASIDE}</div>",
    "no hints": f"<div>{MENU}</div><div>Sign in</div><div>{ARTICLE}</div><div>{MENU}(c) us</div>",
    "table": f"<table><tr><td>{MENU}</td><td>{ARTICLE}</td></tr><tr><td>Imprint</td></tr></table>",
    "wrapped": f"<form><div class=with-sidebar><main>{ARTICLE}</main><aside>{ASIDE}</aside></div>",
    "comments": f"<main><article>{ARTICLE}<section id=comments><article>{ASIDE}</article></section>"
    f"</article><p>{ASIDE}</main>",
    "generated names": f"<div class=x0><div class=x1><p>{ASIDE}</div><div class=x2>{ARTICLE}</div>"
    f"<div class=x3><div class=x4><b>Reader</b><p>{ASIDE}</div></div></div>",
    "in parts": "<div class=x1>"
    + ARTICLE.replace("</p>", "</p></div><div class=x1>")
    + f"</div><div class=x2><p>{ASIDE}</div>",
    "headline above": ARTICLE.replace("</h1>", "</h1>\n<div class=entry-content>")
    + f"</div><p>{ASIDE}",
    "icons": "<article>"
    + ARTICLE.replace("Fish", "<iframe/>Fi<svg><path/></svg>sh<button>Go</button>"),
    "interrupted": "<article>"
    + ARTICLE.replace(
        "</p>", f"</p><div class='ad slot'>{ASIDE}</div><p hidden>{ASIDE}</p>"
    ).replace(
        "<h1>Hi</h1>", "<header><h1>Hi</h1></header><form><label>Mail</label></form>"
    ),
}


@pytest.fixture(scope="module", params=["learned", "untrained"])
def weights(request, spark):
    pages = [
        (LAYOUTS["semantic"] + str(n),)
        for n in range(30 * (request.param == "learned"))
    ]
    return learn_weights(make_df(spark, pages, "html string"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(weights, layout):
    assert weights.main_text(LAYOUTS[layout]) == EXPECTED


def test_learns_table_cell_layout_from_manual_labels(spark):
    rng = random.Random(3)
    articles = [[generate_prose(rng, 4) for _ in range(9)] for _ in range(40)]
    rows = [
        (f"{MENU}<tr><td>" + "</td></tr><tr><td>".join(lines), "\n".join(lines))
        for lines in articles
    ]
    pages, (holdout_html, expected) = (
        make_df(spark, rows[1:], "html string, known string"),
        rows[0],
    )
    assert learn_weights(pages).main_text(holdout_html) != expected
    assert learn_weights(pages, "known").main_text(holdout_html) == expected


@pytest.mark.parametrize("max_pages", [3, 10, 50])
def test_unlabeled_pages_do_not_count_toward_sample_limit(spark, max_pages):
    hand_labeled = [(f"{MENU}<td>{'cell ' * n}</td>", "cell " * n) for n in range(1, 6)]
    weakly_labeled = [
        (f"{MENU}<article>{'<p>word' * n}</article>", None) for n in range(1, 21)
    ]
    unlabeled = [(f"<p>page {n}", None) for n in range(2_000)]

    def fit_weights(rows: list[tuple]):
        return learn_weights(
            make_df(spark, rows, "html string, known string"), "known", max_pages
        )

    full_weights = fit_weights(unlabeled + weakly_labeled + hand_labeled)
    assert full_weights == fit_weights(weakly_labeled + hand_labeled)
    assert (full_weights == fit_weights(hand_labeled)) == (
        max_pages <= len(hand_labeled)
    )


def test_extracts_text_from_edge_case_pages(spark, weights):
    pages = {
        None: "",
        "": "",
        "<p> </p>": "",
        "1 < 2": "1 < 2",
        f"<p>{LONG_TEXT}": LONG_TEXT,
    }
    pages |= {
        "<div>" * 20_000 + "deep": "deep",
        "<!--" * 20_000: "",
        f"&#{'9' * 5000};": "�",
    }
    df = make_df(spark, [(page, 1) for page in pages] * 2, "html string, text int")
    assert (
        list(map(tuple, extract_main_text(df, weights).collect()))
        == list(pages.items()) * 2
    )


@given(
    st.lists(
        st.sampled_from("< > / = ' ! - a p li nav main article h1 x &".split() + [" "])
    )
)
def test_handles_malformed_markup(weights, fragments):
    assert "\n\n" not in weights.main_text("".join(fragments))


@given(st.lists(st.integers(-4, 4), max_size=12))
def test_max_subarray_breaks_ties_by_earliest_end_then_shortest(scores):
    spans = [
        slice(0, 0),
        *(slice(*bounds) for bounds in combinations(range(len(scores) + 1), 2)),
    ]
    expected = max(spans, key=lambda span: (sum(scores[span]), -span.stop, span.start))
    assert find_max_subarray(scores) == expected
