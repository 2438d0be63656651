import itertools
import random

import pytest

from helioframe.llm.main_text import BlockWeights, extract_main_text, extract_page_text
from helioframe.llm.min_cut import find_source_partition
from helioframe.sources.tables import create_small_dataframe
from tests.llm.support import with_clashing_columns

# All pages, including their notices and user comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose by two metres overnight, and the ferry stayed in the harbour until well after noon."
SECOND_PARAGRAPH = "Engineers expect the water to fall again by Friday, provided that no more rain reaches the hills."
ARTICLE_TEXT = f"Flood\n\n{FIRST_PARAGRAPH}\n\nNo.\n\n{SECOND_PARAGRAPH}"
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy boots today, they are very cheap.</div><p>No.<p>{SECOND_PARAGRAPH}"
TEASER = "Elsewhere this week, a baker has won a prize for a loaf that took her eleven years to get right."
USER_COMMENT = "I was on that ferry last year, and I can tell you that nobody had warned us about the water at all."
COOKIE_NOTICE = "We use cookies to make this site work, and you agree to that as soon as you go on reading here."
COPYRIGHT_NOTICE = "All rights reserved by the Daily, whose texts may not be copied or passed on without its prior consent."
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href=/news>All of the news</a></ul>"


def test_min_cut_matches_brute_force_minimum_cost_labelling():
    rng = random.Random(1)
    for _ in range(200):
        num_nodes = rng.randint(2, 7)
        terminals = [rng.randint(-6, 6) for _ in range(num_nodes)]
        edges = [
            (*rng.sample(range(num_nodes), 2), rng.randint(0, 5))
            for _ in range(rng.randint(0, 10))
        ]

        def cost(labels, terminals=terminals, edges=edges):
            unary_cost = sum(
                abs(weight)
                for weight, label in zip(terminals, labels, strict=True)
                if (weight > 0) != label
            )
            return unary_cost + sum(
                weight for u, v, weight in edges if labels[u] != labels[v]
            ), sum(labels)

        assert tuple(find_source_partition(terminals, edges)) == min(
            itertools.product([False, True], repeat=num_nodes), key=cost
        )


@pytest.mark.parametrize(
    "page",
    [
        f"<title>x</title><header><h1>Daily</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{FIRST_PARAGRAPH}",
        f"<div id=cookieNotice><p>{SECOND_PARAGRAPH}</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>© Daily</div>",
        f"<main><article>{ARTICLE_HTML}</article><section id=comments><article><p>{FIRST_PARAGRAPH}</article></section></main>",
        f"<body class=sidebar><div class='post has-sidebar'>{ARTICLE_HTML}</div><aside><p>{FIRST_PARAGRAPH}</aside></body>",
        f"<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table></form>",
        f"<article>{ARTICLE_HTML}</p><form><p>{FIRST_PARAGRAPH}<button>Go</button></form><p hidden>{FIRST_PARAGRAPH}</p></article>",
        f'<script>var t="</p><p>{FIRST_PARAGRAPH}";</script><style>p{{}}</style><!-- <p>{FIRST_PARAGRAPH} --><ARTICLE title="a>b">{ARTICLE_HTML}',
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=k1><p>{TEASER}</div><article>{ARTICLE_HTML}</article><div class=k2><p>{USER_COMMENT}</div>",
        f"<div class=k1>{MENU_HTML}</div><div class=k2>{ARTICLE_HTML}</div><div class=k3><h3>More</h3><p>{TEASER}</div>",
        f"<div><p>{COOKIE_NOTICE}</div><div>{ARTICLE_HTML}</div><div><p>{COPYRIGHT_NOTICE}</div>",
        f"<main><div>{ARTICLE_HTML}</div><div><h2>2 Comments</h2><div><p>{USER_COMMENT}<p>{USER_COMMENT} {USER_COMMENT}</div></div></main>",
        f"<article>{ARTICLE_HTML}<h3>Leave a reply</h3><p>{USER_COMMENT}</article>",
    ],
    ids=[
        "beside an article",
        "beside the story",
        "notices",
        "long comments",
        "comments inside",
    ],
)
def test_removes_boilerplate_without_class_or_id_hints(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=k1><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div>{MENU_HTML}</div><div class=k1><p>{SECOND_PARAGRAPH}</div>",
        f"<article><section class=k1><h1>Flood</h1><p>{FIRST_PARAGRAPH}</section><div class=k2><p>{SECOND_PARAGRAPH}</div></article>",
        f"<div class=k1><h1>Flood</h1><div class=k2><p>{FIRST_PARAGRAPH}</div><div class=k3><p>{SECOND_PARAGRAPH}</div></div>",
        f"<main><div class=k1><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div class=k2><p>{SECOND_PARAGRAPH}</div></main>",
    ],
    ids=["like parts", "sections", "wrapped paragraphs", "lead and body"],
)
def test_extracts_full_article_split_across_containers(page):
    assert (
        extract_page_text(page) == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_text_containing_boilerplate_keywords(tag):
    blocks = [
        "Comments",
        FIRST_PARAGRAPH,
        "Comments on the plan",
        COOKIE_NOTICE,
        COPYRIGHT_NOTICE,
    ]
    page = "<{tag}><h1>{}</h1><p>{}<h2>{}</h2><p>{}<p>{}</{tag}>".format(
        *blocks, tag=tag
    )
    assert extract_page_text(page) == "\n\n".join(blocks)


def test_extraction_resumes_after_comment_section():
    page = f"<article>{ARTICLE_HTML}<h2>Comments</h2><h3>Ann</h3><p>{USER_COMMENT}<h2>Update</h2><p>{FIRST_PARAGRAPH}</article>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\n\nUpdate\n\n{FIRST_PARAGRAPH}"


def test_decodes_html_entities_and_collapses_whitespace():
    assert (
        extract_page_text(
            "<article><p> a&amp;b\n\t<b>c</b>d<br>&lt;e&#62; 1 < 2 </article>"
        )
        == "a&b cd <e> 1 < 2"
    )


def test_neighbour_weights_retain_low_scoring_block():
    page = f"<div>{ARTICLE_HTML}</div>"
    assert "No." not in extract_page_text(page, BlockWeights(adjacent=0, sibling=0))
    assert extract_page_text(page) == ARTICLE_TEXT


def test_handles_edge_case_rows(spark):
    large_page = "<div>" * 5_000 + "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{MENU_HTML}"),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, large_page),
    ]
    rows.append((5, "<p class='" + "<" * 9_999))
    pages = with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id long, html string").coalesce(1),
        "text",
    )
    texts = [row.text for row in extract_main_text(pages).collect()]
    assert texts == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        "",
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
