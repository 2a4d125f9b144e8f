"""Tests for main-text extraction. The sites and pages built here are synthetic."""

import html
import re
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from samplelake.llm import pages, queries
from samplelake.llm.markup import FURNITURE, parse_page
from samplelake.workspace import scratch_location, temporary_scratch
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    preserves_extra_columns,
    generate_text,
    read_table_rows,
)
from tests.support import explain_plan


def extract_and_collect(spark, rows: list[tuple]) -> list:
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    result = pages.extract_main_text(
        df.withColumns({name: lit(name) for name in (*CONFLICTING_COLUMNS, "text")})
    ).collect()
    assert preserves_extra_columns(result)
    return sorted(result, key=lambda row: row.page_id or 0)


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish the template from the article."""
    blocks = ["Welcome to the site", f"More from {section}", *paragraphs, "Write to us"]
    return f"<title>{paragraphs[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def test_extracts_article_text_from_snapshot_pages(spark, small):
    def extract_article(page: str) -> str:
        text = html.unescape(
            re.sub(
                "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
            )
        )
        return re.sub(r"\s+", " ", text, flags=re.ASCII).strip(" ")

    expected = {
        page_id: extract_article(page)
        for page_id, page in read_table_rows(small, "pages", "page_id", "html")
    }
    result = queries.page_texts(spark, small).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)


def test_diffing_removes_section_templates_without_semantic_markup(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(pages, "RUN_PAGES", 4)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (
            n,
            f"https://a.example/{n % 15}/{n}?x=1",
            make_non_semantic_page(n % 15, generate_text(n, 30)),
        )
        for n in range(45)
    ]
    result = extract_and_collect(spark, rows)
    assert [(row.text, row.n_shared_lines) for row in result] == [
        (generate_text(n, 30), 3) for n in range(45)
    ]


def test_duplicate_articles_keep_their_text(spark):
    articles = [(generate_text(1, 40), generate_text(2, 40))] * 2 + [
        (generate_text(1, 40), generate_text(2, 40), generate_text(3, 9)),
        (generate_text(4, 40),),
    ]
    rows = [
        (n, f"http://A.example:80/{n}", make_non_semantic_page("news", *article))
        for n, article in enumerate(articles)
    ]
    assert [row.text for row in extract_and_collect(spark, rows)] == [
        " ".join(article) for article in articles
    ]


@pytest.mark.parametrize("stamped", [False, True])
def test_removes_template_from_hundreds_of_duplicate_pages(spark, stamped):
    def make_duplicate_page(visitor_id: int) -> str:
        return (
            make_non_semantic_page("news", generate_text(1, 60))
            + f"<aside>Visitor {visitor_id}</aside>" * stamped
        )

    rows = [
        (n, f"http://a.example/story?ref={n}", make_duplicate_page(n))
        for n in range(300)
    ]
    rows += [
        (
            300,
            "http://a.example/weather",
            make_non_semantic_page("news", generate_text(2, 60)),
        )
    ]
    rows += [
        (n, f"http://b.example/story?ref={n}", make_duplicate_page(n))
        for n in range(301, 321)
    ]
    full_text = f"Welcome to the site More from news {generate_text(1, 60)} Write to us"
    assert [row.text for row in extract_and_collect(spark, rows)] == [
        generate_text(1, 60)
    ] * 300 + [generate_text(2, 60)] + [full_text] * 20


def test_reference_page_search_skips_pages_that_quote_the_article(spark):
    articles = [
        (generate_text(2, 60),),
        *((generate_text(10 + n, 60), generate_text(1, 60)) for n in range(30)),
        (generate_text(1, 60),),
    ]
    rows = [
        (n, f"http://a.example/{n:02}", make_non_semantic_page("news", *article))
        for n, article in enumerate(articles)
    ]
    assert extract_and_collect(spark, rows)[-1].text == generate_text(1, 60)


def test_sorted_outlines_are_not_reshuffled_and_are_freed_before_line_shuffle(
    spark, monkeypatch
):
    original_differenced = pages._differenced
    plans = []

    def differenced_spy(ranked_df):
        plans.append(explain_plan(ranked_df, "formatted"))
        return original_differenced(ranked_df)

    monkeypatch.setattr(pages, "_differenced", differenced_spy)
    rows = [
        (
            n,
            f"http://a.example/{n}",
            make_non_semantic_page("news", generate_text(n, 30)),
        )
        for n in range(5)
    ]
    with temporary_scratch(spark):
        assert [row.text for row in extract_and_collect(spark, rows)] == [
            generate_text(n, 30) for n in range(5)
        ]
        scratch_tables = list(
            Path(
                scratch_location(spark, "beside").removeprefix("file:")
            ).parent.iterdir()
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plans[0])
    assert shuffle_inputs and not any(
        "outline" in columns for columns in shuffle_inputs
    )
    assert len(scratch_tables) == 1


def test_article_element_keeps_shared_paragraphs_but_drops_shared_widgets(spark):
    page = (
        "<article><p>{}</p><div>Print this story</div><p>Both say this.</p></article>"
    )
    rows = [
        (n, f"http://a.example/{n}", page.format(generate_text(n, 20)))
        for n in range(2)
    ]
    assert [row.text for row in extract_and_collect(spark, rows)] == [
        f"{generate_text(n, 20)} Both say this." for n in range(2)
    ]


def test_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (None, None, None),
        (1, "http://a.example/", ""),
        (2, None, "<p>x<p>y"),
        (2, None, "<p>x<p>y"),
    ]
    rows += [
        (3, None, "<p>x<p>z"),
        (4, "http://b.example/", "<p>x<p>w"),
        (5, "not a url", "<div>".join(many_lines)),
    ]
    assert [row.text for row in extract_and_collect(spark, rows)] == [
        "",
        "",
        "x y",
        "x y",
        "x z",
        "x w",
        " ".join(many_lines),
    ]


def test_empty_input(spark):
    assert extract_and_collect(spark, []) == []


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<P>a<b>b</b> \n c<br>d &lt;i&gt; &#233;&amp;amp; 1 < 2",
            "ab c|d <i> é&amp; 1 < 2",
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes</span>',
            "yes",
        ),
        (
            "<header>no</header><nav>no</nav><p>yes<aside>no</aside><form>no</form><footer>no",
            "yes",
        ),
        (
            "<p>no<main><article><header><h1>yes</h1>no</header><p>too</article><div id=comments><article>no",
            "yes|too",
        ),
        (
            '<form><div class="has-sidebar"><article>yes<div class="ad-slot">no</div><p hidden>no',
            "yes",
        ),
        (
            '<div><a href="/">no</a> | <a href="/x">no</a></div><p><a href="/y">yes</a> too',
            "yes too",
        ),
        ("<p>yes<script>never closed <p>no", "yes"),
    ],
)
def test_parse_page_separates_content_from_boilerplate(page, text):
    assert (
        "|".join(line.text for line in parse_page(page)[1] if line.kind != FURNITURE)
        == text
    )


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
@settings(deadline=None)
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        skip_length = max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        return max(skip_length, lcs_length(i + 1, j + 1) + (left[i] == right[j]))

    indices = pages.longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == lcs_length(0, 0)


def test_candidate_lines_round_trip_through_compression():
    [compressed] = pages._compress_candidate_lines(
        f"<nav>Home</nav><p>{generate_text(1, 400)}</p><p>gone</p><pre>a\n&#10;b</pre>".encode()
    )
    assert isinstance(compressed, bytes) and len(compressed) < 0.75 * len(
        generate_text(1, 400).encode()
    )
    assert pages._join_kept_lines(
        {"lines": compressed, "kept": [False, True, False, True]}
    ) == (f"{generate_text(1, 400)} a b",)
