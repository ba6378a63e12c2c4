"""Tests for main-text extraction. All pages and their comments are synthetic."""

import html
import random
import re
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerlake.llm import jobs
from brokerlake.llm.html_lines import extract_text_lines
from brokerlake.llm.page_differencing import lcs_mask, extract_main_text
from tests.building import make_df
from tests.comparing import collect_sorted_rows

PAGES_SCHEMA = "url string, html string"


def make_plain_page(*lines: str) -> str:
    """Build a page of plain divs, with no markup to distinguish content from boilerplate."""
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    indexed_df = make_df(
        spark,
        f"place int, {PAGES_SCHEMA}",
        ((index, *page) for index, page in enumerate(pages)),
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(indexed_df, **options).select("place", "text")
        )
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if not (i and j):
            return 0
        diagonal = lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1])
        return max(diagonal, lcs_length(i - 1, j), lcs_length(i, j - 1))

    common = np.array(left)[lcs_mask(np.array(left), np.array(right))]
    right_iter = iter(right)
    assert len(common) == lcs_length(len(left), len(right))
    assert all(item in right_iter for item in common)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p> a\n <b>b</b>c &amp;lt; &#233;&nbsp;x<br>d<p>1 < 2",
            ["a bc &lt; é x", "d", "1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><P title="a>b">y</P><style>p{',
            ["y"],
        ),
        (
            '<p>one <span class="adSlot">buy</span>two<p class=cookie-notice>agree<p>three',
            ["one two", "three"],
        ),
        (
            "<ul><li class=menu>a<li>b</ul></div><form>search</form><div hidden>x</div>c",
            ["b", "c"],
        ),
        (
            '<form><div class="has-sidebar"><main>kept<aside>not</aside></main></div></form>',
            ["kept"],
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>x<div id=comments>hi</div></article>",
            ["T", "x"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 50_000 + "deep" + "<a href='" * 50_000, ["deep"]),
        ("<nav>" + "<main>" * 50_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_extracts_content_lines_from_malformed_html(page, lines):
    assert [
        line.text for line in extract_text_lines(page) if not line.is_furniture
    ] == lines


def test_differencing_removes_section_templates_across_block_boundaries(spark):
    pages, expected = [], []
    for host in ("one.example", "two.example"):
        for section in ("news", "shop"):
            for number in range(9):
                body = [f"{section} story {number}", "Home", f"end of {number}"]
                lines = [
                    "Home",
                    f"All {section} of {host}",
                    body[0],
                    "Advertisement",
                    *body[1:],
                    "Imprint",
                ]
                pages.append(
                    (f"https://{host}/{section}/{number}?x=1", make_plain_page(*lines))
                )
                expected.append(f"{body[0]}\n{body[2]}")
    assert extract_texts(spark, pages, block_pages=2, use_markup=False) == expected


def test_preserves_text_of_duplicates_quotes_and_edge_case_rows(spark):
    def make_article(*paragraphs: str) -> str:
        return f"<p>outside</p><article><p>{'<p>'.join(paragraphs)}<div class=x1>Pass it on</div></article>"

    long_page = [f"line {number}" for number in range(30_000)]
    cases = [
        ("http://a.example/1", make_plain_page("menu", "story", "foot"), "story"),
        ("http://a.example/1", make_plain_page("menu", "story", "foot"), "story"),
        ("http://A.example/1?print", make_plain_page("menu", "story", "foot"), "story"),
        (
            "http://a.example/2",
            make_plain_page("menu", "other", "menu", "foot"),
            "other\nmenu",
        ),
        ("http://a.example/3", None, ""),
        ("http://b.example/1", make_article("a quote", "first"), "a quote\nfirst"),
        ("http://b.example/2", make_article("a quote", "second"), "a quote\nsecond"),
        (
            "http://alone.example/",
            make_plain_page("<a>Home</a> | <a>Up</a>", "menu", "see <a>this</a>"),
            "menu\nsee this",
        ),
        (
            "http://long.example/1",
            make_plain_page("top", *long_page[:15_000], "mine", *long_page[15_000:]),
            "top\nmine",
        ),
        ("http://long.example/2", make_plain_page(*long_page, "yours"), "yours"),
        (None, make_plain_page("menu", "x"), "menu\nx"),
        ("no scheme", make_plain_page("menu", "y"), "menu\ny"),
        (None, "", ""),
    ]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        text for *_, text in cases
    ]


def test_removes_template_but_keeps_article_for_consecutive_exact_and_near_duplicates(
    spark,
):
    story = "a story that is told again and again on many pages of this host"
    cases = [
        (
            f"http://a.example/1?{visit}",
            f"<!-- {visit} -->{make_plain_page('menu', 'x')}",
            "x",
        )
        for visit in range(20)
    ]
    cases += [
        (
            f"http://a.example/2{day}",
            make_plain_page("menu", story, day),
            f"{story}\n{day}",
        )
        for day in "123"
    ]
    cases += [
        (
            f"http://b.example/{day}",
            f"<main>{story}{make_plain_page(day)}",
            f"{story}\n{day}",
        )
        for day in "123"
    ]
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        text for *_, text in cases
    ]


@pytest.mark.parametrize(("copies", "options"), [(600, {}), (40, {"block_pages": 4})])
def test_keeps_article_when_near_duplicate_run_exceeds_block_size(
    spark, copies, options
):
    story = "a story that is told again and again on many pages of this host"
    cases = []
    for host, paths in {"before": "a", "after": "z", "around": "abyz"}.items():
        cases += [
            (
                f"http://{host}.example/{path}",
                make_plain_page("menu", path, "foot"),
                path,
            )
            for path in paths
        ]
        for day in map(str, range(copies)):
            cases.append(
                (
                    f"http://{host}.example/m/{day}",
                    make_plain_page("menu", story, day, "foot"),
                    f"{story}\n{day}",
                )
            )
    actual = extract_texts(spark, [case[:2] for case in cases], **options)
    assert sum(text != case[2] for text, case in zip(actual, cases, strict=True)) == 0


def test_blockwise_comparison_matches_exhaustive_comparison_within_host(spark):
    rng, pages = random.Random(1), []
    for run in range(36):
        template = [f"m{number}" for number in range(8) if rng.random() < 0.7]
        story = [
            f"paragraph {number} of story {run % 5} " * rng.randint(2, 3)
            for number in range(14)
        ]
        for revision in range(rng.choice([1, 2, 5, 9, 40])):
            edited = list(story)
            edited[rng.randrange(len(story))] = (
                f"revision {revision} of a paragraph in run {run}"
            )
            story = edited if run % 4 == 0 else story
            page_html = make_plain_page(
                *(line for line in template if rng.random() < 0.9), *edited, "m0"
            )
            pages.append(
                (f"http://h{run % 3}.example/{run:06b}/{revision:02}", page_html)
            )
    assert extract_texts(spark, pages, block_pages=4) == extract_texts(
        spark, pages, reach=len(pages), block_pages=len(pages)
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pages_df = make_df(
        spark,
        f"{PAGES_SCHEMA}, text int, page int, shared int, row int, host int",
        [("a://b", "x", 1, 2, 3, 4, 5)],
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        ("a://b", "x", 2, 3, 4, 5, "x")
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []


def test_page_texts_job_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(jobs.page_texts(spark, sample_dir)) == expected
