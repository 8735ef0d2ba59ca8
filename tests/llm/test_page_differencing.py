"""Test that page diffing and markup rules remove boilerplate and keep articles intact. All pages are synthetic."""

import random
from functools import cache
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm.html_lines import FURNITURE, text_lines
from tastemap.llm.page_differencing import lcs_mask, extract_main_text
from tastemap.llm.tables import SCHEMAS
from tastemap.sources.tables import from_rows
from tests.llm.corpus import get_physical_plan, random_text, with_clashing_columns
from tests.support import track_shuffle_rows

INT_LISTS = st.lists(st.integers(0, 5), max_size=14)


def make_nonsemantic_page(section, *paragraphs):
    article = "".join(
        f"<div>{paragraph}</div><div>Advertisement</div>" for paragraph in paragraphs
    )
    return f"<div>Welcome to the site</div><div>All about {section}</div>{article}<div>Imprint</div>"


def extract_page_texts(spark, pages):
    rows = extract_main_text(
        with_clashing_columns(from_rows(spark, pages, SCHEMAS["pages"]).repartition(3))
    ).collect()
    assert len(rows) == len(pages)
    return {row.page_id: row.text for row in rows}


@given(INT_LISTS, INT_LISTS)
@settings(deadline=None, max_examples=300)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            (left[i] == right[j]) + lcs_length(i + 1, j + 1),
        )

    aligned = np.array(left, dtype=int)[
        lcs_mask(np.array(left, dtype=int), np.array(right, dtype=int))
    ]
    remaining = iter(right)
    assert len(aligned) == lcs_length(0, 0) and all(
        value in remaining for value in aligned
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp; b&nbsp;&#233;\n c<br>d</p><p><b>e<br><p>f<i>g</i>",
            ["a & b é c d", "e", "fg"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c --><p hidden>h<p>a',
            ["a"],
        ),
        (
            "<div>top</div><article><header><h1>t</h1>by x</header><p>a<aside>s</aside><p><a href=/>b</a></article>",
            ["t", "a", "b"],
        ),
        (
            '<main><p>a</p><section id="comments"><article><p>c</article></section><form>f</form></main>',
            ["a"],
        ),
        (
            '<form><div class="has-sidebar"><article>a</article><div class="cookie-notice">n</div></div></form>',
            ["a"],
        ),
        (
            '<ul><li class="ad">x<li>a</ul><div><a href="/">Home</a> | <a href="/n">News</a></div>b<br><br>c',
            ["a", "b", "c"],
        ),
        ("<p>a <button>x</button> b</p></div></p><![odd]><p>1 < 2", ["a b", "1 < 2"]),
    ],
)
def test_extracts_content_lines_from_html(html, expected):
    assert [line for kind, line in text_lines(html) if kind != FURNITURE] == expected


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;=\"' x",
                "<p",
                "</p>",
                "<li>",
                "<![",
                "<script>",
                "<br>",
                "&#x",
            ]
        ),
        max_size=30,
    ),
)
@settings(deadline=None, max_examples=500)
def test_malformed_html_never_raises(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for _, line in text_lines("".join(fragments))
    )


@pytest.mark.parametrize("n_partitions", [1, 9])
def test_removes_nonsemantic_boilerplate_regardless_of_partitioning(
    spark, configure, n_partitions
):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    sections = [f"topic{n % 20:02}" for n in range(60)]
    pages = [
        (
            n,
            f"https://Big.example/{section}/{n}",
            make_nonsemantic_page(section, f"First of {n}", f"Second of {n}"),
        )
        for n, section in enumerate(sections)
    ]
    assert extract_page_texts(spark, pages) == {
        n: f"First of {n}\n\nSecond of {n}" for n in range(60)
    }


def test_preserves_duplicate_articles_and_quotations(spark):
    articles = [
        ["The story"],
        ["The story"],
        ["Quoted words", "Other story"],
        ["Quoted words", "Third story"],
        ["Last one"],
    ]
    pages = [
        (n, f"http://a.example/{n}", make_nonsemantic_page("news", *article))
        for n, article in enumerate(articles)
    ]
    pages += [
        (
            n,
            f"http://b.example/{n}",
            f"<article><p>Licence<p>Text {n}</p><div>Like us</div></article>",
        )
        for n in (7, 8, 9)
    ]
    expected = {n: "\n\n".join(article) for n, article in enumerate(articles)}
    expected |= {n: f"Licence\n\nText {n}" for n in (7, 8, 9)}
    assert extract_page_texts(spark, pages) == expected


@pytest.mark.parametrize("n_partitions", [1, 19])
def test_diffs_every_page_in_long_run_of_duplicates(spark, configure, n_partitions):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    article = " ".join(["The story goes on."] * 20)
    duplicate_runs = {
        "variants": [(f"m?utm_source={n}", ["The story"]) for n in range(50)],
        "recrawls": [("m", [f"News of day {n}"]) for n in range(50)],
        "stamped": [(f"m/{n}", [article, f"Seen {n} times"]) for n in range(50)],
    }
    hosts = {
        host: [("a", ["First one"]), *run, ("z", ["Last one"])]
        for host, run in duplicate_runs.items()
    }
    hosts |= {"begins": hosts["variants"][1:], "ends": hosts["variants"][:-1]}
    articles = [
        (f"http://{host}.example/{path}", lines)
        for host, host_pages in hosts.items()
        for path, lines in host_pages
    ]
    pages = [
        (n, url, make_nonsemantic_page("news", *lines))
        for n, (url, lines) in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == {
        n: "\n\n".join(lines) for n, (_, lines) in enumerate(articles)
    }


def test_finds_reference_pages_beyond_differing_revisions(spark):
    paragraphs = [
        " ".join([f"Paragraph {letter}."] * 9)
        for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    revisions = [
        [*paragraphs[:n], *map(str.upper, paragraphs[n : n + 2]), *paragraphs[n + 2 :]]
        for n in range(0, 24, 2)
    ]
    unrelated = [[f"Story {letter}"] for letter in "abcdefghijklmnop"]
    articles = [
        *unrelated[:8],
        *revisions[:6],
        paragraphs,
        *revisions[6:],
        *unrelated[8:],
    ]
    pages = [
        (n, f"http://a.example/{n:02}", make_nonsemantic_page("news", *article))
        for n, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, [*pages, pages[14]])[14] == "\n\n".join(paragraphs)


@pytest.mark.parametrize("n_partitions", [1, 9])
def test_removes_large_template_from_short_posts(spark, configure, n_partitions):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    template = "".join(
        f"<div>{f'Small print {letter}. ' * 15}</div>" for letter in "abcdefghij"
    )
    posts = {letter: [" ".join([f"Post {letter}."] * 20)] for letter in "abcde"}
    posts |= {
        f"c/{n}": [*posts["c"], f"This page has been seen {n} times"] for n in range(30)
    }
    posts |= {
        f"d?utm_source={name}": [*posts["d"], f"Hello to the readers of {name}"]
        for name in "abcdefghijkl"
    }
    pages = [
        (
            n,
            f"http://a.example/{path}",
            template + make_nonsemantic_page("news", *posts[path]),
        )
        for n, path in enumerate(posts)
    ]
    assert extract_page_texts(spark, pages) == {
        n: "\n\n".join(lines) for n, lines in enumerate(posts.values())
    }


def test_removes_boilerplate_paragraphs_inside_main_element(spark):
    pages = [
        (n, f"http://a.example/{n}", f"<main><p>We use biscuits<p>Text {n}</main>")
        for n in range(3)
    ]
    assert extract_page_texts(spark, pages) == {n: f"Text {n}" for n in range(3)}


def test_preserves_articles_regardless_of_wrapper_elements(spark):
    teaser = "<article><h2>Also new</h2><p>{teaser}</p></article>"
    layouts = [
        '<div class="layout sidebar-right"><article>{story}</article><div class="sidebar">{teaser}</div></div>',
        '<div class="content-sidebar-wrap">{story}</div><div class="ad">{teaser}</div>',
        '<article class="post comments-open">{story}<div class="user-comments">{teaser}{story}{story}</div></article>',
        '<div class="header-fixed"><article>{story}</article></div>',
        '<form><div id="content">{story}</div><button>Send</button></form>',
        "<main>{story}</main>" + teaser,
        "<article>{story}<p>Advertisement</p></article>",
    ]
    rng, pages, expected = random.Random(1), [], []
    for layout_index, layout in enumerate(layouts):
        for n in range(6):
            title = random_text(rng, 4)
            text = random_text(rng, 40)
            heading = f"h{1 + n % 2}"
            body = layout.format(
                story=f"<{heading}>{title}</{heading}><p>{text}</p>",
                teaser=random_text(rng, 9),
            )
            pages.append(
                (
                    len(pages),
                    f"http://{layout_index}.example/{n}",
                    f"<div>Welcome</div>{body}<div>Imprint</div>",
                )
            )
            expected.append(f"{title}\n\n{text}")
    pages += [
        (
            len(pages),
            None,
            "<div><h1>Title</h1><p>A story in a plain box</p></div>"
            + teaser.format(teaser="More"),
        ),
        (
            len(pages) + 1,
            None,
            '<article><h2 class="section-header">Use</h2><pre>x <i class="hljs-comment"># y</i>',
        ),
    ]
    assert extract_page_texts(spark, pages) == dict(
        enumerate([*expected, "Title\n\nA story in a plain box", "Use\n\nx # y"])
    )


def test_text_shared_by_article_versions_is_not_treated_as_boilerplate(spark):
    rng = random.Random(2)
    article = [random_text(rng, 90) for _ in range(4)]
    hosts = {
        f"counted{n}": [[*article, f"Seen {k} times".ljust(n, ".")] for k in range(5)]
        for n in (80, 81, 200)
    }
    hosts |= {"reworded": [[*article, random_text(rng, 9)] for _ in range(9)]}
    hosts |= {
        "discussed": [
            article,
            [*article, random_text(rng, 200)],
            [*article, random_text(rng, 300)],
        ]
    }
    articles = [
        (f"http://{host}.example/{path}", lines)
        for host, versions in hosts.items()
        for path, lines in [
            ("a", ["First one"]),
            *((f"story/{k}", v) for k, v in enumerate(versions)),
            ("z", ["Last"]),
        ]
    ]
    pages = [
        (n, url, make_nonsemantic_page("news", *lines))
        for n, (url, lines) in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == {
        n: "\n\n".join(lines) for n, (_, lines) in enumerate(articles)
    }


def test_matches_brute_force_per_host_diff(spark, configure):
    configure({"spark.sql.shuffle.partitions": 7})
    rng, pages, expected = random.Random(3), [], {}
    for host in range(4):
        menus = {
            prefix: random_text(rng, 3)
            for prefix in ["", *"abc", *(a + b for a in "abc" for b in "abc")]
        }
        paths = sorted({"".join(rng.choices("abc", k=4)) for _ in range(2 + 9 * host)})
        lines = [
            [menus[""], menus[path[:1]], random_text(rng, 30), menus[path[:2]]]
            for path in paths
        ]
        for i, path in enumerate(paths):
            candidates = [n for n in range(len(paths)) if n != i]
            nearest = sorted(
                candidates,
                key=lambda n: (-len(commonprefix([path, paths[n]])), abs(n - i), n),
            )[:2]
            content_lines = [
                line for line in lines[i] if not all(line in lines[n] for n in nearest)
            ]
            expected[len(pages)] = "\n\n".join(content_lines)
            pages.append(
                (
                    len(pages),
                    f"http://{host}.example/{path}",
                    "".join(map("<p>{}</p>".format, lines[i])),
                )
            )
    assert extract_page_texts(spark, pages) == expected and {
        text.count("\n\n") for text in expected.values()
    } == {0, 1, 2}


def test_distant_reference_page_search_scales_linearly_with_host_size(spark):
    rng, peak_shuffle_rows = random.Random(4), []
    for n_articles in (20, 40):
        articles = []
        for n_threads in [60, *[8] * n_articles]:
            article = random_text(rng, 20)
            threads = [[article, random_text(rng, 20)] for _ in range(n_threads)]
            articles += [*threads[::2], [article], *threads[1::2]]
        pages = [
            (n, f"http://a.example/{n:04}", make_nonsemantic_page("news", *lines))
            for n, lines in enumerate(articles)
        ]
        result = extract_main_text(from_rows(spark, pages, SCHEMAS["pages"]))
        assert "BatchEvalPython" not in get_physical_plan(result)
        with track_shuffle_rows(spark) as rows_per_stage:
            texts = {row.page_id: row.text for row in result.collect()}
        assert all(
            texts[n] == lines[0] for n, lines in enumerate(articles) if len(lines) == 1
        )
        peak_shuffle_rows.append(max(rows_per_stage))
    assert peak_shuffle_rows[1] < 2.2 * peak_shuffle_rows[0]


def test_handles_edge_case_rows(spark):
    long_lines = [f"Line {n}" for n in range(30_000)]
    pages = [
        (None, "http://a.example/x", "<p>No id"),
        (1, None, "<nav>Menu</nav><p>Same<p>One"),
        (2, None, "<p>Same<p>Two"),
        (3, "http://a.example/", None),
        (4, "not a url", ""),
        *[(5, "http://a.example/twice", "<p>Repeated")] * 2,
        (6, "http://a.example/long", "<div>" * 5_000 + "<p>".join(long_lines)),
    ]
    texts = [
        "No id",
        "Same\n\nOne",
        "Same\n\nTwo",
        "",
        "",
        "Repeated",
        "\n\n".join(long_lines),
    ]
    assert extract_page_texts(spark, pages) == dict(
        zip([None, 1, 2, 3, 4, 5, 6], texts)
    )
    assert extract_page_texts(spark, []) == {}
