import html
import random
import re
from collections import Counter
from functools import cache
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support.rows import assert_same_rows, make_df
from trastienda.llm import queries
from trastienda.llm.html_lines import extract_page_lines
from trastienda.llm.page_differencing import (
    PageDiffConfig,
    longest_common_subsequence,
    extract_main_text,
)

ARTICLE_TEXT = "The council met on Monday and agreed to mend the old bridge."
LINES = st.lists(st.integers(0, 4), max_size=14)


def run_extraction(spark, rows, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )
    return extract_main_text(pages_df, PageDiffConfig(**options)).select(
        "page_id", "text"
    )


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a <b>b</b>c\n &amp;lt; &#233;&copy<br>d<p>e", ["a bc &lt; é©", "d", "e"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<header>h</header><nav><p>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "x<article><header><h1>h</h1></header>a<p id=comments>c</article>y",
            ["h", "a"],
        ),
        (
            "<p class='cookie-notice'>n<p>a <span class=ad>buy</span> b<p hidden>h",
            ["a b"],
        ),
        (
            "<div class='has-sidebar shadow'>a</div><div><a href=/>x</a> | <a href=/>y</a>",
            ["a"],
        ),
        ("<form><div>f</div><main><p><a href=/>a</a></p></main></form>", ["a"]),
        (
            "<div class=content-sidebar-wrap><article><h1>h</h1>a</article>s</div>",
            ["h", "a"],
        ),
        (
            "<form>f<article>t</article><article><h1>h</h1>a<p class=ad>b</article>",
            ["h", "a"],
        ),
        (
            "the story<div class=related><article><h1>h</h1>t</article></div>",
            ["the story"],
        ),
        (
            "<aside><article><h1>h</h1>t</article></aside><div id=comments><article>c",
            [],
        ),
        (
            "<ul><li class=share>s<li>a</ul></div></b>1 < 2<article></article>",
            ["a", "1 < 2"],
        ),
        ("<![x]><![CDATA[y]]><?z>a<p title='", ["a"]),
        ("<div>" * 20_000 + "deep" + "<a " * 100_000, ["deep"]),
        ("<SVG/><P Title='1>2'>a&#" + "9" * 5000 + ";<DIV CLASS=Ad>b", ["a\ufffd"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_content_lines_from_html(markup, lines):
    assert [line.text for line in extract_page_lines(markup)] == lines


@pytest.mark.parametrize(
    "markup",
    [
        "<article><section id='related-work'><p>{}</section></article>",
        "<article><section id='binary-search'><p>{}</section></article>",
        "<article><h2 id='social-security'>{}</h2></article>",
        "<article><h2 id='search'><a href='#search'>{}</a></h2></article>",
        "<article><p><span class='hljs-comment'>{}</span></article>",
        "<article><pre><span class='token comment'>{}</span></pre></article>",
        "<article class='post comments-open'><h2>{}</h2></article><div>Imprint</div>",
        "<article class='post sponsored'><h2>{}</h2></article><div>Imprint</div>",
        "<form id='aspnetForm'><label>Find</label><div>{}</div><div class=ad>Buy</div></form>",
        "<div class='content-sidebar-wrap'><p>{}</p><div class='sidebar'>Links</div></div>",
        "<div>{}</div><form>Sign up</form><div class='comments'>" + "I object. " * 50,
        "<article><h1>{}</h1></article><div>" + "All rights reserved. " * 50,
    ],
    ids=lambda markup: markup[:40],
)
def test_keeps_article_text_despite_boilerplate_like_markup(markup):
    assert [line.text for line in extract_page_lines(markup.format(ARTICLE_TEXT))] == [
        ARTICLE_TEXT
    ]


def test_differencing_resolves_ambiguous_markup(spark):
    def make_teaser_page(n):
        return f"<div>{ARTICLE_TEXT} {n}</div><article><p>Teaser</article>"

    def make_share_box_page(n):
        ambiguous = f"<div class=share-box><p>Share it</div><div id=related-work><p>Work {n}</div>"
        return f"<article><p>{ARTICLE_TEXT} {n}{ambiguous}</article>"

    rows = [(n, f"//a.example/{n}", make_teaser_page(n)) for n in range(4)]
    rows += [(n, f"//b.example/{n}", make_share_box_page(n)) for n in (4, 5)]
    versions = {6: "/x", 7: "/x?v=2", 8: "/x/print"}
    for n, path in versions.items():
        rows.append(
            (n, f"//c.example{path}", wrap_in_divs(ARTICLE_TEXT, f"Updated 9:0{n}"))
        )
    rows += [
        (n, f"//d.example/{n}", wrap_in_divs(*[ARTICLE_TEXT] * 5, f"Copy {n}"))
        for n in (9, 10)
    ]
    expected = [
        *((n, f"{ARTICLE_TEXT} {n}") for n in range(4)),
        *((n, f"{ARTICLE_TEXT} {n} Work {n}") for n in (4, 5)),
        *((n, f"{ARTICLE_TEXT} Updated 9:0{n}") for n in versions),
        *((n, f"{ARTICLE_TEXT} " * 5 + f"Copy {n}") for n in (9, 10)),
    ]
    assert_same_rows(run_extraction(spark, rows), expected)


def reference_differencing(site, config):
    """Return the retained lines by path for the pages of a single host.

    Assumes that lines appear in the same order on every page, so the lines that two pages share
    form a common subsequence. Lines containing "!" are treated as prose.
    """
    paths, shared = sorted(site), {}
    for index, path in enumerate(paths):
        page_lines, candidates = site[path], []
        for other_index, other_path in enumerate(paths):
            common_lengths = [
                len(line) for line in page_lines if line in site[other_path]
            ]
            is_version = path.split("?")[0] == other_path.split("?")[0]
            min_chars = (
                config.version_share if is_version else config.copy_share
            ) * len("".join(page_lines))
            is_duplicate = (
                max(map(len, page_lines)) in common_lengths
                and sum(common_lengths) >= min_chars
            )
            if 0 < abs(index - other_index) <= config.reach and not is_duplicate:
                candidates.append(
                    (
                        -len(commonprefix([path, other_path])),
                        abs(index - other_index),
                        other_path,
                    )
                )
        neighbors = [
            site[other_path] for *_, other_path in sorted(candidates)[: config.partners]
        ]
        shared[path] = set(page_lines).intersection(*neighbors) if neighbors else set()
    shared_counts = Counter(line for lines in shared.values() for line in lines)
    rare_lines = {
        line
        for line, count in shared_counts.items()
        if count / (len(site) + 1) < config.prose_share
    }
    rare_prose = {line for line in rare_lines if "!" in line}
    return {
        path: [line for line in site[path] if line not in shared[path] - rare_prose]
        for path in site
    }


def test_page_pairing_and_line_removal_match_reference(spark, like_a_cluster):
    rng = random.Random(1)
    options = {"reach": 4, "run_pages": 5}
    rows = []
    expected = []

    def generate_page_lines(section, number):
        line_probs = {
            f"Menu of {section}": 0.9,
            "A notice!": 0.99,
            "A saying!": 0.6,
            "Like us": 0.5,
        }
        article = (
            f"Story {section}{number} " + "and so on " * (number % 4 * 10) + "ends!"
        )
        return [line for line, prob in line_probs.items() if rng.random() < prob] + [
            article
        ]

    for host, n_articles in enumerate([1, 2, 3, 90]):
        site = {}
        for _ in range(n_articles):
            section, number = rng.choice(["news", "newsletter", "shop"]), rng.randrange(
                300
            )
            lines = generate_page_lines(section, number)
            site[f"/{section}/{number}"] = lines
            for variant in rng.choices(
                [f"{number}?v=2", f"{number}b"], k=rng.choice([0, 0, 2])
            ):
                site[f"/{section}/{variant}"] = [*lines, f"Seen as {variant}"]
        for path, retained_lines in reference_differencing(
            site, PageDiffConfig(**options)
        ).items():
            blocks = (
                f"<p>{line}</p>" if "!" in line else wrap_in_divs(line)
                for line in site[path]
            )
            expected.append((len(rows), " ".join(retained_lines)))
            rows.append(
                (
                    len(rows),
                    f"//h{host}.example{path}",
                    f"<main>{''.join(blocks)}</main>",
                )
            )
    assert 5 < sum("Menu" in text for _, text in expected) < len(rows) / 2
    assert_same_rows(run_extraction(spark, rows, **options), expected)


@given(LINES, LINES)
@settings(deadline=None)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in indices)


def test_aligns_very_long_pages_with_a_small_difference():
    left = list(range(300_000))
    right = [*left[:1000], 1002, 1000, 1001, *left[1003:]]
    assert longest_common_subsequence(left, right) == [*left[:1002], *left[1003:]]


def test_main_texts_query_extracts_sample_articles(spark, sample):
    def extract_article(markup):
        inner_html = re.search(
            "<article>(.*)</article>", markup or "<article></article>", re.S
        )[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = read_sample_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in rows
    ]
    assert_same_rows(
        queries.main_texts(spark, sample).drop("n_template_lines"), expected
    )


def test_removes_unmarked_template_lines_per_section(spark, like_a_cluster):
    rows, expected = [], []
    for page_id in range(40):
        section = ("news", "shop")[page_id % 2]
        body = [f"Story {page_id}", "Said twice"][: 1 + (page_id in (10, 12))]
        lines = [
            f"Welcome to {section}",
            body[0],
            "Sign up",
            *body[1:],
            f"End of {section}",
        ]
        rows.append(
            (
                page_id,
                f"https://A.example:80/{section}/{page_id:02}#top",
                wrap_in_divs(*lines),
            )
        )
        expected.append((page_id, " ".join(body)))

    markup = wrap_in_divs("Welcome to news", "Other")
    unpaired_rows = [
        (50, None, markup),
        (51, "no url", markup),
        (52, "//b.example", markup),
        (None, "//c", markup),
    ]
    rows += [
        *unpaired_rows,
        (53, "http://a.example/news/07x", None),
        (54, "http://a.example/x", ""),
    ]
    expected += [
        *((row[0], "Welcome to news Other") for row in unpaired_rows),
        (53, ""),
        (54, ""),
    ]
    rows += [
        rows[0],
        (55, *rows[0][1:]),
        (56, rows[2][1], rows[4][2].replace("y 4", "y")),
    ]
    expected += [(0, "Story 0"), (55, "Story 0"), (56, "Story")]
    assert_same_rows(run_extraction(spark, rows, run_pages=3), expected)


def test_removes_article_prose_only_if_repeated_site_wide(spark):
    def make_content_lines(page_id):
        n_lines = 20_000 if page_id == 9 else 1
        return [f"Line {n} of {page_id}." for n in range(n_lines)] + ["A saying."] * (
            page_id < 5
        )

    def make_page(page_id):
        paragraphs = [*make_content_lines(page_id), "We may earn a commission."]
        return f"<article>{''.join(f'<p>{line}' for line in paragraphs)}</article>"

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(10)]
    assert_same_rows(
        run_extraction(spark, rows),
        [(n, " ".join(make_content_lines(n))) for n in range(10)],
    )
