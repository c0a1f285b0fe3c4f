"""Tests for wrapper induction on synthetic sites."""

import random
from itertools import groupby, product

import pytest

from balcao.functions.expressions import create_literal_df
from balcao.llm.page_tree import ElementKind, parse
from balcao.llm.wrappers import (
    Slot,
    TreeMatcher,
    Wrapper,
    extract_main_text,
    extract_host_texts,
)
from tests.llm.corpus import generate_text
from tests.support import sort_rows, collect_sorted_rows


def unmarked_page(number):
    """Return the HTML and expected main text of a page without semantic markup.

    Its template can only be separated from its content by comparison with other pages of the site.
    """
    rng = random.Random(number)
    title, *paragraphs = (
        generate_text(rng, length) for length in [4, *[40] * rng.randint(1, 5)]
    )
    links = "".join(
        f'<div><a href="/{n}">{generate_text(rng, 3)}</a></div>'
        for n in range(rng.randint(2, 5))
    )
    html = f"""<div class=a>Gazette of Nowhere</div>{"<div class=b>Closed on Sundays</div>" * (number % 3 > 0)}
        <div class=c><h1>{title}</h1><div class=d>{"".join(f"<p>{text}" for text in paragraphs)}</div>
        <div class=e>Pass it on</div></div><div class=f>{links}</div>
        <div class=g>Visitor {number}</div>All rights kept"""
    return html, " ".join([title, *paragraphs])


def test_constant_nodes_are_template_and_varying_slots_are_content():
    pages, articles = zip(*map(unmarked_page, range(6)))
    assert extract_host_texts(pages) == list(articles)
    assert "Pass it on" in extract_host_texts(pages[:1])[0]


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_template():
    html, article = unmarked_page(1)
    assert all(article in text for text in extract_host_texts([html] * 9))
    pages = [
        f"<article><p>own words number {number} of many</p><p>a motto</p></article>"
        for number in range(3)
    ]
    assert (
        extract_host_texts(pages * 3)
        == [f"own words number {number} of many a motto" for number in range(3)] * 3
    )


def test_tree_matcher_finds_maximum_order_preserving_matching():
    root, first_page = Slot(ElementKind("#page"), None), parse(
        "<h2>x</h2><ul><li>x</ul><p>x"
    )
    matcher = TreeMatcher()
    pending = [(root, first_page)]
    for slot, node in pending:
        pending += [
            (child_slot, nodes[0]) for child_slot, nodes in matcher.merge(slot, node)
        ]
    assert [
        TreeMatcher().score(root, page)
        for page in (first_page, parse("<p>y</p><ul><li>y</ul><h2>y</h2>"))
    ] == [8, 4]


@pytest.mark.parametrize(
    "lengths", [(3, 5, 4), (40, 55, 47, 34, 8), (700, 900, 800)], ids=str
)
def test_constant_block_after_variable_length_articles_is_template(lengths):
    rng = random.Random(0)
    articles = [
        [(f"part {length}.{n}", generate_text(rng, 20)) for n in range(length)]
        for length in lengths
    ]
    bodies = [
        "".join(f"<h2>{title}</h2><p>{text}</p>" for title, text in sections)
        for sections in articles
    ]
    pages = [
        f"<div class=c>{body}<div class=e>Pass it on</div></div>" for body in bodies
    ]
    assert extract_host_texts(pages) == [
        " ".join(map(" ".join, sections)) for sections in articles
    ]


@pytest.mark.parametrize("held", [1, 500, 1 << 20])
def test_wide_tree_matching_equals_full_dp_table_for_any_memory_limit(
    monkeypatch, held
):
    def compute_reference_score(slot, node):
        if slot.kind != node.kind:
            return 0
        nodes = [
            next(run) for _, run in groupby(node.children, lambda child: child.shape)
        ]
        scores = [[0] * (len(nodes) + 1) for _ in range(len(slot.children) + 1)]
        for (i, child_slot), (j, child) in product(
            enumerate(slot.children), enumerate(nodes)
        ):
            scores[i + 1][j + 1] = max(
                scores[i][j + 1],
                scores[i + 1][j],
                scores[i][j] + compute_reference_score(child_slot, child),
            )
        return 1 + scores[-1][-1]

    monkeypatch.setattr("balcao.llm.wrappers._HELD_CELLS", held)
    monkeypatch.setattr("balcao.llm.wrappers._HELD_SCORES", held)
    rng, wrapper = random.Random(0), Wrapper()
    fragments = [
        "<h2>x</h2>",
        "<p>x</p>",
        "<div>x</div>",
        "<div><p>x</p>x</div>",
        "<div><h2>x</h2><p>x</p></div>",
    ]
    *_, root = wrapper.learn(parse("".join(rng.choices(fragments, k=100))))[
        0
    ].slot.lineage()
    for width in (120, 3, 90):
        page, existing_slots = parse("".join(rng.choices(fragments, k=width))), set(
            root.children
        )
        expected_score = compute_reference_score(root, page)
        assert TreeMatcher().score(root, page) == expected_score
        merged = TreeMatcher().merge(root, page)
        assert (
            1
            + sum(
                compute_reference_score(slot, run[0])
                for slot, run in merged
                if slot in existing_slots
            )
            == expected_score
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp; \n c<b>d</b>e<br>f<p>g < h",
            "a&b <i> é cde f g < h",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><main><article><header><h1>T</h1></header>x<footer>f</footer></main>",
            "T x",
        ),
        (
            "<div class='cookie-notice'>c</div><div id=sideBar2 role=complementary>s</div><p>x<form>f</form><aside>a",
            "x",
        ),
        (
            "<article><p>x<div class=ad>ad</div><p>y</article><section id=comments><article>c</article></section>",
            "x y",
        ),
        (
            "<p>x<span hidden>h</span><button>b</button><svg><text>s</text></svg>y<p style='display: none'>z",
            "xy",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>the whole page</div></form>",
            "T the whole page",
        ),
        (
            "<article><ul><li><a href=/>x</a><li>y</ul><table><tr><td>1<td>2<tr><td>3</table></article>",
            "x y 1 2 3",
        ),
        ("<nav>only a menu</nav>", ""),
        ("plain text <unclosed", "plain text"),
        pytest.param("<div>w " * 5000, " ".join(["w"] * 5000), id="deep"),
        pytest.param(
            "<h2>w</h2><p>w</p>" * 20_000, " ".join(["w"] * 40_000), id="wide"
        ),
    ],
)
def test_html_is_parsed_leniently(html, text):
    assert extract_host_texts([html, html]) == [text, text]


@pytest.mark.parametrize("depth", [198, 199, 200, 5000])
@pytest.mark.parametrize("opener", ["<div>", "<b>", "<section><font>"])
def test_semantic_markup_is_respected_at_any_nesting_depth(opener, depth):
    boilerplate_html = "<nav>n</nav><p>x<span hidden>h</span></p><div class=ad><p>ad</div><p>y</p><footer>f</footer>"
    article_html = "<header>h</header>beside<article><header><h1>T</h1></header><p>x<svg><g>s</g></svg></article>"
    for html, text in [(boilerplate_html, "x y"), (article_html, "T x")]:
        assert extract_host_texts([opener * depth + html] * 2) == [text] * 2


def test_extracts_every_row_with_skewed_hosts_and_pages(spark, executed_plans):
    rows = [
        (n, f"HTTP://user@big.example:80/{n}", *unmarked_page(n)) for n in range(200)
    ]
    rows += [
        (n, f"https://small.example/{n}", *unmarked_page(n)) for n in range(200, 206)
    ]
    rows += [(None, None, "<p>alone", "alone")] * 100 + [
        (300, "http://big.example", None, ""),
        (301, "", "", ""),
    ]
    pages_df = create_literal_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS group")
    with executed_plans.all_scalable(spark):
        actual = collect_sorted_rows(
            extract_main_text(pages_df.repartition(3), group_pages=25)
        )
    assert actual == sort_rows((page_id, url, text) for page_id, url, _, text in rows)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def extract_texts_by_host(spark, pages, group_pages):
    rows = [
        (page_id, f"https://big.example/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    extracted_df = extract_main_text(
        create_literal_df(spark, rows, "page_id bigint, url string, html string"),
        group_pages,
    )
    return [
        text for _, text in sorted(extracted_df.select("page_id", "text").collect())
    ]


@pytest.mark.parametrize("group_pages", [1, 8, 1000])
def test_constant_blocks_of_rare_layout_are_template_for_any_group_size(
    spark, group_pages
):
    pages, articles = map(list, zip(*map(unmarked_page, range(200))))
    for index in range(0, 200, 50):
        pages[index] = pages[index].replace(
            "<div class=d>", "<div class=d><div>From our archive</div>"
        )
    assert (
        extract_texts_by_host(spark, pages, group_pages)
        == extract_host_texts(pages)
        == articles
    )


def test_duplicates_and_coincidental_repeats_across_groups_are_not_template(
    spark, monkeypatch
):
    monkeypatch.setattr("balcao.llm.runtime.BROADCAST_BYTES", -1)
    rng = random.Random(0)
    articles = [(f"desk {number % 5}", generate_text(rng, 30)) for number in range(40)]
    articles += [(f"reprint {number % 50}", articles[0][1]) for number in range(100)]
    pages = [
        f"<article><div class=a>{label}</div><div class=b>{body}</div></article>"
        for label, body in articles
    ]
    assert extract_texts_by_host(spark, pages, 4) == [
        " ".join(article) for article in articles
    ]


def test_template_detection_across_groups_ignores_content_outside_main(spark):
    pages, articles = zip(*map(unmarked_page, range(12)))
    pages = [
        f"<p>aside {number}</p><main>{html}</main>" for number, html in enumerate(pages)
    ]
    assert extract_texts_by_host(spark, pages, 3) == list(articles)
