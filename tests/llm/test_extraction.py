"""Tests for wrapper induction and main-text extraction. All pages are synthetic."""

import json
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm.extraction import extract_text, learn_wrappers
from farflung.llm.main_text import find_article_blocks
from farflung.llm.wrappers import (
    dumps,
    format_wrapper,
    generalise,
    loads,
    prune_wrapper,
    parse_page,
)
from tests.llm.support import generate_text
from tests.support import assert_same_rows, create_df

MENU = "<ul>" + "<li><a href='/a>b'>Section</a>" * 3 + "</ul>"
LAYOUTS = {
    "marked": """<!DOCTYPE html><html><head><title>{ad}</title><script>x = "<p>no</p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><nav>{menu}</nav></header><!-- <p>no</p> -->
        <div class="cookie-bar">We count visits.</div><main><article>{article}<div class="ad">{ad}</div>
        <section id="comments"><article><p>{comment}</p></article></section></article>
        <aside>{ad}</aside></main><form><p>Write to us</p></form><footer>{ad}</footer>""",
    "unnamed": """<div><div>{menu}</div><div>{ad}</div><div>{article}<div>Tell a friend.</div></div>
        <div><h3>Terms</h3><p>{terms}</p></div></div>""",
    "tabular": """<form><table><tr><td>{menu}<td class="c2">{article}<td class="c3 side">{ad}
        <tr><td>{terms}</table></form>""",
}


def make_page_and_expected_text(layout, page_number):
    blocks = [
        generate_text(25, f"{page_number} {pos}") for pos in range(2 + page_number % 4)
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    boilerplate = {
        "ad": generate_text(8, page_number),
        "comment": generate_text(400, page_number),
        "terms": generate_text(900, "terms"),
    }
    return LAYOUTS[layout].format(
        article=article, menu=MENU, **boilerplate
    ), "\n\n".join(blocks)


def induce_wrapper(*pages):
    return reduce(generalise, (loads(dumps(parse_page(page)[0])) for page in pages))


def extract_article_blocks(html, site_pages=()):
    page, blocks = parse_page(html)
    matched = generalise(induce_wrapper(*site_pages), page) if site_pages else page
    return [blocks[index] for index in find_article_blocks(matched)]


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>A</h1><dl><dt>a<dd>1</dl>",
        "<h1>B</h1><p>new</p><dl><dt>b<dd>2<dt>c<dd>3</dl>",
    )
    assert format_wrapper(wrapper) == (
        "<h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain &lt;b&gt; 1 < 2", ["plain <b> 1 < 2"]),
        (
            "<P>a\n <B>b</B>c<br>d&amp;amp;&#233;<p>&nbsp;<p>e</i></div>",
            ["a bc d&amp;é", "e"],
        ),
        ("<nav>menu</nav><footer>end</footer><p hidden>x</p><style>p{}", []),
        (
            "<article><header><h1>T</h1></header><p><a href=x>link</a></article>",
            ["T", "link"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["plain", "sloppy", "furniture", "header", "deep"],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_article_blocks(html) == extract_article_blocks(html, [html]) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='layout has-sidebar'><h2>{0}</h2><p>{1}</p><aside>no</aside></div>",
        "<div>Skip</div><form><div class=sidebar-layout><h2>{0}</h2><p>{1}<div class=ad>no</div>",
        "<h1>{0}</h1><article class='post category-social'><p>{1}</p></article>",
        "<h1>{0}</h1><article class=social><p>{1}</p></article><article class=comment>{1}{1}</article>",
        "<h2>{0}</h2><p>{1}</p><div id=comments><h3>Replies</h3><p>{1}{1}{1}{1}{1}{1}</p></div>",
        "<h1>{0}</h1><p><ins class=ad>no</ins>{1}<span hidden>no<span>no</span>no</span></p>",
        "<h1>{0}<span class=ad>no</h1><a class=promo><h3>no</h3></a><p><img class=ad>{1}</p>",
        "<div>" * 3000
        + "<nav>no</nav><article><h1>{0}</h1><p>{1}</p></article><footer>no</footer>",
    ],
    ids=[
        "qualified",
        "form",
        "category",
        "misnamed",
        "comments",
        "inline",
        "sloppy-inline",
        "deep",
    ],
)
def test_name_heuristics_remove_boilerplate_and_preserve_article(layout):
    articles = [
        [generate_text(5, seed), generate_text(60, -seed)] for seed in range(1, 7)
    ]
    site_pages = [layout.format(*blocks) for blocks in articles]
    assert all(
        extract_article_blocks(site_pages[0], site_pages[:n_pages]) == articles[0]
        for n_pages in (0, 1, 6)
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<nav>menu</nav><article><h1>{0}</h1><p>{1}</p><p>{2}</p></article>",
        "<div>Welcome</div><div><h1>{0}</h1><div>{1}</div><section>{2}</section></div>",
        "<div>Welcome</div><div><h2>{0}</h2><div>{1}</div><p>{2}</p></div>",
        "<h1>{0}</h1><div>{1}</div><p>{2}</p>",
    ],
)
def test_extraction_is_independent_of_capture_count(layout):
    captures = [
        ["Title", f"Updated 10:{n}", generate_text(80, "story")] for n in range(500)
    ]
    site_pages = [layout.format(*blocks) for blocks in captures]
    assert all(
        extract_article_blocks(site_pages[0], site_pages[:n]) == captures[0]
        for n in (1, 2, 4, 5, 500)
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_headings_and_list_items_shared_by_all_articles(tag):
    recipes = [
        [f"Dish {n}", "Ingredients", "salt", "Method", generate_text(70, n)]
        for n in range(9)
    ]
    layout = f"<{tag}><h1>{{}}</h1><h2>{{}}</h2><ul><li>{{}}</ul><h3>{{}}</h3><p>{{}}</p></{tag}>"
    site_pages = [layout.format(*blocks) for blocks in recipes]
    assert [extract_article_blocks(page, site_pages) for page in site_pages] == recipes


def test_collapses_long_repeated_groups_and_prunes_large_page_to_node_limit():
    group = "".join(f"<h{level}>#text</h{level}>" for level in range(1, 7))
    assert format_wrapper(induce_wrapper(group * 3, group)) == f"({group})+"
    page, _ = parse_page(
        "".join(f"<p class='{generate_text(3, n)}'>text</p>" for n in range(1100))
    )
    assert len(json.loads(dumps(prune_wrapper(page, 2000)))) == 1 + 2000


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("<p> <div> </div> <h2> <li> <hr> a b".split())),
        min_size=2,
    )
)
def test_matching_assigns_each_block_to_exactly_one_slot(page_tokens):
    def collect_block_indices(node):
        return [
            *(node.blocks or ()),
            *(
                block
                for child in node.children
                for block in collect_block_indices(child)
            ),
        ]

    first, *others = map("".join, page_tokens)
    page, blocks = parse_page(first)
    matched = generalise(prune_wrapper(induce_wrapper(*others), 12), page)
    assert sorted(collect_block_indices(matched)) == list(range(len(blocks)))
    assert set(find_article_blocks(matched)) <= set(range(len(blocks)))


def test_extract_text_handles_multiple_sites_and_edge_cases(spark, either_join):
    cases = [
        (f"http://{layout}.example/{i}", *make_page_and_expected_text(layout, i))
        for layout in LAYOUTS
        for i in range(9)
    ]
    cases += [("http://copies.example", *make_page_and_expected_text("marked", 1))] * 9
    long_blocks = [generate_text(5, i) for i in range(5000)]
    cases += [
        (None, None, ""),
        ("?", "", ""),
        (None, "<p>".join(long_blocks), "\n\n".join(long_blocks)),
    ]
    rows = [
        (i % 30 or None, url, html, "extra") for i, (url, html, _) in enumerate(cases)
    ]
    pages = create_df(spark, rows, "page_id long, url string, html string, host string")
    expected = [(*row[:2], case[2]) for row, case in zip(rows, cases)]
    assert_same_rows(extract_text(pages, learn_wrappers(pages)).collect(), expected)
