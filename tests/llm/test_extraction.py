"""Tests for wrapper induction and main text extraction. All sites are synthetic."""

import html
import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from linkaudit.llm.extraction import (
    extract_article_blocks,
    extract_main_text,
    infer_wrappers,
)
from linkaudit.llm.html_tokens import tokenize
from linkaudit.llm.queries import page_texts
from linkaudit.llm.wrappers import (
    REPEAT,
    as_wrapper,
    dump_wrapper,
    generalize,
    load_wrapper,
    page_term,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, read_rows

# Layouts whose sections are identified by semantic tags, classes or IDs.
SEMANTIC_TEMPLATES = {
    "semantic": "<header><h1>Site</h1>{menu}</header><main><article><header>{title}</header>{body}"
    "<footer>{noise}</footer></article><section id=comments>{comments}</section></main>"
    "<aside>{noise}</aside><form><p>{noise}</p></form><footer>{fixed}</footer>",
    "classes": "<div class='cookie-bar'>{fixed}</div><div id=topNav>{menu}</div>"
    "<div class='wrap has-sidebar'><div class=post>{title}<div class=entry>{body}"
    "<div class='ad-slot'>{noise}</div></div></div><div class=sidebar><p>{noise}</p></div></div>"
    "<div class=comment-list>{comments}</div>",
    "one form": "<form><nav>{menu}</nav><article>{title}{body}<div hidden>{noise}</div>"
    "<article>{noise}</article></article></form>",
    "bare": "<nav>{menu}</nav>{title}{body}<footer>{fixed}</footer>",
}
# Layouts with less conventionally marked boilerplate inside or next to the article.
EMBEDDED_BOILERPLATE_TEMPLATES = {
    "teaser": "<main><article>{title}{body}</article>"
    "<article><h2><a href=x>Read on</a></h2><p>{noise}</p></article></main>",
    "heading": "<main>{title}{body}<section><h3>12 Comments</h3>{comments}</section></main>",
    "compounds": "<div id=maincontent>{title}{body}<div class=adbox>{noise}</div>"
    "<div id=commentlist>{comments}</div><div class=ad1>{noise}</div><p id=comment17>{noise}</div>",
    "attributes": "<article>{title}{body}<div aria-label=Advertisement>{noise}</div>"
    "<div data-ad-slot=1>{noise}</div><div itemprop=comment>{noise}</div></article>",
    "own elements": "<app-nav>{noise}</app-nav>{title}{body}<site-footer>{noise}</site-footer>",
    "label": "<article>{title}{body}<div><label>{noise}</label><input></div></article>",
}
# Layouts whose boilerplate can only be identified by comparing pages.
OPAQUE_TEMPLATES = {
    "opaque": "<div class=a>{menu}</div><div class=b><p>{fixed}</p><p>{fixed}</p></div>"
    "<div class=c>{title}{body}<div class=d>{fixed}</div></div><div class=e>{comments}</div>",
    "classless": "{sometimes}<div>{menu}</div><div>{title}{body}</div><div><p>{fixed}</p></div>",
    "table": "<table><tr><td colspan=2>{fixed}<tr><td>{menu}<td>{title}{body}<td>{noise}</table>",
    "numbered": "<div class=c1>{menu}</div><div class=c2>{noise}</div><div class=c3>{body}</div>"
    "<div class=c4><p>{noise}</p></div><div class=c5>{comments}</div><div class=c6>{fixed}</div>",
    "boxes": "<div class=box>{noise}</div><div class=box>{title}{body}</div>"
    "<div class=box>{comments}</div><div class=box>{noise}</div><div class=box>{fixed}</div>",
    "untitled": "{sometimes}<div>{noise}</div><div>{menu}</div><div>{body}</div><div>{noise}</div>"
    "<div>{comments}</div><div><p>{fixed}</p><p>{fixed}</p></div>",
}
HTML_FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "div p li ul h1 nav article td table".split()
        for slash in "/ "
    ),
    *(
        "<div>",
        "<p>",
        "<li>",
        "<h1>",
        "<td>",
        "<article>",
        "<div class=x>",
        "<div class=y>",
    ),
    *(
        "<a href=x>",
        "</a>",
        "<br>",
        "<!--",
        "<script>",
        "<",
        "&",
        "one ",
        "two",
        "three",
    ),
]
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join)


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    rng = random.Random(seed)

    def generate_line(min_words: int, max_words: int) -> str:
        return " ".join(
            generate_text(
                rng.getrandbits(32), rng.randint(min_words, max_words)
            ).split()
        )

    title = generate_line(3, 8)
    lines = [generate_line(20, 60) for _ in range(rng.randint(2, 7))]
    block_templates = ["<p>{}</p>"] * 4 + [
        "<p><b>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<pre>{}</pre>",
    ]
    markup = layout.format(
        title=f"<h1>{title}</h1>",
        body="".join(rng.choice(block_templates).format(text) for text in lines),
        menu="<ul>"
        + "".join(f"<li><a href=/>{generate_line(1, 2)}</a>" for _ in lines)
        + "</ul>",
        comments="".join(
            f"<div class=k><p>{generate_line(20, 40)}</p></div>" for _ in range(12)
        ),
        sometimes=rng.choice(["", "<div>We have moved.</div>"]),
        noise=generate_line(10, 20),
        fixed=generate_text(0, 300),
    )
    article = "\n".join([title, *lines] if "{title}" in layout else lines)
    return f"<html><head><title>{title}</title><body>{markup}", article


def parse(markup: str):
    return page_term(tokenize(markup))


def induce_wrapper(*pages: str):
    return reduce(generalize, (as_wrapper(parse(markup)) for markup in pages))


def extract(markup: str, wrapper=None) -> str:
    parsed = parse(markup)
    return "\n".join(extract_article_blocks(parsed, wrapper or parsed))


def count_extraction_errors(
    spark, pages_by_host: dict[str, list[tuple[str, str]]]
) -> dict[str, int]:
    """Count incorrectly extracted pages per host, omitting hosts with no errors."""
    pages = [
        (host, *host_page)
        for host, host_pages in pages_by_host.items()
        for host_page in host_pages
    ]
    rows = [
        (n, f"http://{host}.example/{n}", markup)
        for n, (host, markup, _) in enumerate(pages)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    text_by_id = dict(extracted_df.select("page_id", "text").collect())
    return dict(
        Counter(
            host for n, (host, _, text) in enumerate(pages) if text_by_id[n] != text
        )
    )


def term_matches(term, element) -> bool:
    """Return whether a wrapper term matches a page element under strict regex semantics."""
    if term.tag != element.tag or term.body is None:
        return term.tag == element.tag
    children, positions = element.body, {0}
    for subterm in term.body:
        next_positions = set()
        for i, child in enumerate(children):
            can_start = i in positions or (
                subterm.tag == REPEAT and i in next_positions
            )
            if can_start and any(
                term_matches(member, child) for member in subterm.members
            ):
                next_positions.add(i + 1)
        positions = next_positions | (positions if subterm.optional else set())
    return len(children) in positions


@pytest.mark.parametrize(
    "first, second, expression",
    [
        (
            "<h1>a</h1><nav>b</nav>",
            "<h1>c</h1><nav>b</nav>",
            "<h1>[#SLOT] <nav>[#FIXED]",
        ),
        ("<h1>a</h1>", "<nav>b</nav><h1>a</h1>", "<nav>[#FIXED]? <h1>[#FIXED]"),
        ("<div>a</div>", "<div>b</div><div>c</div>", "(<div>[#SLOT])+"),
        (
            "<div>a</div><div>b</div>",
            "<div>a</div><div>c</div>",
            "<div>[#FIXED] <div>[#SLOT]",
        ),
        (
            "<div id=q>a</div><div id=r>b</div>",
            "<div id=q>a</div><div id=r>c</div>" * 3,
            "(<div.q>[#FIXED]? <div.r>[#SLOT]?)+",
        ),
    ],
)
def test_generalizes_mismatches_to_slots_optionals_and_repeats(
    first, second, expression
):
    assert str(induce_wrapper(first, second)) == f"<#page>[{expression}]"


@settings(max_examples=400, deadline=None)
@example(["", "", "a<br>b", "a<td>b</td>c"])
@given(st.lists(TAG_SOUP, min_size=4, max_size=7))
def test_merged_wrapper_matches_all_training_pages(pages):
    partial_wrappers = [
        load_wrapper(dump_wrapper(induce_wrapper(*pages[start::2]))) for start in (0, 1)
    ]
    wrapper = generalize(*partial_wrappers)
    for markup in pages:
        assert term_matches(wrapper, parse(markup))
        assert isinstance(extract(markup, wrapper), str)


@pytest.mark.parametrize("name", SEMANTIC_TEMPLATES)
def test_extracts_semantic_page_without_wrapper(name):
    for markup, article in (page(SEMANTIC_TEMPLATES[name], seed) for seed in range(20)):
        assert extract(markup) == article


@pytest.mark.parametrize("name", EMBEDDED_BOILERPLATE_TEMPLATES)
def test_removes_embedded_boilerplate_with_or_without_wrapper(name):
    pages = [page(EMBEDDED_BOILERPLATE_TEMPLATES[name], seed) for seed in range(12)]
    wrapper = induce_wrapper(*(markup for markup, _ in pages))
    for markup, article in pages:
        assert extract(markup) == extract(markup, wrapper) == article


@pytest.mark.parametrize("name", ["numbered", "untitled"])
def test_two_page_wrapper_prefers_article_to_longer_boilerplate(name):
    pages = [page(OPAQUE_TEMPLATES[name], seed) for seed in range(2)]
    wrapper = induce_wrapper(*(markup for markup, _ in pages))
    assert all(extract(markup, wrapper) == article for markup, article in pages)


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>at <local-time>noon</local-time> sharp", "at noon sharp"),
        (
            "<article><h1>a</h1><h2>Comments</h2><p>b<div class=ad39f>c",
            "a\nComments\nb\nc",
        ),
        ("<article><h1>a</h1><section aria-label='Social life'><p>b", "a\nb"),
        ("<p>a &amp;lt; &#233;&#x20BB7;&nbsp;\n b &copy</p>", "a &lt; é𠮷 b ©"),
        (
            "<P>un<B>bro</B>ken<br/>next<!-- <p>no</p> --> <a href='a>b'>on</a>",
            "unbroken\nnext on",
        ),
        (
            "<script>a='</p><p>no'</script><style>p{}</style>1 < 2<svg><g>no</g></svg>",
            "1 < 2",
        ),
        ("<p>a <span class=ad>no <span>no</span> no</span><button>no</button>b", "a b"),
        (
            "<article><p><a href=x>only a link</a></p><table><tr><td>1<td>2",
            "only a link\n1\n2",
        ),
        (
            "<main><section><p>one</section><section><p>two more</section></main>",
            "one\ntwo more",
        ),
        ("<nav><a href=x>no</a></nav><footer>no</footer>", ""),
        (
            "<ul><li><a href=x>no</a></ul><h1><a href=x>title</a></h1><p>text",
            "title\ntext",
        ),
        (
            "<nav><a href=x>never closed</a><article><h1>title</h1><p>text",
            "title\ntext",
        ),
        (
            "<div class='with-sidebar'><p>text<h2 id=related-work>more</h2></div>",
            "text\nmore",
        ),
        ("<article><header><h2>title</h2><p>by nobody</header><p>text", "title\ntext"),
        (
            "<main><h1>title</h1><table><tr><td>one<td>two<tr><td>3",
            "title\none\ntwo\n3",
        ),
        (
            "<div class=x><h1>a</h1><p>b</div><div>n</div><div class=x><p>c<p>d</div>",
            "a\nb\nc\nd",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<div>line</div>" * 20_000, "\n".join(["line"] * 20_000)),
        ("<div>" * 5000 + "deep<p>er", "deep\ner"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:30],
)
def test_handles_markup_edge_cases_and_character_references(markup, text):
    assert extract(markup) == text


@pytest.mark.parametrize(
    "unclosed",
    ["<div>" * 100, "<div>" * 5000, "<div>" * 200 + "<form>", "<main>" * 200],
    ids=len,
)
def test_removes_boilerplate_at_any_nesting_depth(unclosed):
    markup = (
        f"{unclosed}<nav><div>no</div>no</nav><article><h1>title</h1><p>one"
        "<div class=ad><div>no</div>no</div><p hidden>no<p>two<aside><p>no</aside></article>"
    )
    wrapper = load_wrapper(dump_wrapper(induce_wrapper(markup, markup)))
    assert extract(markup) == extract(markup, wrapper) == "title\none\ntwo"


def test_wrapper_size_is_bounded_for_host_without_template():
    rng = random.Random(0)

    def generate_markup(depth: int) -> str:
        class_names = ("".join(rng.choices("bcdfg", k=2)) for _ in range(3))
        return (
            "".join(
                f"<div class={n}>{generate_markup(depth - 1)}</div>"
                for n in class_names
            )
            if depth
            else "x"
        )

    assert (
        len(dump_wrapper(induce_wrapper(*(generate_markup(4) for _ in range(40)))))
        < 100_000
    )


def test_infers_wrappers_for_all_layouts_across_partitions(spark, as_if_large):
    layouts = [*SEMANTIC_TEMPLATES.values(), *OPAQUE_TEMPLATES.values()]
    pages = [
        (f"http://s{n % 10}.example/{n}", *page(layouts[n % 10], n)) for n in range(140)
    ]
    pages += [("HTTPS://mixed.example:8/", *page(layouts[n % 5], n)) for n in range(40)]
    pages += [("http://copies.example/", *page(SEMANTIC_TEMPLATES["classes"], 1))] * 30
    long_text = "\n".join(f"Line {n}." for n in range(20_000))
    pages += [
        (None, None, ""),
        ("", "", ""),
        (None, long_text.replace("\n", "<p>"), long_text),
    ]
    rows = [(n % 200 or None, url, markup) for n, (url, markup, _) in enumerate(pages)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )

    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.url))

    assert to_multiset(extracted_df) == to_multiset(
        (*row[:2], article) for row, (_, _, article) in zip(rows, pages)
    )
    page_counts = dict(infer_wrappers(pages_df).select("host", "n_pages").collect())
    assert page_counts["mixed.example"] == 40 and sum(page_counts.values()) == len(rows)


def make_anchored_page(seed: int, n_blocks: int = 0) -> tuple[str, str]:
    """Build a page whose article ends with a subheading and extra blocks, each with a unique ID."""
    lines = [f"Step {n} of guide {seed}" for n in range(n_blocks + 1)]
    suffix = f"<h2 id=guide-{seed}>{lines[0]}</h2>"
    suffix += "".join(
        f"<div id=s{seed}-{n}>{line}</div>" for n, line in enumerate(lines[1:])
    )
    markup, article = page(
        OPAQUE_TEMPLATES["opaque"].replace("{body}", "{body}" + suffix), seed
    )
    return markup, "\n".join([article, *lines])


def test_removes_boilerplate_despite_page_specific_ids_and_wide_elements(spark):
    anchored_pages = [make_anchored_page(seed) for seed in range(200)]
    notices = "".join(f"<div class=n{n}>Rule {n} applies.</div>" for n in range(60))
    pages_by_host = {
        "small": anchored_pages[:5],
        "large": [*anchored_pages, make_anchored_page(200, n_blocks=300)],
        "odd": [*anchored_pages[:5], make_anchored_page(5, n_blocks=49)],
        "nodes": [
            page(OPAQUE_TEMPLATES["opaque"].replace("class=c", f"id=node-{n}"), n)
            for n in range(99)
        ],
        "wide": [
            page(f"<div class=c>{{title}}{{body}}{notices}</div>", n) for n in range(9)
        ],
    }
    assert count_extraction_errors(spark, pages_by_host) == {}


def make_sectioned_page(section: int, seed: int) -> tuple[str, str]:
    """Build a page with a per-section layout: 20 small divs and the article two levels deep."""
    boxes = "".join(f"<div class=b{section}-{n}>Box {n}</div>" for n in range(20))
    return page(
        f"<div class=s{section}>{boxes}<div class=w>{OPAQUE_TEMPLATES['opaque']}</div></div>",
        seed,
    )


def test_extracts_articles_from_hosts_with_many_layouts(spark, as_if_large):
    pages_by_host = {
        f"layouts{n}": [make_sectioned_page(seed % n, seed) for seed in range(5 * n)]
        for n in (2, 20, 100)
    }
    assert count_extraction_errors(spark, pages_by_host) == {}


def test_opaque_layout_requires_wrapper_to_remove_boilerplate():
    wrapper = induce_wrapper(
        *(page(OPAQUE_TEMPLATES["opaque"], seed)[0] for seed in range(5))
    )
    unseen_markup, article = page(OPAQUE_TEMPLATES["opaque"], 99)
    assert extract(unseen_markup, wrapper) == article != extract(unseen_markup)


def test_article_repeated_on_every_page_is_not_treated_as_boilerplate():
    markup, article = page(SEMANTIC_TEMPLATES["classes"], 1)
    pages = [
        f"{markup}<div class=z>{generate_text(seed, 60)}</div>" for seed in range(5)
    ]
    assert extract(pages[0], induce_wrapper(*pages)) == article


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(empty_df).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for row in read_rows(medium_tables, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert to_multiset(page_texts(spark, medium_tables)) == to_multiset(expected)
