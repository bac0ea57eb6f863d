"""Extract the main text of web pages using a wrapper inferred from all pages of each host."""

from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    xxhash64,
)

from linkaudit.batches import Rows, get_columns_ddl, map_rows
from linkaudit.llm.html_tokens import HEADINGS, PROSE, tokenize
from linkaudit.llm.texts import utf8
from linkaudit.llm.urls import url_host
from linkaudit.llm.wrappers import (
    HAS_LANDMARK,
    HAS_TITLE,
    PAGE,
    TEXT,
    Term,
    article_digest,
    as_wrapper,
    dump_wrapper,
    generalize,
    prune_boilerplate,
    prune_singletons,
    load_wrapper,
    match,
    name_keys,
    page_term,
    pool_regions,
    with_wildcards,
)
from linkaudit.operators.skew import lookup_join, repartition_if_small
from linkaudit.workspace import materialize

# A page element paired with its matching wrapper term.
MatchedElement = tuple[Term, Term]

_WRAPPER_SCHEMA = "host string, n_pages long, wrapper string"
_MAX_HOSTS_IN_MEMORY = 500
_MERGE_SALTS = 256
_MAX_BARE_REGIONS = 4
_SIGNED_OFFSET = 2**63


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host` from all `n_pages` of its pages (`url`, `html`).

    Each task builds a partial wrapper per host from its own partition. Only these partial wrappers
    are shuffled, and they are merged in two stages, so a large host's pages are never gathered in
    one task. Wrappers have no size cap: they grow with the variety of the host's layouts.
    Single-page hosts have nothing to align and get no wrapper.

    A first pass finds the classes and ids that a host uses in more than one article. All others,
    such as subheading anchors, become wildcards regardless of how the pages are partitioned.
    """
    rows = _prepare_pages(pages).select("host", "html")
    rows = lookup_join(rows, materialize(_find_recurring_names(rows), "names"), "host")
    wrappers = map_rows(
        rows.select("host", "html", "names"), _infer_partial_wrappers, _WRAPPER_SCHEMA
    )
    salt = pmod(xxhash64("wrapper"), lit(_MERGE_SALTS))
    for keys, is_last in ((["host", salt], False), (["host"], True)):
        sorted_wrappers = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_rows(
            sorted_wrappers,
            partial(_merge_partial_wrappers, is_last=is_last),
            _WRAPPER_SCHEMA,
        )
    return wrappers.filter(col("n_pages") > 1)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's `page_id`, `url` and the article `text` in its `html`, one block per line.

    Each page is matched against its host's wrapper, taken from `wrappers` or inferred from `pages`.
    The article is the subtree whose slots contain the most prose across the host. Content repeated
    across the host's pages, link lists and elements marked up as boilerplate (menus, headers,
    footers, sidebars, notices, ads, forms, comments) are excluded. A page or subtree that no
    wrapper covers is scored on its own statistics.

    Null, empty or boilerplate-only HTML produces empty text. Pages without a URL share one host.
    Duplicate rows are preserved, and duplicates of a page do not cause its article to be treated
    as template content. Pages are never truncated. Empty input produces no rows.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages), "wrappers")
    rows = lookup_join(
        _prepare_pages(pages, "page_id"), wrappers.select("host", "wrapper"), "host"
    )
    schema = f"{get_columns_ddl(pages, 'page_id')}, url string, text string"
    return map_rows(rows.select("page_id", "url", "html", "wrapper"), _extract, schema)


def extract_article_blocks(element: Term, term: Term) -> Iterator[str]:
    """Descend to the element that contains the article and yield its text blocks."""
    pairs = match(term, element)
    content = [
        pair for pair in pairs if not (pair[0].is_furniture or pair[1].is_template)
    ]
    containers = [pair for pair in content if pair[0].tag.element not in PROSE]
    prose = [pair for pair in content if pair[0].tag.element in PROSE - {"h1"}]
    best = max(containers, key=_score_candidate, default=None)
    if element.tag.element == "article":
        yield from _blocks(pairs)
    elif (
        best
        and 2 * sum(map(_score_candidate, prose)) < _score_candidate(best)
        and not _is_whole_article(element, best)
    ):
        yield from _extract_blocks_around(best, pairs)
    elif content:
        yield from _blocks(
            pair for pair in pairs if not _is_bare_menu(pair[0], element)
        )


def _is_whole_article(element: Term, best: MatchedElement) -> bool:
    """Check if an element is marked up as the article and has its title, unlike its best child."""
    has_article_markup = element.tag.element == "main" or element.tag.hint == "article"
    has_title = any(child.tag.element == "h1" for child in element.body)
    return has_article_markup and has_title and not best[0].marks


def _is_bare_menu(child: Term, parent: Term) -> bool:
    """Check if `child` is an unlabeled menu: links in a list or directly under the page root."""
    is_standalone = parent.tag == PAGE or child.tag.element in ("ul", "ol")
    return child.is_links and is_standalone and not child.marks


def _extract_blocks_around(
    best: MatchedElement, pairs: list[MatchedElement]
) -> Iterator[str]:
    """Yield the text of `best` and its article siblings, with the preceding title and lead."""
    article_elements = _find_article_siblings(best, pairs)
    needs_title = not best[0].marks & HAS_TITLE
    in_lead = False
    for element, term in pairs:
        if element in article_elements:
            yield from extract_article_blocks(element, term)
            needs_title = False
        elif in_lead and (needs_title or element.tag.element in PROSE):
            yield from _blocks([(element, term)])
        elif needs_title and element.marks & HAS_TITLE:
            # A heading inside boilerplate is the title only if it is known to vary across pages.
            titles = [
                (title, slot)
                for title, slot in _find_titles(element, term, ["h1"])
                if (
                    slot.digest is None
                    if element.is_furniture
                    else not slot.is_template
                )
            ]
            yield from _blocks(titles)
            in_lead = bool(titles)


def _find_article_siblings(
    best: MatchedElement, pairs: list[MatchedElement]
) -> set[Term]:
    """Return the best element and any siblings with the same tag that continue its article.

    Containers without a class may be unrelated page regions. They are included if the wrapper
    repeats them, or if they act as paragraphs: under one title, or many in a row. Next to an
    `article` element with a title, untitled siblings are treated as teasers or comments.
    """
    body, slot = best
    if body.tag.element == "article" and body.marks & HAS_TITLE:
        pairs = [pair for pair in pairs if pair[0].marks & HAS_TITLE]
    class_name = body.tag.name.partition("~")[0]
    continuation_tag = (
        body.tag._replace(name=f"{class_name}~prose") if class_name else body.tag
    )
    siblings = [pair for pair in pairs if pair[0].tag in (body.tag, continuation_tag)]
    under_title = any(element.tag.element == "h1" for element, _ in pairs)
    are_paragraphs = not body.tag.name and (
        under_title or len(siblings) > _MAX_BARE_REGIONS
    )
    include_all = class_name or body.tag.element == "section" or are_paragraphs
    candidates = (
        pair for pair in siblings if not (pair[1].is_template or pair[1].is_links)
    )
    return {
        body,
        *(element for element, term in candidates if include_all or term is slot),
    }


def _score_candidate(part: MatchedElement) -> float:
    """Score a candidate by its average amount of prose, weighted by article heuristics."""
    element, term = part
    multiplier = (
        (8 if element.marks & HAS_LANDMARK else 1)
        * (3 if element.marks & HAS_TITLE and len(element.body) > 1 else 1)
        * (2 if element.tag.hint == "article" else 1)
        / (8 if term.is_constant and not element.marks else 1)
    )
    return multiplier * term.weight / term.count


def _blocks(pairs: Iterable[MatchedElement]) -> Iterator[str]:
    """Yield the text blocks of article elements, skipping embedded boilerplate."""
    for element, term in pairs:
        if element.tag == TEXT:
            yield element.text
        elif element.tag.element in HEADINGS and element.tag.hint == "suspect":
            yield from _blocks(match(term, element))
        elif element.is_furniture:
            if element.tag.element == "header" or "header" in element.tag.name:
                yield from _blocks(_find_titles(element, term, HEADINGS))
        elif _is_plain(element) or not (term.is_template or term.is_links):
            yield from _blocks(match(term, element))


def _is_plain(element: Term) -> bool:
    """Check if an element is regular article text, even if it is a link or is on every page."""
    tag = element.tag
    if tag.element in HEADINGS or tag.element in ("thead", "tr", "th", "td"):
        return True
    return bool(element.marks & HAS_TITLE) or (tag.element in PROSE and not tag.name)


def _find_titles(
    element: Term, term: Term, heading_tags: Collection[str]
) -> Iterator[MatchedElement]:
    if element.tag.element in heading_tags:
        yield element, term
    elif element.tag.hint != "hidden":
        for pair in match(term, element):
            yield from _find_titles(*pair, heading_tags)


def _prepare_pages(pages: DataFrame, *extra_columns: str) -> DataFrame:
    rows = pages.select(
        *extra_columns, col("url").cast("string"), utf8("html").alias("html")
    )
    return repartition_if_small(rows, "url").withColumn("host", url_host(col("url")))


def _parse(html: bytes) -> Term:
    return page_term(tokenize(html.decode("utf-8-sig", errors="replace")))


def _find_recurring_names(pages: DataFrame) -> DataFrame:
    """Return, per `host`, the keys of the class and id `names` used in more than one article."""
    occurrences = map_rows(
        pages, _list_names, "host string, article long, names array<long>"
    )
    return (
        occurrences.select("host", "article", explode("names").alias("name"))
        .groupBy("host", "name")
        .agg((F.min("article") != F.max("article")).alias("recurs"))
        .filter("recurs")
        .groupBy("host")
        .agg(array_join(collect_list(col("name").cast("string")), " ").alias("names"))
    )


def _list_names(pages: Rows) -> Rows:
    for host, html in pages:
        page = prune_boilerplate(_parse(html))
        yield host, article_digest(page) - _SIGNED_OFFSET, [
            key - _SIGNED_OFFSET for key in name_keys(page)
        ]


def _load_names(listed: str | None) -> set[int]:
    return {int(key) + _SIGNED_OFFSET for key in (listed or "").split()}


def _infer_partial_wrappers(pages: Rows) -> Rows:
    wrappers: dict[str, Term] = {}
    load_cached = lru_cache(_MAX_HOSTS_IN_MEMORY)(_load_names)
    for host, html, names in pages:
        wrapper = as_wrapper(
            with_wildcards(prune_boilerplate(_parse(html)), load_cached(names))
        )
        if existing := wrappers.pop(host, None):
            wrapper = generalize(existing, wrapper)
        wrappers[host] = wrapper
        if len(wrappers) > _MAX_HOSTS_IN_MEMORY:
            lru_host = next(iter(wrappers))
            yield _wrapper_row(lru_host, wrappers.pop(lru_host))
    yield from (_wrapper_row(host, wrapper) for host, wrapper in wrappers.items())


def _merge_partial_wrappers(partial_wrappers: Rows, is_last: bool) -> Rows:
    for host, rows in groupby(partial_wrappers, itemgetter(0)):
        wrappers = (load_wrapper(serialized) for _, _, serialized in rows)
        wrapper = reduce(
            lambda a, b: pool_regions(generalize(a, b)), map(pool_regions, wrappers)
        )
        yield _wrapper_row(host, prune_singletons(wrapper) if is_last else wrapper)


def _wrapper_row(host: str, wrapper: Term) -> tuple[str, int, str]:
    return host, wrapper.count, dump_wrapper(wrapper)


def _extract(pages: Rows) -> Rows:
    load_cached = lru_cache(_MAX_HOSTS_IN_MEMORY)(load_wrapper)
    for page_id, url, html, serialized in pages:
        page = _parse(html)
        yield page_id, url, "\n".join(
            extract_article_blocks(
                page, load_cached(serialized) if serialized else page
            )
        )
