"""Wrapper induction: infer union-free regular expressions over the tokens of a site's pages.

Each page starts as an expression that matches only itself. Aligning a wrapper with another page
or wrapper generalises it (see Crescenzi, Mecca and Merialdo, "RoadRunner", 2001): mismatched text
becomes a slot, adjacent repeated tags become a repeated group, and other tags missing from one
side become optional. Class and id names that vary across pages become a wildcard.
"""

import json
import re
import zlib
from base64 import b64decode, b64encode
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

from xxhash import xxh64_intdigest

from linkaudit.llm.html_tokens import END, HEADINGS, PROSE, Tag, Text

PAGE, TEXT, REPEAT = Tag("#page"), Tag("#text"), Tag("#repeat")
# Bit flags for what an element contains, excluding boilerplate.
HAS_TITLE, HAS_LANDMARK = 1, 2

_TAG_FLAGS = {"h1": HAS_TITLE, "article": HAS_LANDMARK, "main": HAS_LANDMARK}
_WILDCARD_NAME = "*"
_GENERIC_TAGS = ("div", "td", "tr", "table", "center")
# Headings that introduce reader comments, adverts or related articles, in four languages.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments|replies|leave a (?:comment|reply)|advertisement"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|1 comment",
    re.IGNORECASE,
)
_ARTICLE_CHARS = 200
_MIN_TEMPLATE_PAGES = 3
_MAX_REPEAT_WIDTH = 4
_MAX_REGIONS = 16


@dataclass(slots=True, eq=False)
class Term:
    """A text node, an element with children in `body`, or a repeated group.

    Statistics are summed over the term's `count` occurrences. `weight` is the element's own prose
    length plus the largest weight among its other children, so a list of short records scores low.
    `digest` hashes all the text inside, and `article` hashes the page's main content. `ordinal`
    is a named region's "position/total" among siblings with the same tag. Each of these three
    becomes None once it differs between occurrences. A text node without a digest is a slot.
    """

    tag: Tag
    body: list["Term"] = field(default_factory=list)
    optional: bool = False
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    weight: int = 0
    digest: int | None = None
    article: int | None = None
    ordinal: str | None = None
    marks: int = 0
    text: str = ""

    @property
    def is_furniture(self) -> bool:
        return self.tag.is_furniture

    @property
    def is_constant(self) -> bool:
        """Whether the text is identical across pages with different articles."""
        return self.digest is not None and self.article is None and self.count > 1

    @property
    def is_template(self) -> bool:
        """Whether the term is constant on enough pages to be dropped for that reason alone."""
        return self.is_constant and self.count >= _MIN_TEMPLATE_PAGES

    @property
    def is_article(self) -> bool:
        """Whether a page element has a title and either an article landmark or enough prose."""
        has_content = self.marks & HAS_LANDMARK or self.weight >= _ARTICLE_CHARS
        return bool(self.marks & HAS_TITLE and has_content)

    @property
    def is_links(self) -> bool:
        return 3 * self.link_chars > 2 * self.chars

    @property
    def members(self) -> Sequence["Term"]:
        return self.body if self.tag == REPEAT else (self,)

    def __str__(self) -> str:
        inner = ".*" if self.body is None else " ".join(map(str, self.body))
        if self.tag == REPEAT:
            return f"({inner}){'*' if self.optional else '+'}"
        if self.tag == TEXT:
            return ("#SLOT" if self.digest is None else "#FIXED") + "?" * self.optional
        name = ".".join(filter(None, self.tag[:2]))
        return f"<{name}>[{inner}]" + "?" * self.optional


def page_term(tokens: Iterable[Tag | Text | None]) -> Term:
    """Parse a page's tokens into a term tree, keeping text and dropping elements without any."""
    stack = [Term(PAGE)]
    for token in tokens:
        if token is END:
            if (element := stack.pop()).body:
                stack[-1].body.append(_aggregate_children(element))
        elif isinstance(token, Text):
            text, link_chars = token
            leaf = Term(TEXT, chars=len(text), link_chars=link_chars, text=text)
            leaf.weight, leaf.digest = len(text) - link_chars, xxh64_intdigest(
                text.encode()
            )
            stack[-1].body.append(leaf)
        elif token.element == "article" and _follows_title(stack):
            # By HTML convention, a nested article is a reader comment.
            stack.append(Term(token._replace(hint="suspect")))
        else:
            stack.append(Term(token))
    return _aggregate_children(stack[0])


def name_keys(page: Term) -> set[int]:
    """Return a hash key for each class or id on a page, qualified by its element path."""
    return {key for key, _ in _named_elements(page)}


def with_wildcards(page: Term, recurring_keys: Container[int]) -> Term:
    """Assign the wildcard name to elements whose `name_keys` are not in `recurring_keys`."""
    for key, element in _named_elements(page):
        if key not in recurring_keys:
            element.tag = _wildcard_tag(element.tag)
    return page


def as_wrapper(page: Term) -> Term:
    """Convert a page to an initial wrapper by clearing its text and collapsing simple repeats."""
    article = article_digest(page)

    def convert(term: Term) -> Term:
        term.article, term.text = article, ""
        if term.body:
            term.body = _collapse_repeats(map(convert, _assign_ordinals(term.body)))
        return term

    return convert(page)


def generalize(wrapper: Term, sample: Term) -> Term:
    """Update `wrapper` in place to also match `sample`, which must not be reused afterwards."""
    wrapper.optional |= sample.optional
    wrapper.count += sample.count
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.weight += sample.weight
    if wrapper.digest != sample.digest:
        wrapper.digest = None
    if wrapper.article != sample.article:
        wrapper.article = None
    if wrapper.ordinal != sample.ordinal:
        wrapper.ordinal = None
    if wrapper.body or sample.body:
        wrapper.body = _collapse_repeats(_merge_sequences(wrapper.body, sample.body))
    return wrapper


def match(wrapper: Term, element: Term) -> list[tuple[Term, Term]]:
    """Pair each child of a page element with its wrapper term, or with itself if there is none.

    An article that is identical on all pages of a host is not a template, so it pairs with itself.
    """
    if wrapper is element or not wrapper.body:
        return [(child, child) for child in element.body]
    known_tags = {member.tag for term in wrapper.body for member in term.members}
    candidates = [
        (
            child
            if child.tag in known_tags
            else replace(child, tag=_wildcard_tag(child.tag))
        )
        for child in element.body
    ]
    matched = []
    positions = align(wrapper.body, candidates)
    terms_by_region = {}
    if None in positions:
        _assign_ordinals(candidates)
        terms_by_region = {
            _region_key(member): member
            for term in wrapper.body
            for member in term.members
        }
    for child, candidate, pos in zip(element.body, candidates, positions):
        if pos is None:
            digest_match = terms_by_region.get((candidate.tag, candidate.digest), child)
            term = terms_by_region.get((candidate.tag, candidate.ordinal), digest_match)
        else:
            term = _find_matching_member(wrapper.body[pos], candidate)
        if term.tag != child.tag:
            term = _with_element_size(term, child)
        matched.append(
            (child, child if term.is_template and child.is_article else term)
        )
    return matched


def align(expected: Sequence[Term], found: Sequence[Term]) -> list[int | None]:
    """Return each found term's matching index in `expected`, or None; a group can match many."""
    positions, pos = [], -1
    for term in found:
        if (
            pos < 0
            or expected[pos].tag != REPEAT
            or not _find_matching_member(expected[pos], term)
        ):
            pos += 1
            if pos == len(expected) or not _find_matching_member(expected[pos], term):
                return _best_alignment(expected, found)
        positions.append(pos)
    return positions if pos == len(expected) - 1 else _best_alignment(expected, found)


def pool_regions(wrapper: Term) -> Term:
    """Merge terms that represent the same region at different positions within an element.

    Alignment preserves order, so regions seen in different orders have their page counts split
    across several terms, which may all fall below the template threshold.
    """
    first_by_key: dict[tuple, Term] = {}
    body = []
    for term in wrapper.body:
        unique_members = []
        for member in term.members:
            key = _region_key(member)
            if key and first_by_key.setdefault(key, member) is not member:
                generalize(first_by_key[key], member)
            else:
                unique_members.append(member)
        if unique_members:
            body.append(
                replace(term, body=unique_members) if term.tag == REPEAT else term
            )
    wrapper.body = body
    for term in body:
        for member in term.members:
            pool_regions(member)
    return wrapper


def prune_boilerplate(element: Term) -> Term:
    """Clear the contents of menus, footers and other boilerplate that cannot supply a title."""
    for child in element.body:
        tag = child.tag
        is_heading = (
            tag.element in HEADINGS or tag.element == "header" or "header" in tag.name
        )
        if not child.is_furniture:
            prune_boilerplate(child)
        elif not (is_heading or child.marks & HAS_TITLE):
            child.body = []
    return element


def prune_singletons(wrapper: Term) -> Term:
    """Clear the contents of elements seen only once, since their page has the same information.

    Call this only on a finished wrapper, because any of them could recur on a later page.
    """
    for term in wrapper.body:
        for member in term.members:
            if member.count > 1:
                prune_singletons(member)
            else:
                member.body = []
    return wrapper


def dump_wrapper(wrapper: Term) -> str:
    """Serialise a wrapper, compressing it because it is attached to every page of its host."""

    def encode_term(term: Term) -> list:
        stats = (
            term.count,
            term.chars,
            term.link_chars,
            term.weight,
            term.digest,
            term.article,
        )
        return [term.tag, term.body, term.optional, *stats, term.ordinal]

    payload = json.dumps(wrapper, default=encode_term, separators=(",", ":"))
    return b64encode(zlib.compress(payload.encode())).decode()


def load_wrapper(dumped: str) -> Term:
    def decode_term(tag: list, body: list, *other_fields) -> Term:
        return Term(Tag(*tag), [decode_term(*child) for child in body], *other_fields)

    return decode_term(*json.loads(zlib.decompress(b64decode(dumped))))


def _assign_ordinals(children: list[Term]) -> list[Term]:
    """Set `ordinal` on children that have a non-wildcard name, a title or a landmark."""
    by_tag = defaultdict(list)
    for child in children:
        base_name, _, shape = child.tag.name.partition("~")
        if (
            base_name not in ("", _WILDCARD_NAME)
            or shape == "title"
            or child.tag.element in _TAG_FLAGS
        ):
            by_tag[child.tag].append(child)
    for siblings in by_tag.values():
        for pos, child in enumerate(siblings, 1):
            child.ordinal = f"{pos}/{len(siblings)}"
    return children


def _region_key(term: Term) -> tuple | None:
    """Return a key that identifies a region among its siblings even if it moves, or None."""
    if term.ordinal:
        return term.tag, term.ordinal
    is_unnamed_prose = term.tag.element in PROSE and not term.tag.name
    return None if is_unnamed_prose or term.digest is None else (term.tag, term.digest)


def _named_elements(page: Term) -> Iterator[tuple[int, Term]]:
    stack = [("", page)]
    while stack:
        path, element = stack.pop()
        path = f"{path} {element.tag.element}"
        if element.tag.name.partition("~")[0]:
            yield xxh64_intdigest(
                f"{path}/{element.tag.hint}/{element.tag.name}".encode()
            ), element
        stack += [(path, child) for child in element.body if child.tag != TEXT]


def _wildcard_tag(tag: Tag) -> Tag:
    base_name = tag.name.partition("~")[0]
    return (
        tag._replace(name=_WILDCARD_NAME + tag.name[len(base_name) :])
        if base_name
        else tag
    )


def _with_element_size(wildcard: Term, element: Term) -> Term:
    """Copy a wildcard term with the element's size statistics.

    A wildcard can cover unrelated regions, so it identifies constant text but not region size.
    """
    return replace(
        wildcard,
        chars=element.chars * wildcard.count,
        link_chars=element.link_chars * wildcard.count,
        weight=element.weight * wildcard.count,
        digest=wildcard.digest if wildcard.digest == element.digest else None,
    )


def _follows_title(open_elements: Sequence[Term]) -> bool:
    """Return whether any open article element has a title in its first three children."""
    articles = (term for term in open_elements if term.tag.element == "article")
    return any(
        child.marks & HAS_TITLE for article in articles for child in article.body[:3]
    )


def _aggregate_children(element: Term) -> Term:
    """Aggregate child statistics into a page element and update its tag accordingly."""
    tag, max_child_weight, element.digest = element.tag, 0, 0
    element.marks = _TAG_FLAGS.get(tag.element, 0)
    for child in element.body:
        element.digest = (element.digest * 31 + child.digest) % 2**64
        if not child.is_furniture:
            element.chars += child.chars
            element.link_chars += child.link_chars
            element.marks |= child.marks
            if child.tag.element in PROSE:
                element.weight += child.weight
            else:
                max_child_weight = max(max_child_weight, child.weight)
    element.weight += max_child_weight
    if element.is_furniture and tag.hint != "hidden" and element.is_article:
        # Keep articles that are nested in a page-wide form or an unclosed menu.
        if element.marks & HAS_LANDMARK or tag.hint != "furniture":
            element.tag = tag._replace(hint="")
    elif (
        tag.element in ("div", "section")
        and not element.marks
        and _has_boilerplate_heading(element)
    ):
        element.tag = tag._replace(hint=tag.hint if element.is_furniture else "suspect")
    elif tag.element in _GENERIC_TAGS and not tag.hint:
        # Without descriptive classes, a menu and an article may differ only in their content.
        element.tag = tag._replace(name=f"{tag.name}{_shape_suffix(element)}")
    return element


def _has_boilerplate_heading(element: Term) -> bool:
    first = element.body[0]
    return first.tag.element in HEADINGS and bool(
        _BOILERPLATE_HEADING.fullmatch(first.body[0].text)
    )


def _shape_suffix(element: Term) -> str:
    if element.marks & HAS_TITLE:
        return "~title"
    if element.is_links:
        return "~links"
    return (
        "~prose"
        if sum(child.tag.element in PROSE for child in element.body) > 1
        else ""
    )


def article_digest(page: Term) -> int:
    """Hash a page's titles and longest text nodes to detect duplicate articles across layouts."""
    texts = list(_iter_content_texts(page))
    min_weight = min(max((text.weight for text in texts), default=0), _ARTICLE_CHARS)
    return (
        sum(text.digest for text in texts if text.marks or text.weight >= min_weight)
        % 2**64
    )


def _iter_content_texts(term: Term) -> Iterator[Term]:
    for child in term.body:
        if child.tag == TEXT or child.tag.element == "h1":
            yield child
        elif not child.is_furniture:
            yield from _iter_content_texts(child)


def _find_matching_member(expected: Term, found: Term) -> Term | None:
    """Return the expected term or group member that shares a tag with `found`, or None."""
    tags = (
        {member.tag for member in found.body} if found.tag == REPEAT else (found.tag,)
    )
    for member in expected.members:
        if member.tag in tags:
            return member
    return None


def _match_score(expected: Term, found: Term) -> float:
    member = _find_matching_member(expected, found)
    shorter, longer = sorted((member.chars / member.count, found.chars / found.count))
    same_text = found.digest is not None and member.digest == found.digest
    return 1 + 2 * same_text + (shorter + 1) / (longer + 1)


def _best_alignment(
    expected: Sequence[Term], found: Sequence[Term]
) -> list[int | None]:
    """Find the highest-scoring alignment, skipping terms on either side to resolve mismatches.

    Only pairs that share a tag are scored, so wide elements stay cheap. A chain of pairs stores its
    total score, first pair and tail. A Fenwick tree tracks the best chain from each index onward.
    """
    positions_by_tag = defaultdict(set)
    for pos, term in enumerate(expected):
        for member in term.members:
            positions_by_tag[member.tag].add(pos)
    size = len(expected)
    tree = [(0.0,)] * (size + 1)

    def query_best_chain(pos: int) -> tuple:
        chain, node = tree[0], size - pos
        while node:
            chain = max(chain, tree[node])
            node = node & (node - 1)
        return chain

    for found_pos in reversed(range(len(found))):
        term = found[found_pos]
        # Iterate in ascending order so that no chain uses the same found term twice.
        for pos in sorted(
            {pos for member in term.members for pos in positions_by_tag[member.tag]}
        ):
            tail, node = (
                query_best_chain(pos + (expected[pos].tag != REPEAT)),
                size - pos,
            )
            chain = _match_score(expected[pos], term) + tail[0], found_pos, node, tail
            while node <= size:
                tree[node] = max(tree[node], chain)
                node += node & -node
    positions, chain = [None] * len(found), query_best_chain(0)
    while chain[0]:
        _, found_pos, node, chain = chain
        positions[found_pos] = size - node
    return positions


def _merge_sequences(expected: list[Term], found: list[Term]) -> list[Term]:
    """Merge two sequences in order, marking terms that appear in only one as optional."""
    merged, next_pos = [], 0
    for term, pos in zip(found, align(expected, found)):
        if pos is None:
            merged += _mark_optional([term])
        elif pos < next_pos:
            # The last group repeats again, so merge any intervening terms into it too.
            start = merged.index(expected[pos])
            expected[pos].body = _build_repeated_group([*merged[start:], term]).body
            del merged[start + 1 :]
        else:
            merged += _mark_optional(expected[next_pos:pos])
            if REPEAT in (expected[pos].tag, term.tag):
                optional = expected[pos].optional or term.optional
                expected[pos] = _build_repeated_group([expected[pos], term])
                expected[pos].optional = optional
            else:
                generalize(expected[pos], term)
            merged.append(expected[pos])
            next_pos = pos + 1
    return merged + _mark_optional(expected[next_pos:])


def _mark_optional(terms: list[Term]) -> list[Term]:
    for term in terms:
        term.optional = True
    return terms


def _collapse_repeats(terms: Iterable[Term]) -> list[Term]:
    """Collapse runs of repeating terms into groups."""
    collapsed = []
    for term in terms:
        collapsed.append(term)
        while len(collapsed) > 1 and (length := _repeated_suffix_length(collapsed)):
            collapsed[-length:] = [_build_repeated_group(collapsed[-length:])]
    return collapsed


def _repeated_suffix_length(terms: list[Term]) -> int:
    """Return the number of trailing terms that form one repeated group, or 0 if none do."""
    previous, last = terms[-2:]
    if _is_prose(previous) and _is_prose(last):
        return 2
    if previous.is_template or last.is_template:
        return 0
    if REPEAT in (previous.tag, last.tag) and _find_matching_member(previous, last):
        return 2
    for width in range(1, min(_MAX_REPEAT_WIDTH, len(terms) // 2) + 1):
        suffix = terms[-2 * width :]
        if all(map(_find_matching_member, suffix, suffix[width:])):
            # A few similar containers may be separate regions, unless their count has varied.
            all_generic = all(
                term.tag.element in _GENERIC_TAGS and not term.tag.hint
                for term in suffix
            )
            if (
                not all_generic
                or len(terms) > _MAX_REGIONS
                or any(term.optional for term in suffix)
            ):
                return 2 * width
    return 0


def _is_prose(term: Term) -> bool:
    tags = (
        member.tag for member in term.members if member.tag.name in ("", _WILDCARD_NAME)
    )
    return any(tag.element in PROSE and tag.element != "h1" for tag in tags)


def _build_repeated_group(terms: Sequence[Term]) -> Term:
    """Merge terms and groups into one repeated group that matches its members in any order."""
    optional = all(term.optional for term in terms)
    members: dict[Tag, Term] = {}
    for term in terms:
        for member in term.members:
            existing = members.get(member.tag)
            members[member.tag] = generalize(existing, member) if existing else member
    for member in members.values():
        member.optional = len(members) > 1
    return Term(REPEAT, list(members.values()), optional)
