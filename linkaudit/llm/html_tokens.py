"""Tokenize HTML into a balanced stream of block-level tags and text, tolerating malformed input."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by role. Unlisted elements are treated as inline.
HEADINGS = _names("h1 h2 h3 h4 h5 h6")
PROSE = HEADINGS | _names(
    "#text p pre blockquote ul ol li dl dt dd figure figcaption caption"
)
_BOILERPLATE_TAGS = _names(
    "nav menu header footer aside form dialog select video audio object canvas"
)
_CONTAINERS = _names(
    "div main article section center details summary address hgroup fieldset legend "
    "table thead tbody tfoot tr td th"
)
_BLOCKS = PROSE | _BOILERPLATE_TAGS | _CONTAINERS
_LANDMARKS = _names("h1 article main")
_BREAKS = _names("br hr body")
# Opening tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": (_names("li"), _names("ul ol menu")),
    "dt": (_names("dt dd"), _names("dl")),
    "dd": (_names("dt dd"), _names("dl")),
    "td": (_names("td th"), _names("table")),
    "th": (_names("td th"), _names("table")),
    "tr": (_names("tr"), _names("table")),
}

# Keywords in classes, ids and roles that indicate boilerplate or article content.
_ADVERT_WORDS = _names(
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _names(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead banner footer foot contentinfo copyright legal disclaimer "
    "sidebar side aside complementary widget related recommended trending popular tags "
    "notice cookie cookies consent gdpr alert popup modal dialog overlay "
    "newsletter subscribe signup login search share sharing social "
    "comment comments reply replies respond responses discussion disqus"
)
_ARTICLE_WORDS = _names("article main content post entry story text prose")
# Boilerplate keywords often have a position prefix, container suffix or number: `topnav`, `adbox2`.
_COMPOUND = re.compile(
    "(?:site|page|main|sub|top|bottom|left|right|user|reader)?"
    f"({'|'.join(sorted(_BOILERPLATE_WORDS))})"
    "(?:box|bar|list|links|area|block|slot|unit|form|section|wrap|wrapper|container)?"
    "(?:[0-9]|(?<=[a-z]{4})[0-9]+)?"
)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg(?![^>]*/>))(?=[\s/>])"
    r".*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+(?![a-z])|[0-9][a-z0-9]*")
# Classes such as `has-sidebar` and `tag-social` do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+"
)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_MAX_DEPTH = 100
_MAX_SEMANTIC_DEPTH = 130
_MAX_NAME_LENGTH = 40


class Tag(NamedTuple):
    """An opening tag. `name` is its first class or its id.

    `hint` is the role inferred from the markup: 'furniture' (boilerplate), 'suspect' (likely
    boilerplate), 'article', 'advert', 'hidden', or empty.
    """

    element: str
    name: str = ""
    hint: str = ""

    @property
    def is_furniture(self) -> bool:
        return self.hint not in ("", "article")


class Text(NamedTuple):
    """A block of decoded, whitespace-normalized text and its number of characters inside links."""

    text: str
    link_chars: int


# Token that closes the most recently opened element.
END = None


def tokenize(page: str) -> Iterator[Tag | Text | None]:
    """Yield properly nested `Tag`, `Text` and `END` tokens, up to a maximum depth.

    Beyond `_MAX_DEPTH`, a tag only ends the text block, unless it marks boilerplate, a title or an
    article. Beyond `_MAX_SEMANTIC_DEPTH`, boilerplate text is skipped until its element closes.
    """
    open_elements: list[str] = []
    depths: dict[str, list[int]] = defaultdict(lambda: [-1])
    emitted_depths: list[int] = []
    skip_depth = None
    for token in _raw_tokens(page):
        if isinstance(token, Text):
            if skip_depth is None:
                yield token
            continue
        if isinstance(token, Tag):
            depth = _depth_for(token.element, open_elements, depths)
        elif (depth := depths[token][-1]) < 0:
            continue
        while len(open_elements) > depth:
            depths[open_elements.pop()].pop()
        while emitted_depths and emitted_depths[-1] >= depth:
            emitted_depths.pop()
            yield END
        if skip_depth is not None and skip_depth >= depth:
            skip_depth = None
        if not isinstance(token, Tag):
            continue
        open_elements.append(token.element)
        depths[token.element].append(depth)
        should_emit = (
            depth < _MAX_DEPTH or token.is_furniture or token.element in _LANDMARKS
        )
        if should_emit and len(emitted_depths) < _MAX_SEMANTIC_DEPTH:
            emitted_depths.append(depth)
            yield token
        elif token.is_furniture and skip_depth is None:
            skip_depth = depth
    yield from [END] * len(emitted_depths)


def _depth_for(
    element: str, open_elements: list[str], depths: dict[str, list[int]]
) -> int:
    """Return the depth at which `element` opens, after applying implied end tags."""
    if element in _IMPLIED_ENDS:
        close_depth, scope_depth = (
            max(depths[name][-1] for name in names) for names in _IMPLIED_ENDS[element]
        )
        if close_depth > scope_depth:
            return close_depth
    closes_current = bool(open_elements) and (
        open_elements[-1] == "p" or (open_elements[-1] in HEADINGS and element in PROSE)
    )
    return len(open_elements) - closes_current


def _raw_tokens(page: str) -> Iterator[Tag | Text | str]:
    """Yield opening block tags, the names of closing block tags, and the text between them."""
    # Each text is followed by four markup capture groups. A sentinel `br` flushes the last text.
    parts = [*_MARKUP.split(page), None, "", "br", ""]
    chunks = []
    link_chars = 0
    in_link = False
    skip_stack = []
    for text, closing, element, attributes in zip(*(parts[i::5] for i in (0, 2, 3, 4))):
        if text and not skip_stack:
            chunks.append(
                html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            )
            link_chars += len(chunks[-1].strip()) if in_link else 0
        if element is None:
            continue
        element = element.lower()
        is_block = element in _BLOCKS or (
            "-" in element and _is_custom_boilerplate(element)
        )
        if is_block or element in _BREAKS:
            if chunks and (block := " ".join("".join(chunks).split())):
                yield Text(block, min(link_chars, len(block)))
            chunks, link_chars = [], 0
            if is_block:
                in_link, skip_stack = in_link and not closing, []
                yield element if closing else _tag(element, attributes)
        elif element == "a":
            in_link = not closing and "href" in attributes.lower()
        elif closing:
            if skip_stack and element == skip_stack[-1]:
                skip_stack.pop()
        elif element in skip_stack[-1:] or _is_ignored_inline(element, attributes):
            skip_stack.append(element)


def _is_ignored_inline(element: str, attributes: str) -> bool:
    """Check if an inline element's text should be excluded from the enclosing block."""
    if element in ("span", "ins") and attributes:
        return _tag(element, attributes).hint in ("hidden", "advert")
    return element in ("button", "label")


@lru_cache(4096)
def _is_custom_boilerplate(element: str) -> bool:
    """Check if a custom element's name, such as `site-footer`, contains a boilerplate keyword."""
    return not _BOILERPLATE_WORDS.isdisjoint(_name_words(element))


def _name_words(names: str) -> set[str]:
    words = (
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    )
    return {
        compound[1] if (compound := _COMPOUND.fullmatch(word)) else word
        for word in words
    }


@lru_cache(4096)
def _tag(element: str, attributes: str) -> Tag:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    custom_element = element if "-" in element else ""
    words = _name_words(f"{custom_element} {names} {attrs.get('itemprop', '')}")
    if any(key == "data-ad" or key.startswith("data-ad-") for key in attrs):
        words.add("ad")
    # An aria-label may be a full title, so it only counts if the entire label is a keyword.
    words.add(attrs.get("aria-label", "").lower())
    style = attrs.get("style", "").replace(" ", "").lower()
    if "hidden" in attrs or "display:none" in style or "visibility:hidden" in style:
        hint = "hidden"
    elif element in _BOILERPLATE_TAGS:
        hint = "suspect" if element == "form" else "furniture"
    elif words & _BOILERPLATE_WORDS and element != "main":
        hint = "advert" if words & _ADVERT_WORDS else "suspect"
    else:
        hint = "article" if words & _ARTICLE_WORDS else ""
    name = next(iter(names.split()), "")[:_MAX_NAME_LENGTH]
    # The number in `post-17` varies by page, whereas the one in `col-8` distinguishes regions.
    return Tag(element, re.sub("[0-9]+", "", name) if hint else name, hint)
