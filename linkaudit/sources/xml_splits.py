"""Extract `record` elements from a byte range of an XML file, so tasks can read it in parallel.

Range boundaries are aligned to the next `<`, so no character, tag or delimiter is split. That `<`
is markup unless it is inside a comment, CDATA section or processing instruction. The scanner
*state* is the pending closing delimiter, or empty if there is none. `state_changes` returns a
range's state transitions; composing them from the start of the file gives each range's start state.
"""

import codecs
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa

from linkaudit.errors import InputError

_CLOSING_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}
SCANNER_STATES = ("", *_CLOSING_DELIMITERS.values())

_OPENING_DELIMITER_PATTERN = re.compile(r"<(?:!--|!\[CDATA\[|\?)")
_DELIMITER_OR_RECORD_PATTERN = re.compile(
    r"<(?:!--|!\[CDATA\[|\?|(/?)(?:[^\s<>/:]++:)?record"
    r"""(?:\s(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|/)?(?:>|\Z))"""
)
# Wrapper elements that nest one record inside another, in harvest envelopes and search responses.
_OPEN_WRAPPER_PATTERN = re.compile(
    r"<(?:[^\s<>/:]+:)?(metadata|recordData|collection)(?:\s[^<>]*)?>(?:\s|<!--.*?-->)*\Z",
    re.DOTALL,
)
_NAMESPACE_PREFIX_PATTERN = re.compile(r"[<\s]([^\W\d][\w.-]*+):[^\W\d]")
_CUSTOM_ENTITY_PATTERN = re.compile(r"&(?!#|(?:amp|lt|gt|quot|apos);)")
_DOCTYPE_PATTERN = re.compile(r"<!DOCTYPE[^\[>]*\[.*?\]\s*>", re.DOTALL)
_ENCODING_DECLARATION_PATTERN = re.compile(
    rb"""\s*<\?xml\s[^>]*?encoding\s*=\s*["']([^"']*)"""
)
# Leading bytes of files with a byte order mark or in UTF-16, mapped to (encoding, codec).
_ENCODING_SIGNATURES = {
    codecs.BOM_UTF8: ("UTF-8", "utf-8"),
    codecs.BOM_UTF16_LE: ("UTF-16", "utf-16-le"),
    codecs.BOM_UTF16_BE: ("UTF-16", "utf-16-be"),
    b"<\0": ("UTF-16", "utf-16-le"),
    b"\0<": ("UTF-16", "utf-16-be"),
}
_BLOCK_BYTES = 1 << 18
_PEEK_BYTES = 1 << 12

# Replace undecodable bytes with NUL, which is illegal in XML, so that the record is rejected as
# malformed instead of being stored with a corrupted character.
codecs.register_error("linkaudit.spoil", lambda error: ("\0", error.end))


class XmlFile:
    """An open XML file, decoded with its declared encoding."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._size = file, file.size()
        head = file.read_at(_BLOCK_BYTES, 0)
        self.encoding, self._codec = _detect_encoding(head, name)
        doctype = _DOCTYPE_PATTERN.search(head.decode(self._codec, "ignore"))
        self._doctype = doctype[0] if doctype else ""

    def state_changes(self, start: int, stop: int) -> dict[str, str]:
        """Map each possible scanner state at the start of a byte range to the state at its end."""
        transitions = dict(zip(SCANNER_STATES, SCANNER_STATES))
        for block in self._blocks(start, stop):
            next_states = {
                state: _scan(block, state, _OPENING_DELIMITER_PATTERN)[1]
                for state in set(transitions.values())
            }
            transitions = {
                initial: next_states[state] for initial, state in transitions.items()
            }
        return transitions

    def records(self, start: int, stop: int, state: str) -> Iterator[str]:
        """Yield each record in a byte range, with its envelope, as a standalone XML document.

        Truncated records are yielded as is and never repaired.
        """
        for start_tag, body in _iter_outermost_records(
            self._own_pieces(start, stop, state)
        ):
            # Redeclare prefixes that may be bound on the root. The namespace URI does not matter.
            prefixes = set(_NAMESPACE_PREFIX_PATTERN.findall(start_tag + body)) - {
                "xml",
                "xmlns",
            }
            undeclared = sorted(
                prefixes - set(re.findall(r"\sxmlns:([^\s=]+)", start_tag))
            )
            declarations = "".join(
                f' xmlns:{prefix}="urn:{prefix}"' for prefix in undeclared
            )
            name_end = re.match(r"<[^\s/>]+", start_tag).end()
            doctype = (
                self._doctype
                if self._doctype and _CUSTOM_ENTITY_PATTERN.search(body)
                else ""
            )
            yield doctype + start_tag[:name_end] + declarations + start_tag[
                name_end:
            ] + body

    def _own_pieces(
        self, start: int, stop: int, state: str
    ) -> Iterator[tuple[str, str]]:
        """Yield the `start`, `end` and `text` tokens that belong to this split.

        The next split begins at the first start tag that follows an end tag past the byte
        boundary, since that tag cannot be inside an envelope.
        """
        in_split = start == 0
        for past_boundary, span in enumerate([(start, stop), (stop, self._size)]):
            seen_end_tag = False
            for block in self._blocks(*span):
                tags, state = _scan(block, state, _DELIMITER_OR_RECORD_PATTERN)
                for kind, text in _tokenize_block(block, tags):
                    if kind == "start" and past_boundary and seen_end_tag:
                        return
                    if in_split:
                        yield kind, text
                    if kind == "end":
                        in_split = seen_end_tag = True
            if not in_split:
                return

    def _blocks(self, start: int, stop: int) -> Iterator[str]:
        start = self._next_bracket(start)
        stop = self._next_bracket(stop)
        while start < stop:
            end = self._next_bracket(min(start + _BLOCK_BYTES, stop))
            yield self._file.read_at(end - start, start).decode(
                self._codec, "linkaudit.spoil"
            )
            start = end

    def _next_bracket(self, position: int) -> int:
        bracket = "<".encode(self._codec)
        for offset in range(
            position + position % len(bracket), self._size, _PEEK_BYTES
        ):
            for match in re.finditer(bracket, self._file.read_at(_PEEK_BYTES, offset)):
                if match.start() % len(bracket) == 0:
                    return offset + match.start()
        return self._size


def _detect_encoding(head: bytes, name: str) -> tuple[str, str]:
    for signature, encoding_and_codec in _ENCODING_SIGNATURES.items():
        if head.startswith(signature):
            return encoding_and_codec
    declaration = _ENCODING_DECLARATION_PATTERN.match(head)
    encoding = declaration[1].decode("latin-1").upper() if declaration else "UTF-8"
    try:
        # In a stateful encoding such as ISO-2022, the `<` byte may be part of another character.
        if "<".encode(encoding) == b"<" and "2022" not in encoding:
            return encoding, encoding
    except (LookupError, ValueError):
        pass
    raise InputError(
        f"{name} declares an unknown encoding, or one that it is not in: {encoding}"
    )


def _scan(block: str, state: str, pattern: re.Pattern) -> tuple[list[re.Match], str]:
    """Return the block's record tags that are actual markup, and the final scanner state."""
    tags, pos = [], 0
    while (pos := block.find(state, pos)) >= 0:
        if not (match := pattern.search(block, pos + len(state))):
            return tags, ""
        pos = match.end()
        state = _CLOSING_DELIMITERS.get(match[0], "")
        if not state:
            tags.append(match)
    return tags, state


def _tokenize_block(block: str, tags: Iterable[re.Match]) -> Iterator[tuple[str, str]]:
    pos = 0
    for tag in tags:
        if not tag[0].endswith("/>"):
            yield "text", block[pos : tag.start()]
            yield "end" if tag[1] else "start", tag[0]
            pos = tag.end()
    yield "text", block[pos:]


def _iter_outermost_records(
    tokens: Iterable[tuple[str, str]],
) -> Iterator[tuple[str, str]]:
    """Yield (start tag, remainder) per record or envelope; a truncated one ends at the next."""
    buffer, depth = [], 0
    for kind, text in tokens:
        if kind == "start" and depth:
            wrapper = _OPEN_WRAPPER_PATTERN.search(content := "".join(buffer[1:]))
            if not wrapper:
                yield buffer[0], content
            if not wrapper or wrapper[1] != "metadata":
                buffer, depth = [], 0
        if depth or kind == "start":
            buffer.append(text)
            depth += (kind == "start") - (kind == "end")
            if not depth:
                yield buffer[0], "".join(buffer[1:])
                buffer = []
    if buffer:
        yield buffer[0], "".join(buffer[1:])
