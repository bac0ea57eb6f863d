"""A reversible chat template that delimits turns and escapes special tokens to block injection."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from linkaudit.errors import InputError

_BRACKETED = re.compile(r"[<\[][^\\\n]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `start`, percent-encoded role, newline, text, `end` and newline.

    A delimiter or `reserved` token in the text is escaped by inserting a backslash before its last
    character. Tokens that already have backslashes there get one more, so escaping is reversible.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if not all(map(_BRACKETED.fullmatch, self._controls)):
            raise InputError(
                "control strings must stand in <> or [], without backslashes"
            )

    def escape(self, text: str) -> str:
        return self._before_last_character.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._before_last_character.sub(
            lambda match: match[0].removesuffix("\\"), text
        )

    def render(
        self, turns: Iterable[tuple[str, str]], trained_role: str
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the (role, text) turns as one string, and the spans of the trained role's text."""
        rendered, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.start}{quote(role, safe='')}\n"
            body = self.escape(text)
            if role == trained_role:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered.append(f"{header}{body}{self.end}\n")
            offset += len(rendered[-1])
        return "".join(rendered), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a string produced by `render` back into (role, text) turns."""
        for turn in formatted.split(f"{self.end}\n")[:-1]:
            role, _, body = turn.removeprefix(self.start).partition("\n")
            yield unquote(role), self.unescape(body)

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.end, *self.reserved)

    @cached_property
    def _before_last_character(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(token[:-1])}\\*(?={re.escape(token[-1])})"
            for token in self._controls
        )
        return re.compile("|".join(patterns))
