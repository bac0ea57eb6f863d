"""Text tokenization. Tables store token IDs as packed little-endian unsigned 32-bit integers."""

import json
import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

from linkaudit.errors import InputError

ID_BYTES = 4
ID_TYPE = "<u4"

# Normalizer and pre-tokenizer steps that lowercase, drop whitespace and split after each run of
# letters. With these steps, encoding word by word gives the same IDs as encoding the full text.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LATIN}]+)([{re.escape(string.punctuation)}]*)")
_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` tokenizer serialized as JSON, so tasks do not need access to its file.

    If `literal_specials` is set, special tokens in the input are encoded as ordinary text.
    """

    definition: str
    literal_specials: bool = False

    @classmethod
    def load(cls, name: str, folder: str | None = None, **options) -> "Vocabulary":
        """Load a tokenizer file from `folder`, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if not path.is_file():
            raise InputError(
                f"no tokenizer at {path}; give its folder or set TOKENIZER_DIR"
            )
        return cls(path.read_text(encoding="utf-8"), **options)

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def text_encoder(vocabulary: Vocabulary) -> Callable[[bytes], bytes]:
    """Return an encoder from UTF-8 text to token IDs, with no truncation or added special tokens."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = vocabulary.literal_specials

    def encode_text(text: bytes) -> bytes:
        encoded = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoded.ids)

    if not _is_wordwise(json.loads(vocabulary.definition)):
        return encode_text
    encode_word = _WordTokenCache(tokenizer, encode_text).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))


def _is_wordwise(settings: dict) -> bool:
    steps = [
        *(settings["normalizer"] or {}).get("normalizers", ()),
        *(settings["pre_tokenizer"] or {}).get("pretokenizers", ()),
    ]
    specials = (token["content"] for token in settings["added_tokens"])
    return steps == _WORDWISE_STEPS and all(
        re.fullmatch(r"<\|[a-z]+\|>", s) for s in specials
    )


class _WordTokenCache(dict):
    """Cache of token IDs for recent words. Most words in a corpus repeat and need only a lookup.

    On a cache miss, a word of plain Latin letters is passed directly to the tokenizer's model,
    which takes a third of the time of the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, encode_text: Callable[[bytes], bytes]):
        self._encode_whole = encode_text
        self._tokenize = tokenizer.model.tokenize
        normalized = tokenizer.normalizer.normalize_str(" ".join(_LATIN))
        byte_encoded = (
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )
        self._spelling = dict(zip(map(ord, _LATIN), byte_encoded, strict=True))

    def __missing__(self, word: bytes) -> bytes:
        match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = self._encode_whole(word)
        elif (letters := match[1].lower()) != match[0]:
            ids = self[letters.encode()] + self[match[2].encode()]
        else:
            byte_encoded = (
                letters if letters.isascii() else letters.translate(self._spelling)
            )
            ids = pack_ids([token.id for token in self._tokenize(byte_encoded)])
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids
