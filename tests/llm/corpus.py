"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tus ve da or in esh bro qua".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "Two WORDS",
    "ÉTÉ été İstanbul ΣΟΦΟΣ e\N{COMBINING ACUTE ACCENT} \N{KELVIN SIGN}",
    "no\N{NO-BREAK SPACE}break\x1cfile\x85next\N{LINE SEPARATOR}line \x00 𠮷野家 🙂",
    "it's DON'T 'll 3.14 a_b x... <|endoftext|> end<|endoftext|>. <|ENDOFTEXT|>",
    "same line\nsame line\n\n \nsame line\r\nsame line",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "n_words kept distance stratum vector fingerprint component_id start length ids offset "
    "sequence_id shard slot rank place count key row host digest payload segment part score"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, separated by spaces or newlines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows and add conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(df.coalesce(3))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering unusual and very long text, null and duplicate IDs, and duplicate rows."""
    rows = [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [(7, generate_text(7)), (None, generate_text(8))] * 2
    return [
        *rows,
        (-5, generate_text(5, 70_000)),
        (7, generate_text(9)),
        *duplicates,
        (9, generate_text(10), None, None),
    ]
