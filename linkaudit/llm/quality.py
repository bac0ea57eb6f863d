"""Quality filtering: reject documents whose text statistics are outliers within their stratum."""

import math
import string
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    lit,
    log,
    min_by,
    posexplode,
    sqrt,
    struct,
    when,
)

from linkaudit.llm.mcd import McdSettings, chi_square_quantile, fit_mcd, mahalanobis
from linkaudit.llm.texts import map_texts, group_key
from linkaudit.operators.skew import lookup_join
from linkaudit.workspace import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
)

# (numerator, denominator, standard deviation floor of the transformed ratio). The floors apply even
# when a stratum has no variance, so a phone number or repeated heading does not cause an outlier.
# The two repetition floors cannot be lower because good prose may repeat one paragraph in three.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_dup_lines", "n_lines", 0.125),
    ("n_repeat_words", "n_words", 0.15),
    ("n_capitals", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.08),
    ("n_marks", "word_chars", 0.04),
)
_WORD_LENGTH_FLOOR = 0.06
DEFAULT_MCD_SETTINGS = McdSettings(
    (_WORD_LENGTH_FLOOR, *(floor for _, _, floor in _RATIO_FEATURES))
)

_SYMBOLS = list(b"#*$%&|<>")
_CAPITALS, _DIGITS, _MARKS = (
    list(characters.encode())
    for characters in (string.ascii_uppercase, string.digits, string.punctuation)
)
_SPACES_AND_CONTINUATIONS = [*string.whitespace.encode(), *range(0x80, 0xC0)]


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    significance: float = 1e-9,
    min_stratum_size: int = 50,
    mcd_settings: McdSettings = DEFAULT_MCD_SETTINGS,
) -> DataFrame:
    """Return `doc_id`, the `text` statistics, `base_failed`, `kept` and `distance` for each row.

    A document fails the base rules if it is too short or too repetitive. All others get a feature
    vector: log mean word length and the arcsine square root transformed ratios of symbols,
    duplicate lines, repeated words, uppercase letters, digits and punctuation. A document is kept
    if its Mahalanobis `distance` from the minimum covariance determinant estimate for its `lang`
    and `source` is within the chi-square threshold for `significance`. The default significance is
    very small because the statistics of good prose have much heavier tails than a normal
    distribution. Document length itself is not penalized.

    A (`lang`, `source`) stratum with fewer than `min_stratum_size` distinct vectors falls back to
    the language estimate, then to the corpus estimate. If neither exists, `distance` is null and
    only the base rules apply. A null language or source is treated as a regular value, and null or
    empty text has no words. Duplicate rows are each evaluated but count once in the estimates. IDs
    are passed through unchanged, and empty input returns no rows.
    """
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    stats = map_texts(documents, text_statistics, stats_schema, kept=("lang", "source"))
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    stats = materialize(stats, "statistics").withColumns(
        {
            "base_failed": (n_words < max(min_words, 1)) | too_repetitive,
            "stratum": group_key("lang", "source"),
            "language": group_key("lang"),
            "corpus": lit(""),
        }
    )
    stats = stats.withColumn(
        "vector", when(~col("base_failed"), _build_feature_vector())
    )

    levels = ("stratum", "language", "corpus")
    points = stats.filter(~col("base_failed")).select(
        explode(array(*levels)).alias("stratum"), "vector"
    )
    estimates = materialize(
        fit_mcd(points, mcd_settings, min_stratum_size), "estimates"
    )
    n_dims = len(mcd_settings.floors)
    max_distance = math.sqrt(chi_square_quantile(1 - significance, n_dims))
    # Round to remove floating-point noise from the nondeterministic order of summing moments.
    distance = F.round(mahalanobis("vector", "center", "precision", n_dims), 6)
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    return (
        lookup_join(
            stats,
            _resolve_stratum_estimates(stats.select(*levels).distinct(), estimates),
            "stratum",
        )
        .withColumn("distance", distance)
        .withColumn("kept", ~col("base_failed") & is_inlier)
        .select(
            "doc_id",
            *STATISTICS[:5],
            "base_failed",
            "kept",
            "distance",
            *STATISTICS[5:],
        )
    )


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the `STATISTICS` of the full text, splitting words on ASCII whitespace.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. A word counts as
    repeated if it is part of a word trigram that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    n_skipped, n_symbols, n_capitals, n_digits, n_marks = (
        sum(map(byte_counts.__getitem__, byte_values))
        for byte_values in (
            _SPACES_AND_CONTINUATIONS,
            _SYMBOLS,
            _CAPITALS,
            _DIGITS,
            _MARKS,
        )
    )
    return (
        len(words),
        len(text) - n_skipped,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        n_capitals,
        n_digits,
        n_marks,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), int, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [True] * 3)))


def _build_feature_vector() -> Column:
    ratios = (asin(sqrt(col(num) / col(denom))) for num, denom, _ in _RATIO_FEATURES)
    return array(log(col("word_chars") / col("n_words")), *ratios)


def _resolve_stratum_estimates(strata: DataFrame, estimates: DataFrame) -> DataFrame:
    """Select the first available estimate for each `stratum`, falling back in column order."""
    candidates = strata.select(
        col("stratum").alias("own"),
        posexplode(array(*strata.columns)).alias("level", "stratum"),
    )
    most_specific = min_by(struct("center", "precision"), "level").alias("estimate")
    resolved = candidates.join(estimates, "stratum").groupBy("own").agg(most_specific)
    return materialize(
        resolved.select(col("own").alias("stratum"), "estimate.*"), "chosen"
    )
