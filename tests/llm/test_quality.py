"""Tests that text statistics match a reference and MCD estimates are robust to injected outliers."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkaudit.llm.mcd import McdSettings, chi_square_quantile, fit_mcd
from linkaudit.llm.quality import STATISTICS, evaluate_quality, text_statistics
from linkaudit.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import to_multiset


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.text("ab#é𠮷 \n\r\x0b\x1c\xa0", max_size=60))
def test_text_statistics_match_reference(text):
    assert text_statistics(text.encode())[:5] == reference_statistics(text)


def test_computes_statistics_and_base_verdict_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    expected = []
    for doc_id, text, *_ in rows:
        stats = reference_statistics(text)
        base_failed = stats[0] < 50 or 2 * stats[4] > stats[0]
        expected.append((doc_id, *stats, base_failed, not base_failed, None))
    columns = ("doc_id", *STATISTICS[:5], "base_failed", "kept", "distance")
    assert to_multiset(
        evaluate_quality(documents(spark, rows)).select(*columns)
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_detects_outliers_per_language_and_source(spark, as_if_large):
    # Vary the lengths; otherwise duplicate feature vectors would make the strata too small.
    rows = [(n, generate_text(n, 90 + n), "en", "web") for n in range(60)]
    rows += [(n, generate_text(n, n).upper(), "en", None) for n in range(100, 155)]
    rows += [(n, generate_text(n, n), "de", f"tiny{n}") for n in range(200, 260)]
    outliers = [
        (1000, generate_text(1000).upper(), "en", "web"),
        (1001, generate_text(1001), "en", None),
        (1002, generate_text(1002).replace(" ", " | "), "de", "tiny200"),
        (1003, "again and again " * 40, "en", "web"),
        # These outnumber the clean documents in their source, but duplicates count only once.
        *(
            (n, generate_text(1004).replace(" ", "$$ "), "en", "web")
            for n in range(1004, 1204)
        ),
    ]
    verdicts = evaluate_quality(documents(spark, rows + outliers)).collect()
    assert {row.doc_id for row in verdicts if not row.kept} == {
        row[0] for row in outliers
    }


def test_rejects_text_with_mostly_duplicate_short_lines(spark):
    # Synthetic repetition: 6 of 10 lines are duplicates, versus 1 of 3 paragraphs.
    first, second, third = (
        generate_text(seed, 90).replace("\n", " ") for seed in (1000, 1001, 1002)
    )
    rows = [(n, generate_text(n, 90 + n)) for n in range(80)]
    rows.append(
        (1000, "\n".join([first, second, third, *[generate_text(1003, 9)] * 7]))
    )
    rows.append(
        (1001, "\n".join([generate_text(1004, 9), first, generate_text(1004, 9)]))
    )
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert to_multiset(rejected_df.select("doc_id", "base_failed")) == to_multiset(
        [(1000, False)]
    )


@pytest.mark.parametrize("block_rows", [10_000, 150])
def test_mcd_is_robust_to_25_percent_outliers_across_block_sizes(spark, block_rows):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    vectors = np.vstack(
        [
            rng.multivariate_normal([3, -1], covariance, 3000),
            rng.normal([6, -6], 0.7, (1000, 2)),
        ]
    )
    rows = [("large", vector) for vector in vectors.tolist()] + [
        ("small", [0.0, 0.0])
    ] * 99
    vectors_df = spark.createDataFrame(rows, "stratum string, vector array<double>")
    settings = McdSettings([0.01, 0.01], block_rows=block_rows, tolerance=0.001)

    (fit,) = fit_mcd(vectors_df, settings, min_rows=50).collect()

    scatter = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
    assert fit.n_vectors == 4000 and fit.center == pytest.approx([3, -1], abs=0.12)
    assert scatter[0, 1] / np.sqrt(scatter[0, 0] * scatter[1, 1]) == pytest.approx(
        0.8, abs=0.05
    )
    # Check convergence: another concentration step over all vectors should not move the center.
    centered = vectors - fit.center
    support_indices = np.argsort(
        (centered @ np.linalg.inv(scatter) * centered).sum(axis=1)
    )[:2400]
    assert vectors[support_indices].mean(axis=0) == pytest.approx(fit.center, abs=0.02)


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_verdicts_agree_with_held_out_labels(spark, medium_tables):
    labels_df = read_table(spark, medium_tables, "labels")
    verdicts_df = (
        quality_verdicts(spark, medium_tables)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(verdicts_df.select("quality", "kept"))
    assert (
        confusion_matrix[0, False] > 10
        and confusion_matrix[0, True] + confusion_matrix[1, False] <= 2
    )
