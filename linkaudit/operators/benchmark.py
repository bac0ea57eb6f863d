"""Benchmark the matcher's reports against ground-truth links from other providers.

Rows from all providers are unioned and joined to the reports once. Each result set is then a
filter on the `outcome` column of the joined table:

    truth      auto match       auto non-match   other decision   pending           in no report
    link       agree, diverge,  false_no_match   ignored          missed_match      leftover
               or both_null
    non-match  false_match      agree_no_match   unscored         missed_no_match   unscored
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from linkaudit.functions.decisions import decision_state
from linkaudit.functions.rates import percent
from linkaudit.operators.skew import skew_join, hot_keys, lookup_join
from linkaudit.operators.tables import select_existing_columns, union_tables

# Outcomes grouped by result set. Two null targets count as both an agreement and a divergence.
SOURCE_OVERLAP = ("agree", "diverge", "both_null")
LINK_OUTCOMES = (
    *SOURCE_OVERLAP,
    "false_no_match",
    "missed_match",
    "ignored",
    "leftover",
)
NON_MATCH_OUTCOMES = ("false_match", "agree_no_match", "missed_no_match", "unscored")

OUTCOME_SETS = {
    "source_overlap": SOURCE_OVERLAP,
    "agreements": ("agree", "both_null"),
    "divergences": ("diverge", "both_null"),
    "false_non_matches": ("false_no_match",),
    "false_matches": ("false_match",),
    "agreed_non_matches": ("agree_no_match",),
    "missed_matches": ("missed_match",),
    "missed_non_matches": ("missed_no_match",),
    "ignored_overlap": ("ignored",),
    "leftovers": ("leftover",),
}
EXCEPTIONS = {
    "divergences": ("divergences", "false_matches"),
    "false_non_matches": ("false_non_matches",),
    "missed": ("missed_matches", "missed_non_matches"),
}

_COUNTS = {
    "n_overlap": "source_overlap",
    "n_agree": "agreements",
    "n_diverge": "divergences",
    "n_false_no_match": "false_non_matches",
    "n_missed_match": "missed_matches",
    "n_false_match": "false_matches",
    "n_agree_no_match": "agreed_non_matches",
    "n_missed_no_match": "missed_non_matches",
    "n_ignored": "ignored_overlap",
    "n_leftover": "leftovers",
}
_TRUTH_NAMES = {"seq": "truth_seq", "target_id": "provider_target"}
REPORT_NAMES = {"seq": "decision_seq", "target_id": "matcher_target"}


@dataclass(frozen=True)
class TruthSet:
    """A provider's ground-truth links or non-matches, and the outcomes they are scored for.

    `rows` has `seq`, `source_id`, `target_id` and any extra columns to include in the results.
    If `rows` is expensive to compute, `derived_from` is the upstream table with its source ids.
    """

    provider: str
    rows: DataFrame
    scored: Sequence[str] = LINK_OUTCOMES
    derived_from: DataFrame | None = None

    @property
    def is_negative(self) -> bool:
        return set(self.scored) <= set(NON_MATCH_OUTCOMES)


def get_outcomes(*set_names: str) -> tuple[str, ...]:
    """Return the outcomes in the named `OUTCOME_SETS`."""
    return tuple(outcome for name in set_names for outcome in OUTCOME_SETS[name])


def in_outcome_sets(*set_names: str) -> Column:
    """Return a predicate for rows in any of the named `OUTCOME_SETS`, such as `agreements`."""
    return col("outcome").isin(*get_outcomes(*set_names))


def build_report_entries(
    decisions: DataFrame, undecided: DataFrame | None = None
) -> DataFrame:
    """Union decided and pending entries into one table with a `state` column."""
    entries = decisions.withColumn("state", decision_state()).withColumnsRenamed(
        REPORT_NAMES
    )
    if undecided is None:
        return entries
    pending = select_existing_columns(
        undecided, "source_id", "source_heading", "line_no"
    )
    pending = pending.withColumnRenamed("line_no", "pending_line_no")
    return union_tables(entries, pending.withColumn("state", lit("pending")))


def truth_column_names(truth: TruthSet, entries: DataFrame) -> dict[str, str]:
    """Map truth columns to their output names, prefixing conflicting names with `provider_`."""
    conflicting_cols = set(entries.columns) - {"source_id"}
    return {
        name: _TRUTH_NAMES.get(
            name, f"provider_{name}" if name in conflicting_cols else name
        )
        for name in truth.rows.columns
    }


def classify_outcomes(truth_sets: Sequence[TruthSet], entries: DataFrame) -> DataFrame:
    """Left join truth rows to report entries on `source_id` and classify each resulting row.

    Duplicate keys fan out and null ids never match. The result has the columns of both sides plus
    `provider` and `outcome`. Outcomes that a truth set is not scored for are filtered out.
    """

    def label_truth_rows(index: int, truth: TruthSet) -> DataFrame:
        labels = {
            "provider": truth.provider,
            "_negative": truth.is_negative,
            "_set": index,
        }
        renamed = truth.rows.withColumnsRenamed(truth_column_names(truth, entries))
        return renamed.withColumns({name: lit(value) for name, value in labels.items()})

    ground_truth = union_tables(*starmap(label_truth_rows, enumerate(truth_sets)))
    scored_outcomes = lit([list(truth.scored) for truth in truth_sets])[col("_set")]
    return (
        skew_join(
            ground_truth,
            entries,
            "source_id",
            "left",
            left_like=_raw_source_ids(truth_sets),
        )
        .withColumn("outcome", _classify_outcome())
        .filter(array_contains(scored_outcomes, col("outcome")))
        .drop("_negative", "_set")
    )


def _raw_source_ids(truth_sets: Sequence[TruthSet]) -> DataFrame:
    tables = (
        truth.rows if truth.derived_from is None else truth.derived_from
        for truth in truth_sets
    )
    return union_tables(*(table.select("source_id") for table in tables))


def _classify_outcome() -> Column:
    state = col("state")
    matcher_target = col("matcher_target")
    provider_target = col("provider_target")
    non_match_outcome = (
        when(state == "pending", "missed_no_match")
        .when(state == "auto_no_match", "agree_no_match")
        .when(state == "auto_match", "false_match")
        .otherwise("unscored")
    )
    return (
        when(col("_negative"), non_match_outcome)
        .when(state.isNull(), "leftover")
        .when(state == "pending", "missed_match")
        .when(state == "non_auto", "ignored")
        .when(state == "auto_no_match", "false_no_match")
        .when(matcher_target.isNull() & provider_target.isNull(), "both_null")
        .when(matcher_target == provider_target, "agree")
        .otherwise("diverge")
    )


def exception_report(outcomes: DataFrame) -> DataFrame:
    """Return rows the matcher got wrong or left pending, labelled with their `EXCEPTIONS` key."""
    exception = coalesce(
        *(
            when(in_outcome_sets(*set_names), kind)
            for kind, set_names in EXCEPTIONS.items()
        )
    )
    return outcomes.withColumn("exception", exception).dropna(subset="exception")


def leftovers(truth_sets: Sequence[TruthSet], entries: DataFrame) -> DataFrame:
    """Return provider links whose source is missing from all reports, with a `reason` column."""
    link_cols = ("seq", "line_no", "source_id", "target_id")
    links = union_tables(
        *(
            select_existing_columns(truth.rows, *link_cols).withColumn(
                "provider", lit(truth.provider)
            )
            for truth in truth_sets
            if not truth.is_negative
        )
    ).withColumnsRenamed(_TRUTH_NAMES)
    reported = entries.select("source_id").distinct().withColumn("_reported", lit(True))
    hot_source_ids = hot_keys(_raw_source_ids(truth_sets), "source_id")
    unreported = lookup_join(links, reported, "source_id", hot=hot_source_ids).filter(
        col("_reported").isNull()
    )
    reason = when(col("source_id").isNull(), "no_source_id").otherwise("not_reported")
    return unreported.drop("_reported").withColumn("reason", reason)


def benchmark_summary(
    outcomes: DataFrame, decisions: DataFrame, truth_sets: Sequence[TruthSet]
) -> DataFrame:
    """Return one row per provider with its outcome counts and the five benchmark rates.

    Agreement and divergence are percentages of the overlap. The other rates are relative to all the
    matcher's matches or non-matches. The two that need ground-truth non-matches are null without them.
    """
    providers = explode(lit(sorted({truth.provider for truth in truth_sets})))
    providers_with_negatives = [
        truth.provider for truth in truth_sets if truth.is_negative
    ]
    state = decision_state()
    # Explode to one row per provider, which also keeps providers with no outcomes in the summary.
    totals = decisions.agg(
        count_if(state == "auto_match").alias("n_matches"),
        count_if(state == "auto_no_match").alias("n_non_matches"),
    ).withColumn("provider", providers)
    counts = (
        union_tables(outcomes.select("provider", "outcome"), totals)
        .groupBy("provider")
        .agg(
            *(
                count_if(in_outcome_sets(set_name)).alias(col_name)
                for col_name, set_name in _COUNTS.items()
            ),
            F.max("n_matches").alias("n_matches"),
            F.max("n_non_matches").alias("n_non_matches"),
        )
    )
    has_negatives = col("provider").isin(providers_with_negatives)
    rates = {
        "agree_pct": percent("n_agree", "n_overlap"),
        "diverge_pct": percent("n_diverge", "n_overlap"),
        "false_no_match_pct": percent("n_false_no_match", "n_non_matches"),
        "agree_no_match_pct": when(
            has_negatives, percent("n_agree_no_match", "n_non_matches")
        ),
        "false_match_pct": when(has_negatives, percent("n_false_match", "n_matches")),
    }
    return counts.withColumns(rates).drop("n_matches", "n_non_matches")
