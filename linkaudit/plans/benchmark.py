"""Benchmark jobs that score the matcher against the partner's and the agency's links.

Each `benchmark_` job writes its result sets, named `<kind>-<provider>-<set name>`, and a
`summary` of counts and rates.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkaudit.errors import InputError, require_known
from linkaudit.operators import benchmark, truth
from linkaudit.operators.benchmark import NON_MATCH_OUTCOMES, SOURCE_OVERLAP, TruthSet
from linkaudit.operators.reports import tag_instance
from linkaudit.operators.skew import materialize_for_sampling
from linkaudit.operators.tables import select_existing_columns
from linkaudit.plans.publishing import log, publishing, report_summary
from linkaudit.sinks.result_sets import (
    NAME_COLUMNS,
    Results,
    ResultSet,
    plan_result_sets,
    write_result,
)
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.workspace import materialize, run_concurrently

# Input tables required for each provider. The provider's own links table comes first.
PROVIDER_TABLES = {
    "partner": ("partner_links", "crosswalk"),
    "agency": ("agency_links",),
    "trials": ("agency_trials",),
}

_TARGET_COLUMNS = ("provider_target", "matcher_target")
_PAIR_COLUMNS = ("source_id", "outcome", "truth_seq", "decision_seq", *_TARGET_COLUMNS)
_HEADING_COLUMNS = ("source_heading", "target_heading")


def benchmark_run(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    providers: Sequence[str] | None = None,
    results: Results = Results(),
) -> DataFrame:
    """Score the matcher against several providers at once and return their counts and rates.

    `providers` is a subset of `partner`, `agency` and `trials`. It defaults to every provider
    whose links are present in the inputs.
    """
    tables = InputCatalog(spark, inputs)
    truth_sets = _load_truth(tables, providers, results)
    _, summary = _run_benchmark("benchmark", tables, truth_sets, output, results)
    return summary


def benchmark_partner(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    results: Results = Results(),
) -> DataFrame:
    """Compare each partner link with the automatic decision or pending entry for its source."""
    tables = InputCatalog(spark, inputs)
    truth_sets = _load_truth(tables, ["partner"], results)
    columns = (*_PAIR_COLUMNS, "target_heading", *NAME_COLUMNS["partner"])
    outcomes, _ = _run_benchmark(
        "benchmark-partner", tables, truth_sets, output, results, columns
    )
    return outcomes


def benchmark_agency(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    results: Results = Results(),
) -> DataFrame:
    """Compare each trusted agency link and non-match with the report entries for its source."""
    tables = InputCatalog(spark, inputs)
    truth_sets = _load_truth(tables, ["agency"], results)
    columns = (*_PAIR_COLUMNS, "target_heading", *NAME_COLUMNS["agency"])
    outcomes, _ = _run_benchmark(
        "benchmark-agency", tables, truth_sets, output, results, columns
    )
    return outcomes


def benchmark_trials(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    results: Results = Results(report_columns=("instance", *_HEADING_COLUMNS)),
) -> DataFrame:
    """Compare the agency's deduplicated experimental links with the reports of all instances."""
    tables = InputCatalog(spark, inputs)
    truth_sets = _load_truth(tables, ["trials"], results)
    columns = (*_PAIR_COLUMNS, "instance", *_HEADING_COLUMNS, *NAME_COLUMNS["trials"])
    outcomes, _ = _run_benchmark(
        "benchmark-trials", tables, truth_sets, output, results, columns
    )
    return outcomes


def benchmark_merged_agency(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    results: Results = Results(),
) -> DataFrame:
    """Compare automatic decisions with the agency's merged sure and experimental links.

    An experimental link may confirm or contradict a match, but only a sure link is trusted to
    overturn a non-match.
    """
    tables = InputCatalog(spark, inputs).require(
        "decisions", "agency_links", "agency_trials"
    )
    links = tables["agency_links"].withColumn("truth_set", col("set_name"))
    trials = tables["agency_trials"]
    merged = truth.merge_agency_links(links, trials, results.shown_of("agency"))
    truth_sets = [
        TruthSet("agency", merged, SOURCE_OVERLAP, derived_from=trials),
        TruthSet("agency", truth.agency_set(links, "sure"), ["false_no_match"]),
        TruthSet(
            "agency",
            truth.agency_set(links, "negative"),
            ["false_match", "agree_no_match"],
        ),
    ]
    columns = (
        "decision_seq",
        "truth_set",
        "truth_seq",
        "source_id",
        "outcome",
        *_TARGET_COLUMNS,
    )
    outcomes, _ = _run_benchmark(
        "benchmark-merged", tables, truth_sets, output, results, columns
    )
    return outcomes


def exception_report(
    spark: SparkSession,
    inputs: InputsOrFolder,
    *,
    providers: Sequence[str] | None = None,
) -> DataFrame:
    """Return all cases that the matcher got wrong or left undecided according to any provider.

    `exception` is `divergences`, `false_non_matches` or `missed`. No output is written.
    """
    tables = InputCatalog(spark, inputs)
    truth_sets = _load_truth(tables, providers, Results())
    outcomes = benchmark.classify_outcomes(
        truth_sets, _load_report_entries(tables, truth_sets)
    )
    return benchmark.exception_report(outcomes).select(
        "provider", "exception", *_PAIR_COLUMNS, "instance", *_HEADING_COLUMNS
    )


def leftovers(
    spark: SparkSession,
    inputs: InputsOrFolder,
    *,
    providers: Sequence[str] | None = None,
) -> DataFrame:
    """Return provider links that cannot be scored because no report contains their source.

    `reason` distinguishes links without a usable source id from links absent from the reports.
    The latter may mean that a report is missing from the inputs.
    """
    tables = InputCatalog(spark, inputs)
    truth_sets = _load_truth(tables, providers, Results())
    links = benchmark.leftovers(truth_sets, _load_report_entries(tables, truth_sets))
    return links.select(
        "provider", "truth_seq", "source_id", "provider_target", "reason"
    )


def _load_truth(
    tables: InputCatalog, providers: Sequence[str] | None, results: Results
) -> list[TruthSet]:
    """Validate the selected providers' inputs, then load their links keyed by local id."""
    if providers is None:
        providers = [
            name for name, required in PROVIDER_TABLES.items() if required[0] in tables
        ]
    require_known("providers", providers, PROVIDER_TABLES)
    if not providers:
        raise InputError("the benchmark needs the links of at least one provider")
    if "partner" in providers and "crosswalk" not in tables:
        raise InputError("the partner's links cannot be compared without a crosswalk")
    tables.require(
        "decisions", "undecided", *(t for p in providers for t in PROVIDER_TABLES[p])
    )

    truth_sets = []
    if "partner" in providers:
        links = truth.translate_partner_ids(
            tables["partner_links"], tables["crosswalk"], results.shown_of("partner")
        )
        scored = [*SOURCE_OVERLAP, "false_no_match", "missed_match"]
        # Skew from many variants of a key mapping to one source is only visible after translation.
        truth_sets.append(
            TruthSet(
                "partner", materialize_for_sampling(links, "partner-links"), scored
            )
        )
    if "agency" in providers:
        truth_sets.append(
            TruthSet("agency", truth.agency_set(tables["agency_links"], "sure"))
        )
        if tables.has_agency_negatives():
            negatives = truth.agency_set(tables["agency_links"], "negative")
            truth_sets.append(TruthSet("agency", negatives, NON_MATCH_OUTCOMES))
        else:
            log.warning(
                "no negative set is given for the agency, so only links are compared"
            )
    if "trials" in providers:
        log.warning(
            "the experimental links have no negative set, so only links are compared"
        )
        trials = tables["agency_trials"]
        truth_sets.append(
            TruthSet("trials", truth.deduplicate_trials(trials), derived_from=trials)
        )
    return truth_sets


def _run_benchmark(
    job_name: str,
    tables: InputCatalog,
    truth_sets: Sequence[TruthSet],
    output: str | None,
    results: Results,
    return_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compute outcomes once, write all result sets, and return `return_columns` and the summary."""
    entries = _load_report_entries(tables, truth_sets, results.report_columns)
    result_sets = _result_sets(truth_sets, entries, results)
    write_columns = [name for result_set in result_sets for name in result_set.columns]
    outcomes = benchmark.classify_outcomes(truth_sets, entries)
    outcomes = select_existing_columns(
        outcomes, "provider", "outcome", *return_columns, *write_columns
    )
    # Partition pruning lets each result set read only its own files.
    outcomes = materialize(outcomes, "outcomes", partition_by=["provider", "outcome"])
    summary = benchmark.benchmark_summary(outcomes, tables["decisions"], truth_sets)

    with publishing(tables.spark, output, f"{job_name}-{results.set_name}") as edition:
        write_summary = partial(report_summary, summary, edition, results.file_format)
        writes = [
            partial(write_result, outcomes, result_set, edition, results)
            for result_set in result_sets
        ]
        summary, *_ = run_concurrently(tables.spark, [write_summary, *writes])

    for row in summary.filter(col("n_leftover") > 0).collect():
        log.warning(
            "%d links of %s are in none of the reports", row.n_leftover, row.provider
        )
    return outcomes.select(*return_columns), summary


def _load_report_entries(
    tables: InputCatalog,
    truth_sets: Sequence[TruthSet],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    tables.require_columns("decisions", set(extra_columns) - {"instance"})
    base_columns = (
        "seq",
        "source_id",
        "target_id",
        "n_candidates",
        "decision",
        "instance",
    )
    decisions = tag_instance(tables["decisions"])
    decisions = select_existing_columns(
        decisions, *base_columns, *_HEADING_COLUMNS, *extra_columns
    )
    pending = None
    if any("missed_match" in truth_set.scored for truth_set in truth_sets):
        pending = tables["undecided"]
    return benchmark.build_report_entries(decisions, pending)


def _result_sets(
    truth_sets: Sequence[TruthSet], entries: DataFrame, results: Results
) -> list[ResultSet]:
    result_sets = []
    for provider in dict.fromkeys(truth_set.provider for truth_set in truth_sets):
        provider_sets = [
            truth_set for truth_set in truth_sets if truth_set.provider == provider
        ]
        scored = {
            outcome for truth_set in provider_sets for outcome in truth_set.scored
        }
        column_names = benchmark.truth_column_names(provider_sets[0], entries)
        result_sets += plan_result_sets(results, provider, scored, column_names)
    return result_sets
