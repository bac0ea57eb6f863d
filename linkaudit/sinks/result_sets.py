"""Benchmark result sets: the row filters and column selections for each output."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkaudit.errors import require_known
from linkaudit.functions.text import literal_column
from linkaudit.operators.benchmark import EXCEPTIONS, REPORT_NAMES, get_outcomes
from linkaudit.sinks.tables import check_format, write_table

# The columns that hold a record's name in each provider's data.
NAME_COLUMNS = {
    "partner": ("main_form",),
    "agency": ("candidate_name", "candidate_forename"),
    "trials": ("candidate_name",),
}

# Result set kinds use the names that downstream consumers expect.
REMAINDER_KIND = "restes"
OUTCOMES_BY_KIND = {
    "communs": get_outcomes("agreements"),
    "communs-nonalignements": get_outcomes("agreed_non_matches"),
    "divergences": get_outcomes(*EXCEPTIONS["divergences"]),
    "divergences-nonalignements": get_outcomes("false_non_matches"),
    "manquants": get_outcomes(*EXCEPTIONS["missed"]),
    REMAINDER_KIND: get_outcomes("leftovers"),
}


@dataclass(frozen=True)
class Results:
    """Configuration for result set names, columns and file format.

    Attributes:
        set_name: Suffix for every result set name, to distinguish benchmarks.
        report_columns: Extra columns from the reports; `instance` is also available.
        truth_columns: Columns to include for each provider, overriding its `NAME_COLUMNS`.
        kind_names: Output name overrides for the kinds in `OUTCOMES_BY_KIND`.
        file_format: `csv`, `tsv` or `parquet`.
    """

    set_name: str = "all"
    report_columns: Sequence[str] = ("target_heading",)
    truth_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    kind_names: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "csv"

    def __post_init__(self):
        check_format(self.file_format)
        require_known("providers", self.truth_columns, NAME_COLUMNS)
        require_known("kinds of result set", self.kind_names, OUTCOMES_BY_KIND)

    def shown_of(self, provider: str) -> Sequence[str]:
        return self.truth_columns.get(provider, NAME_COLUMNS[provider])


@dataclass(frozen=True)
class ResultSet:
    """An output definition: its kind, its provider and the columns to select from the outcomes."""

    kind: str
    provider: str
    columns: Sequence[str]


def plan_result_sets(
    results: Results,
    provider: str,
    scored_outcomes: Collection[str],
    column_map: Mapping[str, str],
) -> list[ResultSet]:
    """Return the result sets that apply to a provider's `scored_outcomes`.

    `column_map` maps the provider's columns to their names in the outcomes DataFrame. Raises an
    error if a configured provider column is unknown.
    """
    require_known(f"columns of {provider}", results.shown_of(provider), column_map)
    truth_cols = [column_map[name] for name in results.shown_of(provider)]
    report_cols = [REPORT_NAMES.get(name, name) for name in results.report_columns]
    comparison_cols = ["matcher_target", "provider_target", *report_cols, *truth_cols]
    columns_by_kind = {
        "communs": ["matcher_target", *report_cols, *truth_cols],
        "communs-nonalignements": [],
        "divergences": comparison_cols,
        "divergences-nonalignements": comparison_cols,
        "manquants": ["provider_target", "source_heading", *truth_cols],
        REMAINDER_KIND: column_map.values(),
    }
    return [
        ResultSet(
            kind, provider, list(dict.fromkeys(["source_id", *columns_by_kind[kind]]))
        )
        for kind, outcomes in OUTCOMES_BY_KIND.items()
        if set(outcomes) & set(scored_outcomes)
    ]


def write_result(
    outcomes: DataFrame, result: ResultSet, folder: str, results: Results
) -> None:
    """Write one result set as `<kind>-<provider>-<set name>`, skipping an empty remainder set."""
    provider_df = outcomes.filter(col("provider") == result.provider)
    result_df = provider_df.filter(col("outcome").isin(*OUTCOMES_BY_KIND[result.kind]))
    if result.kind == REMAINDER_KIND and result_df.isEmpty():
        return
    kind = results.kind_names.get(result.kind, result.kind)
    path = f"{folder}/{kind}-{result.provider}-{results.set_name}"
    write_table(
        result_df.select(*map(literal_column, result.columns)),
        path,
        results.file_format,
    )
