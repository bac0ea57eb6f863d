"""Validation jobs: check whether each link is plausible and write the results for review.

`validate_any_switches` exposes every option; the other jobs that write output are presets of it.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from linkaudit.functions.decisions import AUTO
from linkaudit.functions.similarity import DISTANCE_LIMIT
from linkaudit.operators import validation
from linkaudit.operators.lookups import summarize_scope
from linkaudit.operators.records import Records
from linkaudit.operators.rule_settings import (
    ALL_RULES,
    BODY_RULES,
    HEADING_RULES,
    PERSON_RULES,
    RECORD_RULES,
    Rules,
)
from linkaudit.operators.tables import union_tables
from linkaudit.plans.harvest import load_or_build_extract
from linkaudit.plans.publishing import log, publishing
from linkaudit.sinks.tables import check_format, write_review_tables
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder

_REQUIRED_REPORT_COLUMNS = ("target_repo", "source_heading", "target_heading")
_VERDICT_COLUMNS = ("seq", "source_id", "target_id", "verdict", "distance")
_OUTPUT_EVIDENCE_COLUMNS = ("score", "needs_lookup", "status", "trace")


def validate_any_switches(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    rules: Rules = ALL_RULES,
    split: bool = False,
    from_harvest: bool = False,
    name: str = "validation",
    file_format: str = "parquet",
) -> DataFrame:
    """Validate the reports against `rules`, which defaults to all rules on both record sets.

    Writes and returns every report row with `verdict`, `distance`, `score`, `needs_lookup`, the
    lookup's `status` and a `trace` added. With `split`, outputs only the suspect rows, partitioned
    by `queue`. With `from_harvest`, reads registry records from the extract saved under `output`,
    building it from the harvest first if needed. `name` sets the output name.
    """
    return _validate(
        InputCatalog(spark, inputs),
        rules,
        output,
        name,
        file_format,
        split,
        from_harvest,
    )


def validate_body_links(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    limit: float = DISTANCE_LIMIT,
    decisions: Sequence[str] = (AUTO,),
    file_format: str = "parquet",
) -> DataFrame:
    """Validate corporate body and meeting links using their full records."""
    rules = replace(BODY_RULES, limit=limit, decisions=decisions)
    df = _validate(
        InputCatalog(spark, inputs), rules, output, "validation-bodies", file_format
    )
    return df.select(*_VERDICT_COLUMNS, "score")


def validate_from_harvest(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    limit: float = DISTANCE_LIMIT,
    decisions: Sequence[str] = (AUTO,),
    file_format: str = "parquet",
) -> DataFrame:
    """Run the `validate_body_links` checks using a registry extract built from the harvest."""
    rules = replace(BODY_RULES, limit=limit, decisions=decisions)
    tables = InputCatalog(spark, inputs)
    df = _validate(
        tables, rules, output, "validation-harvest", file_format, from_harvest=True
    )
    return df.select(*_VERDICT_COLUMNS, "score")


def validate_person_links(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    limit: float = DISTANCE_LIMIT,
    decisions: Sequence[str] = (AUTO,),
    file_format: str = "parquet",
) -> DataFrame:
    """Validate links using names, life dates, professions and saved lookups."""
    rules = replace(PERSON_RULES, limit=limit, decisions=decisions)
    df = _validate(
        InputCatalog(spark, inputs), rules, output, "validation-persons", file_format
    )
    return df.select(*_VERDICT_COLUMNS)


def validate_headings_only(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    limit: float = DISTANCE_LIMIT,
    decisions: Sequence[str] = (AUTO,),
    file_format: str = "parquet",
) -> DataFrame:
    """Validate links using only heading dates and spelling, when no records are available."""
    rules = replace(HEADING_RULES, limit=limit, decisions=decisions)
    df = _validate(
        InputCatalog(spark, inputs), rules, output, "validation-headings", file_format
    )
    return df.select(*_VERDICT_COLUMNS)


def suspect_queues(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    limit: float = DISTANCE_LIMIT,
    decisions: Sequence[str] = (AUTO,),
    file_format: str = "parquet",
) -> DataFrame:
    """Route suspect person links to the `dates`, `forms`, `types` and `errors` review queues."""
    rules = replace(PERSON_RULES, limit=limit, decisions=decisions)
    df = _validate(
        InputCatalog(spark, inputs), rules, output, "suspects", file_format, split=True
    )
    return df.select(
        "seq", "queue", "source_id", "target_id", "source_heading", "target_heading"
    )


def validation_summary(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count each report's rows in and out of validation scope, and those needing a lookup."""
    tables = InputCatalog(spark, inputs).require("decisions", "registry_records")
    return summarize_scope(
        _load_reports(tables), tables["registry_records"], tables.inputs.repository
    )


def explain_verdicts(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Return the evidence for each link, once for the body rules and once for the person rules."""
    tables = InputCatalog(spark, inputs)
    links = validation.with_records(
        links_to_check(tables), load_records(tables, RECORD_RULES)
    )
    presets = (BODY_RULES, PERSON_RULES.without("author_title"))
    rule_sets = [replace(rules, limit=limit) for rules in presets]
    return validation.explain(
        validation.evidence_by_rule_set(links, rule_sets), limit
    ).select(
        "seq",
        "rule_set",
        "matched_rules",
        "source_dates",
        "target_dates",
        "source_term",
        "target_term",
        col("heading_distance").alias("distance"),
        "trace",
    )


def links_to_check(tables: InputCatalog) -> DataFrame:
    """Return the ids and headings of automatic registry links that the rules can evaluate."""
    links = validation.filter_comparable_links(
        _load_reports(tables), repository=tables.inputs.repository
    )
    return links.select(
        "seq", "source_id", "target_id", "source_heading", "target_heading"
    )


def load_records(tables: InputCatalog, rules: Rules, **overrides: DataFrame) -> Records:
    """Load only the record tables that `rules` requires; `overrides` replaces tables by name."""
    table_names = [
        name for name in _required_record_tables(rules) if name not in overrides
    ]
    loaded_tables = dict(zip(table_names, tables.open(*table_names)))
    return validation.prepare_records(rules, **loaded_tables, **overrides)


def _required_record_tables(rules: Rules) -> list[str]:
    requirements = {
        "local_records": rules.has("records") and rules.local_kinds,
        "registry_records": rules.has("records"),
        "registry_responses": rules.has("author_title"),
    }
    return [name for name, is_required in requirements.items() if is_required]


def _load_reports(tables: InputCatalog) -> DataFrame:
    tables.require_columns("decisions", _REQUIRED_REPORT_COLUMNS)
    return tables["decisions"]


def _validate(
    tables: InputCatalog,
    rules: Rules,
    output: str | None,
    name: str,
    file_format: str,
    split: bool = False,
    from_harvest: bool = False,
) -> DataFrame:
    check_format(file_format)
    tables.require_columns("decisions", _REQUIRED_REPORT_COLUMNS)
    if from_harvest and rules.has("records"):
        tables.require(*set(_required_record_tables(rules)) - {"registry_records"})
        extracts = (
            load_or_build_extract(tables, record_set, output)
            for record_set in rules.record_sets
        )
        records = load_records(tables, rules, registry_records=union_tables(*extracts))
    else:
        records = load_records(tables, rules)

    repository = tables.inputs.repository
    validated = validation.validate_alignments(
        tables["decisions"], rules, records, repository
    )
    df = validation.explain(validated, rules.limit)
    if split:
        df = validation.route_suspects(df, rules.limit)
    df = df.drop(
        *(
            {*validation.EVIDENCE_COLUMNS, *validation.EXPLANATION_COLUMNS}
            - set(_OUTPUT_EVIDENCE_COLUMNS)
        )
    )

    with publishing(tables.spark, output, name) as edition_path:
        df = write_review_tables(
            df, f"{edition_path}/rows", file_format, "queue" if split else None
        )
    if rules.has("author_title") and not split:
        n_lookups, n_checked = df.agg(
            count_if("needs_lookup"), count("needs_lookup")
        ).first()
        log.info(
            "%d of %d checked links needed a registry lookup", n_lookups, n_checked
        )
    return df
