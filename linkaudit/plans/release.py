"""Release jobs: publish the links that pass every check and apply them to the catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from linkaudit.operators import harvest, release
from linkaudit.operators.audit import classify_reviews
from linkaudit.operators.rule_settings import ALL_RULES, Rules
from linkaudit.operators.validation import validate_alignments
from linkaudit.operators.worklists import deduplicate_bib_records
from linkaudit.plans.harvest import load_parsed_harvest
from linkaudit.plans.publishing import publishing, report_summary
from linkaudit.plans.validation import load_records
from linkaudit.sinks.tables import check_format, write_table
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.sources.schemas import COLUMNS
from linkaudit.workspace import materialize, run_concurrently, save_parquet

_RELEASE_COLUMNS = (
    "source_id",
    "decision_seq",
    "target_id",
    "decision",
    "status",
    "objections",
)
_REVIEW_COLUMNS = ("report_file", "source_heading", "target_heading", "verdict")


def release_links(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    rules: Rules = ALL_RULES,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the links that pass every check and hold the rest for review.

    Uses the latest decision for each source. It is `held` if it is malformed, conflicts with
    another, points to another repository, fails validation, is disputed by a review or has a
    deleted target. Otherwise it is `released` or `no_match`; a source without a decision is
    `pending`. Writes the `load` TSV, the `held` decisions, and a `summary` of sources per status.
    """
    check_format(file_format)
    status_df = _compute_release_status(InputCatalog(spark, inputs), rules)
    released = status_df.filter(col("status") == "released").select(
        "source_id", "target_id"
    )
    held = status_df.filter(col("status") == "held").drop("status")
    status_counts = status_df.groupBy("status").agg(count("*").alias("n_sources"))
    with publishing(spark, output, "release") as edition_path:
        write_tasks = [
            partial(write_table, released, f"{edition_path}/load", "tsv"),
            partial(write_table, held, f"{edition_path}/held", file_format),
            partial(report_summary, status_counts, edition_path),
        ]
        run_concurrently(spark, write_tasks)
    return status_df.select(*_RELEASE_COLUMNS)


def relink_catalogue(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    rules: Rules = ALL_RULES,
) -> DataFrame:
    """Enrich each bibliographic record with the registry ids that `release_links` would publish.

    Citations without a match stay in `local_ids`; any remaining ones go to `open_ids`. Writes the
    relinked `rows` and a `summary` of record counts per `state`.
    """
    tables = InputCatalog(spark, inputs)
    tasks = [
        partial(
            materialize,
            deduplicate_bib_records(tables["bibliographic_records"]),
            "catalogue",
        ),
        partial(_compute_release_status, tables, rules),
    ]
    relinked = release.relink_records(*run_concurrently(spark, tasks))
    with publishing(spark, output, "relinked-catalogue") as edition_path:
        saved_df = save_parquet(relinked, f"{edition_path}/rows")
        report_summary(
            saved_df.groupBy("state").agg(count("*").alias("n_records")), edition_path
        )
    return saved_df


def _compute_release_status(tables: InputCatalog, rules: Rules) -> DataFrame:
    tables.require("decisions", "undecided", "reviews", "registry_harvest")
    inputs = tables.inputs
    records = load_records(tables, rules)

    def validate_latest() -> DataFrame:
        latest_df = release.get_latest_decisions(
            tables["decisions"].select(*COLUMNS["decisions"])
        )
        latest_df = materialize(latest_df, "standing")
        validated = validate_alignments(latest_df, rules, records, inputs.repository)
        return materialize(validated.select(*latest_df.columns, "verdict"), "validated")

    def find_deleted_targets() -> DataFrame:
        changes = harvest.to_change_records(load_parsed_harvest(tables))
        changes = changes.select("target_id", "changed_at", "seq", "deleted")
        return materialize(
            harvest.get_latest_changes(changes).filter("deleted"), "deleted"
        )

    validated, deleted = run_concurrently(
        tables.spark, [validate_latest, find_deleted_targets]
    )
    reviews = classify_reviews(tables["reviews"], inputs.placeholder_target)
    decisions = release.add_objections(validated, reviews, deleted, inputs.repository)
    status_df = release.with_status(decisions, tables["undecided"])
    status_df = status_df.withColumnRenamed("seq", "decision_seq")
    return materialize(status_df.select(*_RELEASE_COLUMNS, *_REVIEW_COLUMNS), "release")
