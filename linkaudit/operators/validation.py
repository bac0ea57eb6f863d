"""Link validation: apply the enabled rules and resolve one verdict per link."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from linkaudit.functions.decisions import (
    AUTO,
    REGISTRY,
    headings_present,
    in_validation_scope,
)
from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS, RECORD_SETS
from linkaudit.functions.similarity import DISTANCE_LIMIT
from linkaudit.functions.text import labels_where, literal_column
from linkaudit.operators import rules
from linkaudit.operators.records import (
    BODY_KINDS,
    Records,
    join_records,
    records_of_kind,
    build_target_records,
)
from linkaudit.operators.rule_settings import Rules
from linkaudit.operators.skew import repartition_if_small
from linkaudit.operators.tables import evaluate_once, union_tables

MISSING_HEADING = "error_missing_heading"

# Rule output columns and their data types. A disabled rule leaves its columns null.
EVIDENCE_COLUMNS = {
    "kind": "string",
    "rule_set": "string",
    "source_term": "string",
    "target_term": "string",
    "heading_distance": "double",
    "name_distance": "double",
    "profession_distance": "double",
    "source_birth": "string",
    "source_death": "string",
    "target_birth": "string",
    "target_death": "string",
    "dates_result": "string",
    **{f"{rule}_ok": "boolean" for rule in rules.MEETING_RULES},
    "score": "int",
    "needs_lookup": "boolean",
    "status": "int",
    "finding": "string",
}
EXPLANATION_COLUMNS = ("matched_rules", "source_dates", "target_dates", "trace")
_RECORD_COLUMNS = {
    **dict.fromkeys(("kind", "subfields", *PERSON_FIELDS, *BODY_FIELDS), "string"),
    **{f"{record_set}_record": "bigint" for record_set in RECORD_SETS},
}
_INTERMEDIATE_COLUMNS = (
    "edits",
    "source_profession",
    "target_profession",
    "response_seq",
)
_RESERVED_COLUMNS = {
    "verdict",
    "distance",
    "queue",
    *EVIDENCE_COLUMNS,
    *EXPLANATION_COLUMNS,
    *_RECORD_COLUMNS,
    *_INTERMEDIATE_COLUMNS,
}


def prepare_records(
    settings: Rules,
    local_records: DataFrame | None = None,
    registry_records: DataFrame | None = None,
    registry_responses: DataFrame | None = None,
) -> Records:
    """Build the lookup tables required by `settings`, each with one row per id."""
    kinds = settings.local_kinds if settings.has("records") else ()
    record_sets = [name for name in RECORD_SETS if settings.loads(name)]
    responses = (
        repartition_if_small(registry_responses)
        if settings.has("author_title")
        else None
    )
    has_targets = record_sets or settings.has("author_title")
    return Records(
        records_of_kind(local_records, kinds) if kinds else None,
        (
            build_target_records(record_sets, registry_records, responses)
            if has_targets
            else None
        ),
    )


def filter_comparable_links(
    decisions: DataFrame, labels: Sequence[str] = (AUTO,), repository: str = REGISTRY
) -> DataFrame:
    """Filter to in-scope links that have both headings, a precondition for running any rule."""
    return repartition_if_small(
        decisions.filter(in_validation_scope(labels, repository) & headings_present())
    )


def with_records(
    links: DataFrame, records: Records, keys_like: DataFrame | None = None
) -> DataFrame:
    """Join links to their records, adding null columns for any fields that were not loaded."""
    return _add_missing_columns(
        join_records(links, records, keys_like), _RECORD_COLUMNS
    )


def gather_evidence(links: DataFrame, settings: Rules) -> DataFrame:
    """Run the enabled rules on links joined to their records, adding the `EVIDENCE_COLUMNS`."""
    if len(settings.record_sets) == 1:
        rule_set = lit(settings.record_sets[0])
        use_person_rules = lit(True)
    else:
        rule_set = when(col("kind").isin(*BODY_KINDS), "body").otherwise("person")
        use_person_rules = rule_set == "person"
    links = links.withColumn("rule_set", rule_set)
    if settings.has("records"):
        links = _compare_records(links, settings)
    if settings.has("persons"):
        links = rules.find_life_dates(
            links, from_records=settings.has("records", "dates")
        )
    if settings.has("persons", "dates"):
        links = rules.compare_life_dates(links, use_person_rules)
    if settings.has("similarity"):
        # Compare corporate bodies by heading even if the target also has a person record.
        links = links.withColumn("f100a", when(use_person_rules, col("f100a")))
        links = rules.compare_headings(links, prefer_names=settings.loads("person"))
    if settings.has("author_title"):
        record_column = (
            "person_record" if "person" in settings.record_sets else "body_record"
        )
        needs_lookup = use_person_rules & col(record_column).isNull()
        lookup_columns = {
            name: when(needs_lookup, col(name)) for name in ("status", "finding")
        }
        links = links.withColumns({"needs_lookup": needs_lookup, **lookup_columns})
    return _add_missing_columns(links, EVIDENCE_COLUMNS)


def evidence_by_rule_set(links: DataFrame, rule_sets: Sequence[Rules]) -> DataFrame:
    """Return `seq` and `EVIDENCE_COLUMNS` per link and rule set, given links joined to records."""
    struct_names = [f"_evidence{i}" for i in range(len(rule_sets))]
    for name, settings in zip(struct_names, rule_sets):
        evidence_struct = struct(*EVIDENCE_COLUMNS).alias(name)
        links = gather_evidence(links, settings).select(*links.columns, evidence_struct)
    return links.select("seq", inline(array(*struct_names)))


def _compare_records(links: DataFrame, settings: Rules) -> DataFrame:
    compare_names = settings.has("similarity") and settings.loads("body")
    meeting_rules = {
        "place": settings.has("places"),
        "number": settings.has("numbers"),
        "year": settings.has("years"),
        "title": compare_names,
    }
    links = rules.score_meeting(
        links, settings.limit, [r for r, on in meeting_rules.items() if on]
    )
    if compare_names:
        links = rules.compare_corporate_names(links)
    return rules.compare_professions(links) if settings.has("professions") else links


def _fallback_heading_distance(limit: float) -> Column:
    """The heading distance, unless dates, two meeting rules or a corporate name settle the link."""
    is_confirmed = (
        (col("dates_result") == "confirmed")
        | (col("score") > rules.POINTS_PER_RULE)
        | (col("name_distance") <= limit)
    )
    return when(is_confirmed, None).otherwise(col("heading_distance"))


def resolve_verdicts(evidence: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Add a `verdict` and `distance` to each link, based on its highest-priority evidence.

    A close name match takes precedence over a date conflict; `route_suspects` still flags the
    conflict.
    """
    name_distance = col("name_distance")
    profession_distance = col("profession_distance")
    dates = col("dates_result")
    score = col("score")
    heading_distance = _fallback_heading_distance(limit)

    def classify_distance(distance: Column, field: str) -> Column:
        passed = distance <= limit
        return when(passed, f"ok_{field}").when(~passed, f"review_{field}")

    verdict = coalesce(
        "finding",
        classify_distance(heading_distance, "heading"),
        when(dates == "confirmed", "ok_dates").when(
            dates == "conflict", "review_dates"
        ),
        when(score > rules.POINTS_PER_RULE, "ok_meeting").when(
            score == 0, "review_meeting"
        ),
        classify_distance(name_distance, "heading"),
        classify_distance(profession_distance, "profession"),
    )
    distance = coalesce(
        heading_distance,
        name_distance,
        when(profession_distance > limit, profession_distance),
    )
    return evaluate_once(evidence, {"verdict": verdict, "distance": distance})


def validate_alignments(
    decisions: DataFrame,
    settings: Rules,
    records: Records = Records(),
    repository: str = REGISTRY,
) -> DataFrame:
    """Add `verdict`, `distance` and the `EVIDENCE_COLUMNS` to every row of the decisions report.

    Only comparable links are joined to records. In-scope links with a missing heading get an error
    verdict, and out-of-scope rows get a null verdict. Input columns that conflict with a reserved
    name, such as `score`, are prefixed with `report_`.
    """
    conflicts = [
        name for name in decisions.columns if name.lower() in _RESERVED_COLUMNS
    ]
    report = decisions.withColumnsRenamed(
        {name: f"report_{name}" for name in conflicts}
    )
    in_scope = in_validation_scope(settings.decisions, repository)
    input_cols = [*map(literal_column, report.columns)]
    result_cols = ("verdict", "distance", *EVIDENCE_COLUMNS)

    def apply_rules(links: DataFrame) -> DataFrame:
        evidence = gather_evidence(with_records(links, records), settings)
        return resolve_verdicts(evidence, settings.limit)

    if records.sources is None and records.targets is None:
        # There is no join to pre-filter for, so process the whole report in a single pass.
        result = when(in_scope & headings_present(), struct(*result_cols)).alias(
            "_found"
        )
        df = (
            apply_rules(repartition_if_small(report))
            .select(*input_cols, result)
            .select(*input_cols, "_found.*")
        )
        error_verdict = when(in_scope & ~headings_present(), MISSING_HEADING)
        return df.withColumn("verdict", coalesce(error_verdict, "verdict"))
    validated = apply_rules(
        filter_comparable_links(report, settings.decisions, repository)
    ).select(*input_cols, *result_cols)
    return recombine_validated(validated, report, in_scope)


def recombine_validated(
    validated: DataFrame, report: DataFrame, in_scope: Column
) -> DataFrame:
    """Union the validated rows with the report rows that skipped validation, so none are lost."""
    skipped = report.filter(~(in_scope & headings_present()))
    return union_tables(
        validated, skipped.withColumn("verdict", when(in_scope, MISSING_HEADING))
    )


def explain(evidence: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Add `matched_rules`, `source_dates`, `target_dates` and a human-readable `trace`."""
    rule_matches = {rule: col(f"{rule}_ok") for rule in rules.MEETING_RULES}
    annotated = evidence.withColumns(
        {
            "matched_rules": labels_where(
                **rule_matches, name=col("name_distance") <= limit
            ),
            "source_dates": concat("source_birth", lit("-"), "source_death"),
            "target_dates": concat("target_birth", lit("-"), "target_death"),
        }
    )
    dates = [
        coalesce(column, lit("none")) for column in ("source_dates", "target_dates")
    ]
    trace = concat_ws(
        " | ",
        when(
            size("matched_rules") > 0,
            concat(lit("matched on "), array_join("matched_rules", ", ")),
        ),
        when(
            coalesce("source_dates", "target_dates").isNotNull(),
            concat(lit("dates "), dates[0], lit(" and "), dates[1]),
        ),
        concat(lit("compared "), "source_term", lit(" with "), "target_term"),
        concat(lit("distance "), F.round("heading_distance", 3).cast("string")),
    )
    return annotated.withColumn("trace", trace)


def route_suspects(validated: DataFrame, limit: float = DISTANCE_LIMIT) -> DataFrame:
    """Route suspect links to review queues, returning one row per link and `queue`.

    Routing uses individual rule results, not just the verdict, so a link can be in several queues
    and a date conflict is flagged even when the names match closely.
    """
    finding = col("finding")
    verdict = col("verdict")
    queues = labels_where(
        dates=col("dates_result") == "conflict",
        forms=(verdict == "review_heading")
        | (_fallback_heading_distance(limit) > limit),
        types=finding == "author_title_target",
        errors=(finding == "error_lookup") | (verdict == MISSING_HEADING),
    )
    return validated.withColumn("queue", explode(queues))


def _add_missing_columns(df: DataFrame, dtypes: dict[str, str]) -> DataFrame:
    existing = set(df.columns)
    missing = [name for name in dtypes if name not in existing]
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {dtypes[name]}) AS {name}" for name in missing)
    )
