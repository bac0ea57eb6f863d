"""Jobs that run one validation rule over all automatic links and return the compared values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkaudit.functions.similarity import DISTANCE_LIMIT
from linkaudit.operators import rules
from linkaudit.operators.rule_settings import BODY_RULES, Rules
from linkaudit.operators.validation import with_records
from linkaudit.plans.validation import links_to_check, load_records
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder

_PERSON_RECORD_RULES = Rules(
    ["records"], record_sets=["person"], local_kinds=["person"]
)
_LOOKUP_RULES = Rules(
    ["records", "author_title"], record_sets=["person"], local_kinds=[]
)


def heading_distance(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Compute the distance between each link's headings, ignoring dates and punctuation."""
    df = rules.compare_headings(links_to_check(InputCatalog(spark, inputs)))
    return _apply_threshold(
        df, "heading_distance", limit, "source_term", "target_term", "edits"
    )


def check_person_name(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Compute the distance between linked person names; a missing name falls back to a heading."""
    df = rules.compare_headings(
        _load_links_with_records(spark, inputs, _PERSON_RECORD_RULES), prefer_names=True
    )
    return _apply_threshold(df, "heading_distance", limit, "source_term", "target_term")


def check_life_dates(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Compare each link's source and target birth and death years, and flag conflicts."""
    dates_df = rules.find_life_dates(
        _load_links_with_records(spark, inputs, _PERSON_RECORD_RULES)
    )
    return rules.compare_life_dates(dates_df).select(
        "seq",
        "source_birth",
        "source_death",
        "target_birth",
        "target_death",
        "dates_result",
    )


def check_profession(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Compute the distance between professions for links where both records have one."""
    df = rules.compare_professions(
        _load_links_with_records(spark, inputs, _PERSON_RECORD_RULES)
    )
    comparable_df = df.filter(
        (col("source_profession") != "") & (col("target_profession") != "")
    )
    return _apply_threshold(
        comparable_df,
        "profession_distance",
        limit,
        "source_profession",
        "target_profession",
    )


def score_meetings(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Score meeting links, with ten points each for a matching place, number, year and title."""
    meetings = _load_links_with_records(spark, inputs, BODY_RULES).filter(
        col("kind") == "meeting"
    )
    result_cols = (f"{rule}_ok" for rule in rules.MEETING_RULES)
    return rules.score_meeting(meetings, limit).select("seq", *result_cols, "score")


def check_corporate_name(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Compare the closest name parts of linked corporate bodies; one shared subdivision passes."""
    bodies = _load_links_with_records(spark, inputs, BODY_RULES).filter(
        col("kind") == "corporate"
    )
    df = rules.compare_corporate_names(bodies).dropna(subset="name_distance")
    return _apply_threshold(df, "name_distance", limit)


def check_author_title(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return the saved lookup result for each link whose target has no person record."""
    unmatched_df = _load_links_with_records(spark, inputs, _LOOKUP_RULES).filter(
        col("person_record").isNull()
    )
    return unmatched_df.select("seq", "target_id", "response_seq", "status", "finding")


def _load_links_with_records(
    spark: SparkSession, inputs: InputsOrFolder, settings: Rules
) -> DataFrame:
    tables = InputCatalog(spark, inputs)
    return with_records(links_to_check(tables), load_records(tables, settings))


def _apply_threshold(
    df: DataFrame, distance_col: str, limit: float, *extra_cols: str
) -> DataFrame:
    distances = df.select("seq", *extra_cols, col(distance_col).alias("distance"))
    return distances.withColumn("passed", col("distance") <= limit)
