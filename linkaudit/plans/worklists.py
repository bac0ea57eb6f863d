"""Jobs that build worklists for manual review."""

from pyspark.sql import DataFrame, SparkSession

from linkaudit.functions.similarity import DISTANCE_LIMIT
from linkaudit.operators import namesakes, worklists
from linkaudit.operators.lookups import list_open_lookups
from linkaudit.operators.records import local_persons, deduplicate_registry_set
from linkaudit.operators.reports import non_matches_to_review
from linkaudit.plans.publishing import log
from linkaudit.plans.validation import links_to_check
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder


def pending_priorities(
    spark: SparkSession, inputs: InputsOrFolder, *, n: int = 100
) -> DataFrame:
    """Return the top `n` pending entries per instance, ranked by bibliographic record count."""
    tables = InputCatalog(spark, inputs)
    return worklists.rank_pending(*tables.open("undecided", "agency_trials"), n)


def lookup_worklist(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return the registry ids still to be fetched, deduplicated to avoid repeating slow lookups."""
    tables = InputCatalog(spark, inputs)
    records, responses = tables.open("registry_records", "registry_responses")
    return list_open_lookups(links_to_check(tables), records, responses)


def non_match_bibliographic_check(
    spark: SparkSession, inputs: InputsOrFolder
) -> DataFrame:
    """Return the title and publisher of every record that cites a manual non-match's source.

    Also includes the candidate target that most of those records reference, if any.
    """
    tables = InputCatalog(spark, inputs)
    decisions, trials, records = tables.open(
        "decisions", "agency_trials", "bibliographic_records"
    )
    non_matches = non_matches_to_review(decisions).select(
        "seq", "source_id", "source_heading"
    )
    log.info("%d non-matches to review", non_matches.count())
    return worklists.check_citations(non_matches, trials, records).select(
        *non_matches.columns,
        "bib_id",
        "title",
        "publisher",
        "n_bibs",
        "candidate_target",
        "n_votes",
        "n_editions",
        "finding",
    )


def non_match_namesakes(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """For each manual non-match, find registry persons with the same name and compatible dates."""
    tables = InputCatalog(spark, inputs)
    persons = _load_matching_persons(tables, non_matches_to_review(tables["decisions"]))
    return namesakes.find_namesakes(
        persons, deduplicate_registry_set(tables["registry_records"], "person")
    )


def pending_name_candidates(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """For each pending person, find all registry persons whose name would pass validation."""
    tables = InputCatalog(spark, inputs)
    registry = deduplicate_registry_set(tables["registry_records"], "person")
    pending = _load_matching_persons(tables, tables["undecided"])
    return namesakes.find_name_candidates(pending, registry, limit)


def local_near_duplicates(
    spark: SparkSession, inputs: InputsOrFolder, *, limit: float = DISTANCE_LIMIT
) -> DataFrame:
    """Find likely duplicate local persons with near-identical names and compatible life dates."""
    persons = local_persons(InputCatalog(spark, inputs)["local_records"])
    return namesakes.find_near_duplicates(persons, limit)


def _load_matching_persons(tables: InputCatalog, entries: DataFrame) -> DataFrame:
    source_ids = entries.select("source_id").distinct()
    return local_persons(tables["local_records"]).join(source_ids, "source_id")
