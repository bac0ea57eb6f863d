"""Jobs that show how the partner and agency ground truth links are prepared for comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from linkaudit.functions.decisions import STATES, decision_state
from linkaudit.operators import truth
from linkaudit.operators.audit import classify_reviews
from linkaudit.operators.tables import search_records, total_by_label, union_tables
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder

EXAMPLE_PATTERN = "(wald|mund|gand), [A-M]"


def partner_truth(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return the partner's links mapped to local ids."""
    tables = InputCatalog(spark, inputs)
    links = truth.translate_partner_ids(*tables.open("partner_links", "crosswalk"))
    return links.select("seq", "partner_key", "source_id", "target_id", "main_form")


def partner_link_trace(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return each partner link with its `fate`, showing where id mapping drops or fans out rows."""
    tables = InputCatalog(spark, inputs)
    traced = truth.trace_partner_translation(*tables.open("partner_links", "crosswalk"))
    return traced.select("seq", "partner_id", "partner_key", "n_crosswalk", "fate")


def search_headings(
    spark: SparkSession,
    inputs: InputsOrFolder,
    *,
    pattern: str = EXAMPLE_PATTERN,
    partner_key: str | None = None,
) -> DataFrame:
    """Search for records in both the partner's extracts and the crosswalk.

    Matches `partner_key` exactly if given; otherwise matches headings against the regex `pattern`.
    """
    tables = InputCatalog(spark, inputs)
    links = truth.key_partner_links(tables["partner_links"])
    crosswalk = truth.key_crosswalk(tables["crosswalk"])
    records = (
        links.select(lit("partner"), "author_heading", "partner_key", "target_id")
        .union(
            crosswalk.select(lit("crosswalk"), "main_form", "partner_key", "source_id")
        )
        .toDF("origin", "heading", "partner_key", "record_id")
    )
    if partner_key is None:
        return search_records(records, "heading", pattern=pattern)
    return search_records(records, "partner_key", equals=partner_key)


def trial_pairs(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return distinct experimental links with their counts of supporting bibliographic records."""
    return truth.summarize_trials(InputCatalog(spark, inputs)["agency_trials"])


def agency_truth_merged(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return one agency link per source, preferring `sure` links over experimental ones."""
    tables = InputCatalog(spark, inputs)
    return truth.merge_agency_links(
        *tables.open("agency_links", "agency_trials")
    ).select(
        "source_id",
        "truth_set",
        "seq",
        "target_id",
        "candidate_name",
        "candidate_forename",
    )


def set_sizes(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count the rows of every input dataset at each preparation stage, for reconciliation."""
    truth_tables = ("partner_links", "crosswalk", "agency_links", "agency_trials")
    tables = InputCatalog(spark, inputs).require(
        "decisions", "undecided", "reviews", *truth_tables
    )
    partner, crosswalk, agency_links, trials = (tables[name] for name in truth_tables)
    datasets = {
        "undecided": tables["undecided"],
        "partner_distinct": partner.select("partner_id").distinct(),
        "agency_sure": truth.agency_set(agency_links, "sure"),
        "agency_negative": truth.agency_set(agency_links, "negative"),
        "trial_pairs": truth.deduplicate_trials(trials),
        "agency_truth_merged": truth.merge_agency_links(agency_links, trials),
    }
    reviews = classify_reviews(tables["reviews"], tables.inputs.placeholder_target)
    labels_df = union_tables(
        tables["decisions"].select(decision_state().alias("set_name")),
        reviews.select(concat(lit("review_"), "review_kind").alias("set_name")),
        *(df.select(lit(name).alias("set_name")) for name, df in datasets.items()),
    )
    counts = union_tables(
        labels_df.withColumn("n_rows", lit(1)),
        truth.count_translations(partner, crosswalk).withColumn(
            "set_name", lit("partner_truth")
        ),
    )
    set_names = [*STATES, *datasets, "partner_truth", "review_match", "review_no_match"]
    return total_by_label(counts, "set_name", set_names)
