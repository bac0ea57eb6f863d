"""Jobs that compare links across all five providers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode_outer

from linkaudit.functions.decisions import is_auto
from linkaudit.functions.identifiers import partner_key
from linkaudit.operators import claims, truth
from linkaudit.operators.audit import matcher_links, classify_reviews
from linkaudit.operators.components import group_sources
from linkaudit.plans.benchmark import PROVIDER_TABLES
from linkaudit.plans.publishing import publishing
from linkaudit.sinks.tables import write_table
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.workspace import materialize

_CLAIM_TABLES = {"matcher": ("decisions",), "reviewer": ("reviews",), **PROVIDER_TABLES}


def provider_claims(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return each provider's claimed links, keyed by local id, with supporting row counts."""
    return claims.count_claims(load_claims(InputCatalog(spark, inputs)))


def provider_agreement(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Measure pairwise provider overlap and agreement to assess the ground truth itself."""
    return claims.pairwise_agreement(
        claims.tally_votes(load_claims(InputCatalog(spark, inputs)))
    )


def majority_links(
    spark: SparkSession, inputs: InputsOrFolder, *, min_votes: int = 2
) -> DataFrame:
    """Return the top-voted target for each source on which at least `min_votes` providers agree."""
    return claims.select_majority_targets(
        claims.tally_votes(load_claims(InputCatalog(spark, inputs))), min_votes
    )


def provider_reliability(
    spark: SparkSession, inputs: InputsOrFolder, *, iterations: int = 10
) -> DataFrame:
    """Estimate each provider's reliability without treating any of them as ground truth."""
    votes = claims.tally_votes(load_claims(InputCatalog(spark, inputs)))
    return claims.estimate_reliability(votes, iterations)


def pending_resolutions(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Write importable links for pending sources on which the external providers all agree.

    Excludes sources that are already decided or that the agency lists as non-matches.
    """
    tables = InputCatalog(spark, inputs)
    external_claims = load_claims(tables, ["partner", "agency", "trials"])
    negatives = truth.agency_set(tables["agency_links"], "negative")
    excluded_sources = (
        tables["decisions"].select("source_id").union(negatives.select("source_id"))
    )
    links = materialize(
        claims.find_unanimous_links(external_claims)
        .join(tables["undecided"].select("source_id").distinct(), "source_id")
        .join(excluded_sources.distinct(), "source_id", "left_anti"),
        "resolutions",
    )
    with publishing(spark, output, "pending-import") as edition:
        write_table(links.select("source_id", "target_id"), f"{edition}/links", "tsv")
    return links


def link_clusters(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Find connected components in all providers' links, so each can be reviewed as one case."""
    links = load_claims(InputCatalog(spark, inputs)).withColumnRenamed(
        "target_id", "key"
    )
    return group_sources(links).toDF(
        "source_id", "cluster_id", "n_sources", "n_targets"
    )


def crosswalk_groups(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Group sources connected by primary or alternate partner ids, where translation is unsafe."""
    keys = array_compact(
        array(partner_key("partner_id"), partner_key("partner_id_alt"))
    )
    crosswalk = InputCatalog(spark, inputs)["crosswalk"].dropna(subset="source_id")
    return group_sources(
        crosswalk.select("source_id", explode_outer(keys).alias("key"))
    )


def load_claims(
    tables: InputCatalog, providers: Sequence[str] = claims.PROVIDERS
) -> DataFrame:
    """Load and union the given providers' links, reading only the tables they require."""

    def get_reviewer_links(reviews: DataFrame) -> DataFrame:
        classified = classify_reviews(reviews, tables.inputs.placeholder_target)
        return classified.filter((col("review_kind") == "match") & ~is_auto())

    extractors = {
        "agency": partial(truth.agency_set, set_name="sure"),
        "matcher": matcher_links,
        "partner": truth.translate_partner_ids,
        "reviewer": get_reviewer_links,
        "trials": lambda agency_trials: agency_trials,
    }
    tables.require(
        *(name for provider in providers for name in _CLAIM_TABLES[provider])
    )
    links = {
        p: extractors[p](*(tables[name] for name in _CLAIM_TABLES[p]))
        for p in providers
    }
    return claims.union_claims(**links)
