"""Manual review worklists, prioritized by the number of citing bibliographic records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    struct,
    when,
)

from linkaudit.functions.text import has_text
from linkaudit.operators.reports import tag_instance
from linkaudit.operators.skew import skew_join, lookup_join
from linkaudit.operators.tables import dedup_first, top_n_per_group, union_tables
from linkaudit.workspace import materialize


def _count_citations(citations: DataFrame) -> DataFrame:
    return citations.groupBy("source_id").agg(count_distinct("bib_id").alias("n_bibs"))


def rank_pending(
    undecided: DataFrame, agency_trials: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top `n` pending sources per instance by number of citing bibliographic records."""
    pending = tag_instance(undecided.dropna(subset="source_id")).select(
        "instance", "source_id"
    )
    counts = pending.distinct().join(
        _count_citations(agency_trials), "source_id", "left"
    )
    order = [desc("n_bibs"), "source_id"]
    ranked = top_n_per_group(
        counts.fillna({"n_bibs": 0}), n, ["instance"], order, "priority"
    )
    return ranked.select("instance", "priority", "source_id", "n_bibs")


def deduplicate_bib_records(bibliographic_records: DataFrame) -> DataFrame:
    """Keep the first row for each non-null `bib_id`."""
    records = bibliographic_records.select(
        "bib_id", "seq", "title", "publisher", "source_ids"
    )
    return dedup_first(records.dropna(subset="bib_id"), ["bib_id"]).drop("seq")


def check_citations(
    non_matches: DataFrame, agency_trials: DataFrame, bibliographic_records: DataFrame
) -> DataFrame:
    """Return one row per non-match and record citing its source, or a single row if uncited.

    Citations come from both the catalogue and the agency trials. `candidate_target` is the trial
    target with the most citing records. `finding` is `corroborated` if those records span multiple
    editions (title and publisher pairs), otherwise `suggested`, `no_candidate` or `uncited`.
    """
    records = materialize(deduplicate_bib_records(bibliographic_records), "catalogue")
    sources = materialize(non_matches.select("source_id").distinct(), "sources")
    catalogue = records.select("bib_id", explode("source_ids").alias("source_id"))
    trials = agency_trials.select("bib_id", "source_id", "target_id").dropna(
        subset="bib_id"
    )
    citations = (
        union_tables(catalogue, trials).join(sources, "source_id", "semi").distinct()
    )
    citations = citations.join(records.drop("source_ids"), "bib_id", "left")
    citations = materialize(citations, "mentions")

    edition = when(has_text("title"), struct("title", "publisher"))
    votes = (
        citations.dropna(subset="target_id")
        .groupBy("source_id", col("target_id").alias("candidate_target"))
        .agg(count("*").alias("n_votes"), count_distinct(edition).alias("n_editions"))
    )
    top_targets = dedup_first(
        votes, ["source_id"], struct(-col("n_votes"), "candidate_target")
    )
    evidence = _count_citations(citations).join(top_targets, "source_id", "left")
    finding = (
        when(col("n_bibs").isNull(), "uncited")
        .when(col("candidate_target").isNull(), "no_candidate")
        .when(col("n_editions") > 1, "corroborated")
        .otherwise("suggested")
    )
    classified = lookup_join(non_matches, evidence, "source_id").withColumn(
        "finding", finding
    )
    classified = classified.fillna(0, ["n_bibs", "n_votes", "n_editions"])
    citing_records = citations.drop("target_id").distinct()
    return skew_join(
        classified, citing_records, "source_id", "left", left_like=non_matches
    )
