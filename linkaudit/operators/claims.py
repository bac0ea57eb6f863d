"""Combine all providers' links and compute agreement, majority votes and provider reliability."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
    zip_with,
)

from linkaudit.functions.text import has_text, labels_where
from linkaudit.operators.tables import union_tables
from linkaudit.workspace import materialize

# Sorted in ascending order. Provider sets are stored as bitmasks to aggregate in constant space.
PROVIDERS = ("agency", "matcher", "partner", "reviewer", "trials")
_PROVIDER_BITS = {
    provider: 1 << position for position, provider in enumerate(PROVIDERS)
}


def union_claims(**links: DataFrame) -> DataFrame:
    """Union the named providers' links, dropping rows missing either id and keeping duplicates."""
    combined = union_tables(
        *(
            df.select(lit(provider).alias("provider"), "source_id", "target_id")
            for provider, df in links.items()
        )
    )
    return combined.filter(has_text("source_id") & has_text("target_id"))


def count_claims(claims: DataFrame) -> DataFrame:
    """Count rows per provider and link."""
    return claims.groupBy("provider", "source_id", "target_id").agg(
        F.count("*").alias("n_rows")
    )


def tally_votes(claims: DataFrame) -> DataFrame:
    """Return one row per link, with a `voters` bitmask of the providers that claim it."""
    return claims.groupBy("source_id", "target_id").agg(_voter_bitmask())


def _voter_bitmask() -> Column:
    bit = map_from_arrays(
        lit(list(_PROVIDER_BITS)), lit(list(_PROVIDER_BITS.values()))
    )[col("provider")]
    return bit_or(bit).alias("voters")


def _includes_providers(mask_col: str, providers: Sequence[str]) -> Column:
    required_mask = sum(_PROVIDER_BITS[provider] for provider in providers)
    return col(mask_col).bitwiseAND(required_mask) == required_mask


def _names(mask_col: str) -> Column:
    return labels_where(
        **{
            provider: _includes_providers(mask_col, [provider])
            for provider in PROVIDERS
        }
    )


def pairwise_agreement(votes: DataFrame) -> DataFrame:
    """For each provider pair, count the sources both claim and those where they share a target."""
    pairs = list(combinations(PROVIDERS, 2))
    per_source = votes.groupBy("source_id").agg(
        bit_or("voters").alias("present"),
        *(
            bool_or(_includes_providers("voters", pair)).alias("_".join(pair))
            for pair in pairs
        ),
    )
    counts = (
        struct(
            lit(pair[0]).alias("provider_a"),
            lit(pair[1]).alias("provider_b"),
            count_if(_includes_providers("present", pair)).alias("n_shared"),
            count_if("_".join(pair)).alias("n_agree"),
        )
        for pair in pairs
    )
    per_pair = per_source.agg(array(*counts).alias("pairs")).select(inline("pairs"))
    return per_pair.withColumn("agree_rate", try_divide("n_agree", "n_shared"))


def select_majority_targets(votes: DataFrame, min_votes: int = 2) -> DataFrame:
    """Select each source's most-voted target, breaking ties by smallest id and setting `tied`."""
    n_votes = bit_count("voters")
    top_targets = votes.groupBy("source_id").agg(
        F.min(struct((-n_votes).alias("rank"), "target_id", "voters")).alias("best"),
        F.max(struct(n_votes.alias("n_votes"), "target_id")).alias("last_best"),
        F.count("*").alias("n_targets"),
    )
    return top_targets.filter(col("last_best.n_votes") >= min_votes).select(
        "source_id",
        "best.target_id",
        "last_best.n_votes",
        _names("best.voters").alias("providers"),
        "n_targets",
        (col("best.target_id") != col("last_best.target_id")).alias("tied"),
    )


def find_unanimous_links(claims: DataFrame) -> DataFrame:
    """Return sources whose claims all have the same target, with the supporting `providers`."""
    per_source = claims.groupBy("source_id").agg(
        F.min("target_id").alias("target_id"),
        F.max("target_id").alias("last_target"),
        _voter_bitmask(),
    )
    return per_source.filter(col("target_id") == col("last_target")).select(
        "source_id", "target_id", _names("voters").alias("providers")
    )


def estimate_reliability(votes: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate provider weights by iterative voting on sources claimed by at least two providers.

    A claim's support is the total vote weight for its link divided by the weight of all claims for
    its source. Each iteration sets every provider's weight to the mean support of its claims.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    patterns = materialize(_voting_patterns(votes), "voting-patterns")
    estimate = _update_weights(patterns, dict.fromkeys(PROVIDERS, 1.0))
    for _ in range(iterations - 1):
        estimate = _update_weights(
            patterns, {row.provider: row.weight for row in estimate.collect()}
        )
    return estimate


def _voting_patterns(votes: DataFrame) -> DataFrame:
    # Support depends only on a link's voters and each provider's claim count for the source.
    # Pre-aggregate links by that pattern so the iterations never process individual ids.
    # The collected list is bounded: at most one entry per source for each of the 31 voter sets.
    n_links = col("count")
    claim_counts = (
        F.sum(when(_includes_providers("voters", [p]), n_links).otherwise(0))
        for p in PROVIDERS
    )
    return (
        votes.groupBy("source_id", "voters")
        .count()
        .groupBy("source_id")
        .agg(
            bit_or("voters").alias("present"),
            array(*claim_counts).alias("claims"),
            collect_list(struct("voters", "count")).alias("links"),
        )
        .filter(bit_count("present") > 1)
        .select("claims", inline("links"))
        .groupBy("claims", "voters")
        .agg(F.sum("count").alias("n_links"))
        .select(
            "claims",
            array(
                *(_includes_providers("voters", [p]).cast("int") for p in PROVIDERS)
            ).alias("votes"),
            "n_links",
            explode(_names("voters")).alias("provider"),
        )
    )


def _update_weights(patterns: DataFrame, weights: dict[str, float]) -> DataFrame:
    weight_array = lit([weights.get(provider, 0.0) for provider in PROVIDERS])

    def weighted_sum(counts_col: str) -> Column:
        products = zip_with(
            counts_col, weight_array, lambda count, weight: count * weight
        )
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    support = weighted_sum("votes") / weighted_sum("claims")
    return patterns.groupBy("provider").agg(
        F.sum("n_links").alias("n_claims"),
        (F.sum(col("n_links") * support) / F.sum("n_links")).alias("weight"),
    )
