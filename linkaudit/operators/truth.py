"""Map the partner's and the agency's ground truth links to local ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from linkaudit.functions.identifiers import extract_local_id, join_key, partner_key
from linkaudit.operators.skew import skew_join, hot_keys, lookup_join
from linkaudit.operators.tables import (
    dedup_first,
    select_existing_columns,
    union_tables,
)

LINK = ("source_id", "target_id")
CANDIDATE_NAMES = ("candidate_name", "candidate_forename")


def key_partner_links(partner_links: DataFrame) -> DataFrame:
    """Add `partner_key`, the join key between partner links and the crosswalk."""
    return partner_links.withColumn("partner_key", partner_key("partner_id"))


def key_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Add `partner_key` from `partner_id`, using `partner_id_alt` only if that id is missing."""
    return crosswalk.withColumn(
        "partner_key", partner_key("partner_id", "partner_id_alt")
    )


def translate_partner_ids(
    partner_links: DataFrame, crosswalk: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join the first link for each raw partner id to every crosswalk row with the same key.

    Links keep their `seq`, ids and any `extra_columns` present. All crosswalk columns are kept,
    with conflicting names prefixed by `crosswalk_`.
    """
    projected = select_existing_columns(
        partner_links, "seq", "partner_id", "target_id", *extra_columns
    )
    links = key_partner_links(dedup_first(projected, ["partner_id"]))
    conflicts = set(crosswalk.columns) & set(projected.columns)
    keyed = key_crosswalk(crosswalk).withColumnsRenamed(
        {c: f"crosswalk_{c}" for c in conflicts}
    )
    return skew_join(
        links, keyed, "partner_key", left_like=key_partner_links(projected)
    )


def count_translations(partner_links: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute the `n_rows` per partner key of `translate_partner_ids` without building the rows."""
    raw_ids = key_partner_links(partner_links.select("partner_id").distinct())
    counts = (
        raw_ids.groupBy("partner_key")
        .count()
        .join(_crosswalk_sizes(crosswalk), "partner_key")
    )
    return counts.select(
        "partner_key", (col("count") * col("n_crosswalk")).alias("n_rows")
    )


def _crosswalk_sizes(crosswalk: DataFrame) -> DataFrame:
    return (
        key_crosswalk(crosswalk)
        .groupBy("partner_key")
        .agg(count("*").alias("n_crosswalk"))
    )


def mark_first_links(partner_links: DataFrame) -> DataFrame:
    """Add `is_first` to flag the first row for each raw partner id, treating nulls as one id."""
    # Join back on the unique `seq` to avoid skew from heavily duplicated ids.
    first_seqs = partner_links.groupBy("partner_id").agg(F.min("seq").alias("seq"))
    flags = first_seqs.select("seq", lit(True).alias("is_first"))
    return partner_links.join(flags, "seq", "left").fillna({"is_first": False})


def trace_partner_translation(
    partner_links: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Add each partner link's match count (`n_crosswalk`) and translation outcome (`fate`)."""
    links = key_partner_links(partner_links)
    hot = hot_keys(links, "partner_key")
    joined = lookup_join(
        mark_first_links(links), _crosswalk_sizes(crosswalk), "partner_key", hot=hot
    )
    outcome = (
        when(col("partner_key").isNull(), "no_key")
        .when(~col("is_first"), "duplicate")
        .when(col("n_crosswalk") == 0, "not_in_crosswalk")
        .when(col("n_crosswalk") == 1, "translated")
        .otherwise("multiplied")
    )
    return joined.fillna({"n_crosswalk": 0}).withColumn("fate", outcome)


def agency_set(agency_links: DataFrame, set_name: str) -> DataFrame:
    """Select `sure` agency links or `negative` non-matches, parsing `source_id` from `raw_key`."""
    links = agency_links.filter(col("set_name") == set_name)
    if set_name == "negative":
        links = links.withColumn("target_id", lit(None).cast("string"))
    return links.withColumn("source_id", extract_local_id("raw_key"))


def deduplicate_trials(agency_trials: DataFrame) -> DataFrame:
    """Keep the first row of each trial link, which the input repeats per bibliographic record."""
    return dedup_first(agency_trials, LINK)


def summarize_trials(agency_trials: DataFrame) -> DataFrame:
    """Return each trial link's first row with counts of rows and distinct bibliographic records."""
    first_row = min_by(struct("seq", "source_heading", "candidate_name"), "seq")
    summary = agency_trials.groupBy(*LINK).agg(
        first_row.alias("first"),
        count("*").alias("n_rows"),
        count_distinct("bib_id").alias("n_bibs"),
    )
    return summary.select(
        "first.seq",
        *LINK,
        "first.source_heading",
        "first.candidate_name",
        "n_rows",
        "n_bibs",
    )


def normalize_truth(
    agency_links: DataFrame | None = None, agency_trials: DataFrame | None = None
) -> DataFrame:
    """Union the agency sets in a common schema, with `layout` as `sure`, `negative` or `trials`."""
    sets = {}
    if agency_links is not None:
        sets = {name: agency_set(agency_links, name) for name in ("sure", "negative")}
    if agency_trials is not None:
        trials = deduplicate_trials(
            agency_trials.select("seq", *LINK, "candidate_name")
        )
        sets["trials"] = trials.withColumn(
            "candidate_forename", lit(None).cast("string")
        )
    columns = (*LINK, *CANDIDATE_NAMES)
    return union_tables(
        *(df.select(lit(n).alias("layout"), *columns) for n, df in sets.items())
    )


def priority_union(**truth_sets: DataFrame) -> DataFrame:
    """Union the sets and keep one link per source, by argument order and then lowest `seq`.

    `truth_set` records which set each link came from. Rows with a null `source_id` are dropped.
    """
    ranked = union_tables(
        *(
            links.withColumns({"truth_set": lit(name), "_rank": lit(rank)})
            for rank, (name, links) in enumerate(truth_sets.items())
        )
    )
    order = struct("_rank", "seq")
    return dedup_first(ranked.dropna(subset="source_id"), ["source_id"], order).drop(
        "_rank"
    )


def merge_agency_links(
    agency_links: DataFrame,
    agency_trials: DataFrame,
    columns: Sequence[str] = CANDIDATE_NAMES,
) -> DataFrame:
    """Return one agency link per source with its `columns`, preferring `sure` links to trials."""
    return priority_union(
        sure=select_existing_columns(
            agency_set(agency_links, "sure"), "seq", *LINK, *columns
        ),
        trials=select_existing_columns(agency_trials, "seq", *LINK, *columns),
    )


def agency_targets(agency_links: DataFrame, agency_trials: DataFrame) -> DataFrame:
    """Return `source_id` and `agency_target` for every merged link with a non-null target."""
    merged = merge_agency_links(agency_links, agency_trials, columns=())
    return merged.select("source_id", col("target_id").alias("agency_target")).dropna()


def count_support(links: DataFrame, claims: DataFrame) -> DataFrame:
    """Count the claims matching each link's source (`n_claims`) and both ids (`n_confirming`).

    Both counts are null for a source with no claims, and the target comparison is null-safe.
    Claims are aggregated before the joins to avoid fan-out when a source is frequent on both sides.
    """
    link_key = join_key(*LINK).alias("_link")
    link_counts = claims.groupBy(link_key).agg(count("*").alias("n_confirming"))
    source_counts = claims.groupBy("source_id").agg(count("*").alias("n_claims"))
    joined = lookup_join(links.select("*", link_key), link_counts, "_link").drop(
        "_link"
    )
    with_counts = lookup_join(
        joined, source_counts, "source_id", hot=hot_keys(links, "source_id")
    )
    n_confirming = when(col("n_claims").isNotNull(), zeroifnull("n_confirming"))
    return with_counts.withColumn("n_confirming", n_confirming)
