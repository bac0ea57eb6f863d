"""Exact edit-distance similarity join on names, without an all-pairs comparison.

If two names are at most k edits apart and one is split into k + 1 segments, some segment occurs
unchanged in the other, close to the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Names are therefore bucketed by segment, and only names that share a bucket are compared.

Common forenames and surnames produce large buckets, whose names are segmented again. Any
segmentation is valid, so each large bucket gets its own, which spreads the positions where its
names differ evenly across segments. Text common to all of them then never forms a whole segment.

Each split multiplies a name's entries, and the number of large buckets grows with the input.
Buckets are therefore split within their task, after the shuffle. Only buckets too large for one
task are split before it: the shared segment is removed from both names, which keeps them within k
edits of each other, and the remainder is segmented again.

In this module, a probe is a `name` to find matches for within `budget` edits, and an indexed name
is an `other` that probes are matched against.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract_all,
    rint,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from linkaudit.errors import InputError
from linkaudit.functions.similarity import (
    DISTANCE_LIMIT,
    max_allowed_edits,
    bounded_levenshtein,
)
from linkaudit.operators.name_buckets import (
    MIN_WEIGHT,
    PAIRS_SCHEMA,
    OCCURRENCE_FIELDS,
    pair_entries,
)
from linkaudit.operators.skew import skew_join, repartition_if_small
from linkaudit.operators.tables import evaluate_once, union_tables
from linkaudit.workspace import materialize, add_package_to_worker_path

# A bucket with more indexed names than this is split again.
LARGE_BUCKET_THRESHOLD = 1024
# Maximum number of times a name is segmented before it is shuffled to a task.
_MAX_SPLITS = 4
# The number of segments to probe is cubic in the edit budget, so very long names use chunks.
_MAX_SEGMENT_EDITS = 8
_MAX_LIMIT = 0.5
# Each name explodes into dozens of bucket entries. Spark cannot infer that from file sizes, so
# partitions are sized by row count.
_NAMES_PER_TASK = 25_000
_ENTRIES_PER_TASK = 500_000
# Maximum entries per task from each side of a bucket, as a multiple of the large bucket threshold.
_LARGE_BUCKETS_PER_PART = 64
_SAMPLES_PER_PART = 100


def similar_names(
    names: DataFrame,
    other_names: DataFrame | None = None,
    limit: float = DISTANCE_LIMIT,
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all distinct (`name`, `other`) pairs within `limit`, with their `distance`.

    Both inputs need a `name` column of non-empty strings; distance is edits per character of
    `name`. Without `other_names`, this is a self-join that returns each pair of different names
    once, with the longer one as `name`.
    """
    if not 0 <= limit <= _MAX_LIMIT:
        raise InputError(f"the distance limit must lie between 0 and {_MAX_LIMIT}")
    edits = bounded_levenshtein("name", "other", "budget")
    if other_names is None:
        length_diff = F.length("name") - F.length("other")
        edits = when(
            (length_diff > 0) | ((length_diff == 0) & (col("name") < col("other"))),
            edits,
        )
    pairs = candidate_pairs(names, other_names, limit, crowded_bucket, screened=True)
    with_edits = evaluate_once(pairs, {"edits": edits})
    distance = (col("edits") / F.length("name")).alias("distance")
    return (
        with_edits.filter(col("edits") >= 0)
        .select("name", "other", distance)
        .distinct()
    )


def candidate_pairs(
    names: DataFrame,
    other_names: DataFrame | None = None,
    limit: float = DISTANCE_LIMIT,
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
    screened: bool = False,
) -> DataFrame:
    """Generate candidate pairs, once per shared bucket, without computing edit distances.

    If `screened`, prune pairs whose character counts alone put them over the edit budget.
    """
    self_join = other_names is None
    probes = _distinct_names(names)
    indexed = (probes if self_join else _distinct_names(other_names)).toDF(
        "other", "other_letters"
    )
    probes = probes.withColumn("budget", max_allowed_edits(F.length("name"), limit))

    is_long = col("budget") > _MAX_SEGMENT_EDITS
    candidates = _segment_candidates(
        _with_gaps(_repartition_by_size(probes.filter(~is_long), "name"), self_join),
        _with_budgets(_repartition_by_size(indexed, "other"), limit, self_join),
        crowded_bucket,
        screened,
    )
    if not probes.filter(is_long).isEmpty():
        pairs = _chunk_candidates(probes.filter(is_long), indexed, limit)
        candidates.append(pairs.filter(_passes_letter_filter()) if screened else pairs)
    return union_tables(
        *(pairs.select("name", "budget", "other") for pairs in candidates)
    )


def _repartition_by_size(names: DataFrame, key: str) -> DataFrame:
    return _repartition_by_key(names, key, names.count() / _NAMES_PER_TASK)


def _repartition_by_key(rows: DataFrame, key: str, n_partitions: float) -> DataFrame:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(n_partitions)), key)


def _distinct_names(names: DataFrame) -> DataFrame:
    """Deduplicate names and add `letters`, 64-bit masks of characters seen 1+, 2+ and 3+ times."""

    def update_masks(acc: Column, char: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), F.ascii(char))
        new_bits = [bit, *(bit.bitwiseAND(acc[field]) for field in OCCURRENCE_FIELDS)]
        return struct(
            *(
                acc[f].bitwiseOR(mask).alias(f)
                for f, mask in zip(OCCURRENCE_FIELDS, new_bits)
            )
        )

    empty_masks = struct(
        *(lit(0).cast("long").alias(field) for field in OCCURRENCE_FIELDS)
    )
    masks = aggregate(split("name", ""), empty_masks, update_masks)
    deduplicated = repartition_if_small(names.select("name").distinct(), "name")
    return materialize(deduplicated.withColumn("letters", masks), "names")


def _passes_letter_filter() -> Column:
    """Build a cheap prefilter with no false negatives: each unmatched character costs one edit.

    Shared characters cancel out, so a long common forename does not weaken the filter.
    """
    masks = col("letters")
    other_masks = col("other_letters")
    max_bits = greatest(
        *(
            sum(bit_count(side[f]) for f in OCCURRENCE_FIELDS)
            for side in (masks, other_masks)
        )
    )
    shared_bits = sum(
        bit_count(masks[field].bitwiseAND(other_masks[field]))
        for field in OCCURRENCE_FIELDS
    )
    return max_bits - shared_bits <= col("budget")


def _with_gaps(probes: DataFrame, self_join: bool) -> DataFrame:
    """Explode probes into one row per allowed `gap` (probe length minus indexed name length)."""
    budget = col("budget")
    gaps = sequence(lit(0) if self_join else -budget, budget)
    return probes.withColumn("gap", explode(gaps))


def _with_budgets(indexed: DataFrame, limit: float, self_join: bool) -> DataFrame:
    """Explode indexed names into one row per `budget` that a probe of compatible length can have."""
    length = F.length("other")
    min_probe_length = (
        length if self_join else length - max_allowed_edits(length, limit)
    )
    min_budget = max_allowed_edits(min_probe_length, limit)
    max_budget = least(
        max_allowed_edits(rint(length / (1 - limit)), limit), lit(_MAX_SEGMENT_EDITS)
    )
    budgets = when(min_budget <= max_budget, sequence(min_budget, max_budget))
    return indexed.withColumn("budget", explode(budgets))


def _segment_candidates(
    probes: DataFrame, indexed: DataFrame, crowded_bucket: int, screened: bool
) -> list[DataFrame]:
    add_package_to_worker_path(probes.sparkSession)
    probes = probes.withColumns({"rest": col("name"), "bucket": lit(0)})
    indexed = indexed.withColumns({"rest": col("other"), "bucket": lit(0)})
    part_size = _LARGE_BUCKETS_PER_PART * max(crowded_bucket, 1)
    pair_fn = partial(pair_entries, crowded_bucket=crowded_bucket, screened=screened)
    candidates = []
    for n_splits in range(1, _MAX_SPLITS + 1):
        probes, indexed = _segment_probes(probes), _segment_indexed(indexed)
        entries = _union_sides(probes, indexed)
        sizes = _estimate_bucket_sizes(entries, part_size)
        oversized = sizes.filter(col("n_indexed") > part_size).select("bucket")
        if n_splits == _MAX_SPLITS or oversized.isEmpty():
            break
        oversized = broadcast(oversized)
        entries, sizes = (
            df.join(oversized, "bucket", "left_anti") for df in (entries, sizes)
        )
        candidates.append(
            _repartition_by_bucket(entries, sizes, part_size).mapInArrow(
                pair_fn, PAIRS_SCHEMA
            )
        )
        probes = _repartition_by_size(
            materialize(probes.join(oversized, "bucket", "semi"), "probes"), "name"
        )
        indexed = materialize(indexed.join(oversized, "bucket", "semi"), "names")
        indexed = _repartition_by_size(indexed, "other")
        boundaries = broadcast(
            materialize(_balanced_segment_boundaries(indexed), "borders")
        )
        probes, indexed = (
            side.join(boundaries, "bucket") for side in (probes, indexed)
        )
    return [
        *candidates,
        _repartition_by_bucket(entries, sizes, part_size).mapInArrow(
            pair_fn, PAIRS_SCHEMA
        ),
    ]


def _union_sides(probes: DataFrame, indexed: DataFrame) -> DataFrame:
    """Union probes and indexed names; `gap` is non-null only for probes."""
    return union_tables(
        probes.select("bucket", "name", "budget", "letters.*", "gap"),
        indexed.select(
            "bucket", col("other").alias("name"), "budget", "other_letters.*"
        ),
    )


def _estimate_bucket_sizes(entries: DataFrame, part_size: int) -> DataFrame:
    """Estimate `n_probes` and `n_indexed` from a sample. Affects partitioning, but not results."""
    fraction = min(1.0, _SAMPLES_PER_PART / part_size)
    sampled = entries.select("bucket", "gap").sample(fraction, seed=0)
    sizes = sampled.groupBy("bucket").agg(
        (count("gap") / fraction).alias("n_probes"),
        (count_if(isnull("gap")) / fraction).alias("n_indexed"),
    )
    return materialize(sizes, "bucket-sizes")


def _repartition_by_bucket(
    entries: DataFrame, sizes: DataFrame, part_size: int
) -> DataFrame:
    """Repartition entries by bucket, using enough partitions to keep each one small.

    A bucket side with more than `part_size` entries is salted into parts. Each combination of a
    probe part and an indexed part becomes its own bucket, so no candidate pair is lost.
    """
    count_cols = ("n_probes", "n_indexed")
    is_oversized = greatest(*count_cols) > part_size
    n_entries, n_oversized = sizes.agg(
        F.sum(sum(map(col, count_cols))), count_if(is_oversized)
    ).first()
    if n_oversized:
        n_probe_parts, n_indexed_parts = (
            greatest(ceil(col(c) / part_size), lit(1)) for c in count_cols
        )
        is_probe = isnotnull("gap")
        name_hash = xxhash64("name")
        part = col("part")
        other_parts = sequence(
            lit(0), when(is_probe, n_indexed_parts).otherwise(n_probe_parts) - 1
        )
        salt = when(is_probe, pmod(name_hash, n_probe_parts) * n_indexed_parts + part)
        salt = salt.otherwise(part * n_indexed_parts + pmod(name_hash, n_indexed_parts))
        entries = (
            entries.join(broadcast(sizes.filter(is_oversized)), "bucket", "left")
            .withColumn("part", explode(other_parts))
            .withColumn("bucket", xxhash64("bucket", salt))
            .select(entries.columns)
        )
    return _repartition_by_key(entries, "bucket", (n_entries or 0) / _ENTRIES_PER_TASK)


def _balanced_segment_boundaries(indexed: DataFrame) -> DataFrame:
    """Compute the boundaries (`borders`) of equally selective segments for each `bucket`.

    A position has more weight the less likely two names are to have the same character there.
    """
    chars = posexplode(split("rest", "")).alias("place", "letter")
    counts = indexed.select("bucket", "budget", chars)
    counts = counts.groupBy(*counts.columns).count()
    collision_prob = F.sum(F.pow("count", 2)) / F.pow(F.sum("count"), 2)
    weights = counts.groupBy("bucket", "budget", "place").agg(
        (MIN_WEIGHT - log(collision_prob)).alias("weight")
    )
    window = Window.partitionBy("bucket")
    weight = col("weight")
    cumulative_share = (
        F.sum(weight).over(window.orderBy("place")) - weight / 2
    ) / F.sum(weight).over(window)
    segments = (
        weights.withColumn("segment", floor(cumulative_share * (col("budget") + 1)))
        .groupBy("bucket", "budget")
        .agg(collect_list("segment").alias("segments"))
    )
    boundaries = transform(
        sequence(lit(0), col("budget") + 1),
        lambda index: size(F.filter("segments", lambda segment: segment < index)),
    )
    return segments.select("bucket", boundaries.alias("borders"))


def _explode_segments(names: DataFrame, length: Column) -> DataFrame:
    """Explode each row into the `budget` + 1 segments of a string of `length` characters.

    Segments are evenly sized unless the input has a `borders` column.
    """

    def get_boundary(index: Column) -> Column:
        if "borders" in names.columns:
            return get("borders", index)
        return floor(index * col("size") / (col("budget") + 1)).cast("int")

    start = get_boundary(col("segment"))
    end = get_boundary(col("segment") + 1)
    return (
        names.withColumn("size", length)
        .withColumn("segment", explode(sequence(lit(0), "budget")))
        .withColumns({"start": start, "width": end - start})
        .drop("borders")
    )


def _segment_indexed(indexed: DataFrame) -> DataFrame:
    return _bucket_by_segment(_explode_segments(indexed, F.length("rest")))


def _segment_probes(probes: DataFrame) -> DataFrame:
    # At least one unchanged segment has no more edits on either side of it than there are
    # segments on that side. This bounds how far its position can shift.
    n_before = col("segment")
    gap = col("gap")
    start = col("start")
    n_after = col("budget") - n_before
    shifts = sequence(
        greatest(-n_before, gap - n_after), least(n_before, gap + n_after)
    )
    segments = _explode_segments(probes, F.length("rest") - gap).withColumn(
        "shift", explode(shifts)
    )
    shifted = segments.withColumn("start", start + col("shift")).drop("shift")
    return _bucket_by_segment(
        shifted.filter(start.between(0, col("size") + gap - col("width")))
    )


def _bucket_by_segment(segments: DataFrame) -> DataFrame:
    start, width = col("start"), col("width")
    segment_text = substr("rest", start + 1, width)
    return segments.withColumns(
        {
            "bucket": xxhash64("bucket", "budget", "size", "segment", segment_text),
            "rest": concat(left("rest", start), substr("rest", start + width + 1)),
        }
    ).drop("size", "segment", "start", "width")


def _chunk_candidates(probes: DataFrame, indexed: DataFrame, limit: float) -> DataFrame:
    """Pair long names by joining on fixed-width chunks, using at most one row per character."""
    min_budget = _MAX_SEGMENT_EDITS + 1
    min_probe_length = math.floor(min_budget / limit)
    width = lit(min_probe_length // (min_budget + 1))
    indexed = indexed.filter(F.length("other") >= min_probe_length - min_budget)
    # Chunk rows store a hash instead of the name; a collision only adds a pair to verify.
    probes = probes.withColumn("name_hash", xxhash64("name"))
    indexed = indexed.withColumn("other_hash", xxhash64("other"))
    probe_chunks = _explode_segments(probes, F.length("name")).select(
        "name_hash",
        "budget",
        "size",
        "start",
        substr("name", col("start") + 1, width).alias("chunk"),
    )
    ngrams = regexp_extract_all("other", format_string("(?s)(?=(.{%d})).", width), 1)
    indexed_ngrams = indexed.select(
        "other_hash",
        F.length("other").alias("other_size"),
        posexplode(ngrams).alias("position", "chunk"),
    )
    shift = col("position") - col("start")
    length_diff = col("other_size") - col("size")
    hash_pairs = (
        skew_join(probe_chunks, indexed_ngrams, "chunk")
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= col("budget"))
        .select("name_hash", "other_hash")
        .distinct()
    )
    return hash_pairs.join(probes, "name_hash").join(indexed, "other_hash")
