"""Track each source's decision history across successive full exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from linkaudit.operators.tables import dedup_last
from linkaudit.workspace import materialize

_LEDGER_VALUES = ("report_file", "target_id", "n_candidates", "decision", "reviewer")
LEDGER_SCHEMA = (
    "source_id string, seq bigint, exported_at timestamp, first_exported_at timestamp, "
    + ", ".join(f"{name} string" for name in _LEDGER_VALUES)
)


def _recency_key() -> Column:
    return struct("exported_at", "seq")


def get_latest_archived(past_decisions: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each source's last row in its latest export."""
    selected = past_decisions.select("source_id", "exported_at", "seq", *columns)
    return dedup_last(
        selected.dropna(subset="source_id"), ["source_id"], _recency_key()
    )


def split_into_batches(entries: DataFrame, max_batches: int) -> dict[str, DataFrame]:
    """Split ledger entries into at most `max_batches` ordered `seq` ranges, keyed by checksum.

    A single pass reduces each range to one entry per source and stores it as its own partition.
    """
    if max_batches < 1:
        raise ValueError("at least one batch is needed")
    min_seq, max_seq = entries.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return {}
    range_size = (max_seq - min_seq) // max_batches + 1
    batched = entries.withColumn("slice", expr(f"(seq - {min_seq}) div {range_size}"))
    partitioned = materialize(
        combine_ledger_entries(batched, "slice"), "slices", ["slice"]
    )
    checksum = concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(*entries.columns))))
    return {
        batch_checksum: partitioned.filter(col("slice") == batch_no).drop("slice")
        for batch_no, batch_checksum in sorted(
            partitioned.groupBy("slice").agg(checksum).collect()
        )
    }


def to_ledger_entries(past_decisions: DataFrame) -> DataFrame:
    """Convert archived rows to the ledger schema, dropping rows with a null `source_id`."""
    return past_decisions.dropna(subset="source_id").select(
        "source_id",
        "seq",
        "exported_at",
        col("exported_at").alias("first_exported_at"),
        *_LEDGER_VALUES,
    )


def combine_ledger_entries(entries: DataFrame, *within: str) -> DataFrame:
    """Return each source's latest entry and earliest export time, regardless of input order."""
    combined = entries.groupBy("source_id", *within).agg(
        max_by(struct("seq", "exported_at", *_LEDGER_VALUES), _recency_key()).alias(
            "latest"
        ),
        F.min("first_exported_at").alias("first_exported_at"),
    )
    return combined.select("*", "latest.*").select(*entries.columns)


def get_latest_per_export(past_decisions: DataFrame) -> DataFrame:
    """Deduplicate by source and export, keeping the last row.

    Keeping at most one row per export bounds the size of each source's window partition.
    """
    return dedup_last(
        past_decisions.dropna(subset="source_id"), ["source_id", "exported_at"]
    )


def decision_versions(past_decisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version when a source's target or decision changes."""
    latest_per_export = get_latest_per_export(
        past_decisions.select(
            "source_id", "exported_at", "seq", "target_id", "decision"
        )
    )
    window = Window.partitionBy("source_id").orderBy("exported_at")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct("target_id", "decision")
    version_starts = latest_per_export.withColumns(
        {
            "changed": ~tracked_values.eqNullSafe(lag(tracked_values).over(window)),
            "export_no": row_number().over(window),
            "after_last": count("*").over(unbounded_window) + 1,
        }
    ).filter("changed")
    next_start = coalesce(lead("export_no").over(window), "after_last")
    return version_starts.select(
        "source_id",
        row_number().over(window).alias("version_no"),
        "target_id",
        "decision",
        col("exported_at").alias("valid_from"),
        lead("exported_at").over(window).alias("valid_to"),
        (next_start - col("export_no")).alias("n_exports"),
    )


def count_target_changes(latest_per_export: DataFrame) -> DataFrame:
    """Count each source's target changes between exports, including sources with no changes."""
    window = Window.partitionBy("source_id").orderBy("exported_at")
    target = struct("target_id")
    transitions = latest_per_export.withColumn(
        "flipped", target != lag(target).over(window)
    )
    return transitions.groupBy("source_id").agg(
        count("*").alias("n_exports"),
        count_if("flipped").alias("n_flips"),
        F.max(when(col("flipped"), col("exported_at"))).alias("last_flip_at"),
        max_by("target_id", "exported_at").alias("current_target"),
    )


def compare_with_archive(past_decisions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Diff current and latest archived decisions, returning changed sources with `change_kind`."""
    tracked_values = struct("target_id", "decision")
    archived = get_latest_archived(past_decisions, "target_id", "decision")
    current = decisions.dropna(subset="source_id").groupBy("source_id")
    joined = archived.select("source_id", tracked_values.alias("old")).join(
        current.agg(max_by(tracked_values, "seq").alias("new")), "source_id", "full"
    )
    old_target = col("old.target_id")
    new_target = col("new.target_id")
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(old_target.isNull() & new_target.isNotNull(), "linked")
        .when(old_target.isNotNull() & new_target.isNull(), "unlinked")
        .when(old_target != new_target, "relinked")
        .when(~col("old.decision").eqNullSafe(col("new.decision")), "redecided")
    )
    return joined.select(
        "source_id",
        change_kind.alias("change_kind"),
        old_target.alias("old_target"),
        new_target.alias("new_target"),
        col("old.decision").alias("old_decision"),
        col("new.decision").alias("new_decision"),
    ).dropna(subset="change_kind")
