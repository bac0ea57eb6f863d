"""Parse harvested MARCXML into the flat registry extract and apply incremental changes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    split,
    struct,
    when,
)

from linkaudit.functions import marc, plain_xml
from linkaudit.functions.subfields import VALUE_SEPARATOR
from linkaudit.functions.text import has_text, labels_where
from linkaudit.operators.tables import dedup_last, evaluate_once, union_tables
from linkaudit.workspace import add_package_to_worker_path

_FIELD_EXTRACTORS = {"person": marc.person_fields, "body": marc.body_fields}
_RECORD_COLUMNS = ("record_set", *marc.PERSON_FIELDS, *marc.BODY_FIELDS)


def parse_records(harvest: DataFrame, id_prefix: str = marc.ID_PREFIX) -> DataFrame:
    """Parse `record_xml` once for each row that comes from an `.xml` file.

    Adds `malformed`, `datafields`, `target_id` (null if field 001 is missing) and `deleted_id`
    (null unless the row is a deletion notice). Malformed rows are kept, with both ids null.
    """
    add_package_to_worker_path(harvest.sparkSession)
    xml = col("record_xml")
    is_plain = col("_is_plain")
    xml_rows = harvest.filter(col("file_name").endswith(".xml"))
    xml_rows = evaluate_once(xml_rows, {"_is_plain": plain_xml.is_plain(xml)})
    normalized = when(is_plain, xml).otherwise(
        plain_xml.normalize_xml(when(~is_plain, xml))
    )
    parsed = evaluate_once(xml_rows, {"_document": marc.parse_document(normalized)})
    document = col("_document")
    validated = parsed.withColumn("malformed", marc.is_malformed(document)).drop(
        "_is_plain"
    )
    is_well_formed = ~col("malformed")
    target_id = marc.record_id(marc.get_fields(document, "controlfield"), id_prefix)
    return validated.withColumns(
        {
            "target_id": when(is_well_formed, target_id),
            "deleted_id": when(is_well_formed, marc.deleted_id(document)),
            "datafields": marc.get_fields(document, "datafield"),
        }
    ).drop("_document")


def extract_fields(records: DataFrame, record_sets: Sequence[str]) -> DataFrame:
    """Add each parsed record's `record_set` and the flattened fields of the given record sets."""
    is_person = marc.has_tag("datafields", marc.PERSON_TAG)
    columns = {"record_set": when(is_person, "person").otherwise("body")}
    for record_set in record_sets:
        columns |= _FIELD_EXTRACTORS[record_set]("datafields")
    return records.withColumns(columns)


def explode_subfields(records: DataFrame) -> DataFrame:
    """Explode parsed records to one row per subfield, with 1-based `field_no` and `subfield_no`."""
    return (
        records.select("*", posexplode("datafields").alias("field_no", "_field"))
        .select("*", posexplode("_field.subfield").alias("subfield_no", "_subfield"))
        .withColumns(
            {
                "field_no": col("field_no") + 1,
                "subfield_no": col("subfield_no") + 1,
                "tag": col("_field._tag"),
                "code": col("_subfield._code"),
                "content": marc.subfield_text(col("_subfield")),
            }
        )
        .drop("datafields", "_field", "_subfield")
    )


def to_change_records(records: DataFrame) -> DataFrame:
    """Convert parsed records to upserts and deletes (flagged `deleted`), keyed by `target_id`."""
    changes = records.withColumns(
        {
            "target_id": coalesce("deleted_id", "target_id"),
            "deleted": col("deleted_id").isNotNull(),
        }
    )
    return changes.filter(has_text("target_id")).drop("deleted_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each id's latest change by registry time, so late data cannot overwrite newer data."""
    return dedup_last(changes, ["target_id"], struct("changed_at", "seq"))


def apply_changes(registry_records: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the extract, returning one row per id with its `refresh_kind`."""
    refresh_kind = (
        when(col("change").isNull(), "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        _pair_versions(registry_records, changes)
        .filter(~col("change.deleted").eqNullSafe(True))
        .withColumn("record", coalesce("change.record", "stored"))
        .select("target_id", refresh_kind.alias("refresh_kind"), "record.*")
    )


def assess_changes(registry_records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the affected ids with their `impact` (`deleted` or `altered`) and `changed_fields`.

    Fields are compared as lists of non-empty values, so re-harvesting an unchanged record does
    not mark it as altered.
    """

    def split_values(record: str, field: str) -> Column:
        joined = coalesce(f"{record}.{field}", lit(""))
        return array_remove(split(joined, re.escape(VALUE_SEPARATOR)), "")

    is_deleted = col("change.deleted")
    is_update = ~is_deleted & col("stored").isNotNull()
    differences = {
        field: is_update
        & (split_values("stored", field) != split_values("change.record", field))
        for field in sorted((*marc.PERSON_FIELDS, *marc.BODY_FIELDS))
    }
    impacts = _pair_versions(registry_records, changes).select(
        "target_id",
        when(is_deleted, "deleted").otherwise("altered").alias("impact"),
        labels_where(**differences).alias("changed_fields"),
        "change.changed_at",
    )
    return impacts.filter((col("impact") == "deleted") | (size("changed_fields") > 0))


def _pair_versions(registry_records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's first `stored` record and latest `change` using a single aggregation."""
    record = struct("seq", *_RECORD_COLUMNS)
    versions = union_tables(
        registry_records.dropna(subset="target_id").select(
            "target_id", record.alias("stored")
        ),
        changes.select(
            "target_id",
            struct("deleted", "changed_at", record.alias("record")).alias("change"),
            struct("changed_at", "seq").alias("version"),
        ),
    )
    return versions.groupBy("target_id").agg(
        min_by("stored", "stored.seq").alias("stored"),
        max_by("change", "version").alias("change"),
    )
