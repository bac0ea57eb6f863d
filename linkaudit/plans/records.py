"""Jobs that prepare the full local and registry records for validation."""

from pyspark.sql import DataFrame, SparkSession

from linkaudit.functions.decisions import in_validation_scope
from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS
from linkaudit.operators import records
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder


def local_records_collapsed(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Merge rows, which may span several files, into one record per local id."""
    return records.merge_local_records(InputCatalog(spark, inputs)["local_records"])


def local_person_fields(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Extract the name, numeration, profession and dates from each local person record."""
    return records.local_persons(InputCatalog(spark, inputs)["local_records"])


def local_body_terms(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Extract the local records' titles, places, numbers, years and name parts for the rules."""
    return records.explode_local_terms(InputCatalog(spark, inputs)["local_records"])


def registry_body_terms(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Extract the registry's titles, places, numbers, years and name parts for the rules."""
    return records.explode_registry_terms(
        InputCatalog(spark, inputs)["registry_records"]
    )


def attach_records(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Join links in validation scope to their full local and registry records for manual review."""
    tables = InputCatalog(spark, inputs)
    links = tables["decisions"].filter(
        in_validation_scope(repository=tables.inputs.repository)
    )
    local = records.merge_local_records(tables["local_records"], ["subfields"])
    registry = records.deduplicate_registry(tables["registry_records"])
    enriched = records.join_records(
        links.select("seq", "source_id", "target_id"),
        records.Records(local, registry.withColumnRenamed("seq", "record_seq")),
    )
    return enriched.select(
        "seq",
        "source_id",
        "target_id",
        "kind",
        "subfields",
        "record_seq",
        "record_set",
        *PERSON_FIELDS,
        *BODY_FIELDS,
    )
