"""Jobs that flatten harvested MARCXML and save it as registry extracts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from linkaudit.errors import InputError
from linkaudit.functions.marc import RECORD_SETS, main_name
from linkaudit.operators import harvest
from linkaudit.operators.skew import lookup_join, repartition_if_small
from linkaudit.plans.publishing import job_folder, log, publishing
from linkaudit.sinks.editions import load_table, save_table
from linkaudit.sinks.tables import check_format, write_review_tables
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.sources.marcxml import add_record_numbers
from linkaudit.sources.schemas import COLUMNS
from linkaudit.workspace import materialize, run_concurrently, save_parquet


def harvest_extract_persons(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Extract person fields from harvested records; see `load_or_build_extract`."""
    return load_or_build_extract(InputCatalog(spark, inputs), "person", output).drop(
        "record_set"
    )


def harvest_extract_bodies(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Extract corporate and meeting fields from harvested records; see `load_or_build_extract`."""
    return load_or_build_extract(InputCatalog(spark, inputs), "body", output).drop(
        "record_set"
    )


def load_or_build_extract(
    tables: InputCatalog, record_set: str, output: str | None
) -> DataFrame:
    """Load the extract saved under `output`, or build it from XML if no complete one exists.

    Malformed records are counted and skipped, as are those without a field 001. An extract
    limited by `max_harvest_files` is saved under a separate name so that full runs never reuse it.
    """
    max_files = tables.inputs.max_harvest_files
    name = (
        f"{record_set}-extract"
        if max_files is None
        else f"{record_set}-extract-first-{max_files}"
    )
    folder = job_folder(tables.spark, output, name)
    if (saved := load_table(tables.spark, folder)) is not None:
        return saved
    observation = Observation()
    records = _load_flat_records(tables, [record_set]).observe(
        observation, count_if("malformed").alias("n")
    )
    extract = records.dropna(subset="target_id").select(
        "seq",
        lit(record_set).alias("record_set"),
        "target_id",
        *RECORD_SETS[record_set],
    )
    saved = save_table(extract, folder)
    _report_malformed(observation.get["n"])
    return saved


def registry_extract_refresh(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Apply the inserts, updates and deletions of a later harvest to the registry extract.

    Writes the refreshed `rows`, which can serve as the next `registry_records`, along with the
    harvest's `malformed` records.
    """
    tables = InputCatalog(spark, inputs)
    existing = tables["registry_records"]
    records = materialize(
        _clear_well_formed_xml(_load_flat_records(tables, list(RECORD_SETS))), "harvest"
    )
    _report_malformed(records.filter("malformed").count())
    results = {
        "rows": harvest.apply_changes(existing, harvest.to_change_records(records)),
        "malformed": records.filter("malformed").select(*COLUMNS["registry_harvest"]),
    }
    with publishing(spark, output, "registry-extract") as edition:
        writes = [
            partial(save_parquet, df, f"{edition}/{name}")
            for name, df in results.items()
        ]
        return run_concurrently(spark, writes)[0].drop("seq")


def registry_change_impact(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """List links to recheck because a later harvest deleted or updated their registry record."""
    check_format(file_format)
    tables = InputCatalog(spark, inputs).require(
        "decisions", "registry_records", "registry_harvest"
    )
    changes = harvest.to_change_records(_load_flat_records(tables, list(RECORD_SETS)))
    impacts = materialize(
        harvest.assess_changes(tables["registry_records"], changes), "impacts"
    )
    link_columns = ("seq", "source_id", "target_id", "decision")
    links = (
        tables["decisions"]
        .filter(col("target_repo") == tables.inputs.repository)
        .select(*link_columns)
    )
    affected = lookup_join(links, impacts, "target_id", "inner").select(
        *link_columns, *impacts.columns[1:]
    )
    with publishing(spark, output, "change-impact") as edition:
        return write_review_tables(affected, f"{edition}/rows", file_format)


def harvest_change_log(
    spark: SparkSession, inputs: InputsOrFolder, output: str | None = None
) -> DataFrame:
    """Build a change log of registry versions and deletions from a folder of harvest pages.

    Each change is timestamped from its envelope and numbered within its file. Changes are
    written to `rows`, and truncated or otherwise invalid records to `malformed`.
    """
    tables = InputCatalog(spark, inputs)
    if not tables.is_delivered("registry_harvest"):
        raise InputError(
            "give the folder of harvest pages as registry_harvest under `files`"
        )
    with_names = _clear_well_formed_xml(load_parsed_harvest(tables)).withColumn(
        "name", main_name("datafields")
    )
    records = add_record_numbers(with_names.drop("datafields"))
    name = when(~col("deleted"), col("name"))
    changes = harvest.to_change_records(records).withColumn("name", name)
    lineage_columns = ("file_name", "encoding", "record_no")
    with publishing(spark, output, "harvest-changes") as edition:
        malformed = records.filter("malformed").select(*lineage_columns, "record_xml")
        _report_malformed(save_parquet(malformed, f"{edition}/malformed").count())
        change_log = changes.select(
            *lineage_columns, "target_id", "changed_at", "deleted", "name"
        )
        return save_parquet(change_log, f"{edition}/rows")


def load_parsed_harvest(tables: InputCatalog) -> DataFrame:
    """Load and parse the harvest. Raw XML is partitioned on read, so it is not repartitioned."""
    df = tables["registry_harvest"]
    df = df if tables.is_delivered("registry_harvest") else repartition_if_small(df)
    return harvest.parse_records(df, tables.inputs.id_prefix)


def _load_flat_records(tables: InputCatalog, record_sets: Sequence[str]) -> DataFrame:
    return harvest.extract_fields(load_parsed_harvest(tables), record_sets).drop(
        "datafields"
    )


def _clear_well_formed_xml(records: DataFrame) -> DataFrame:
    return records.withColumn("record_xml", when(col("malformed"), col("record_xml")))


def _report_malformed(n_malformed: int) -> None:
    if n_malformed:
        log.warning("%d harvested records are malformed and were skipped", n_malformed)
