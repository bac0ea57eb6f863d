"""Test harvest extracts and refreshes against a record-by-record XML reference parser."""

from pathlib import Path

from linkaudit import Inputs
from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS
from linkaudit.plans.harvest import (
    harvest_extract_bodies,
    harvest_extract_persons,
    registry_extract_refresh,
)
from linkaudit.plans.validation import validate_from_harvest
from tests import plain_marc
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    get_latest_output_path,
    read_rows,
    write_tables,
)


def test_person_extract(spark, any_tables):
    records = plain_marc.records(any_tables)
    expected = [(r.row["seq"], r.target_id, *r.person_fields()) for r in records]
    assert to_multiset(harvest_extract_persons(spark, any_tables)) == to_multiset(
        expected
    )


def test_body_extract(spark, any_tables):
    records = plain_marc.records(any_tables)
    expected = [(r.row["seq"], r.target_id, *r.body_fields()) for r in records]
    assert to_multiset(harvest_extract_bodies(spark, any_tables)) == to_multiset(
        expected
    )


def test_logs_malformed_record_count(spark, awkward_tables, caplog):
    harvest_extract_persons(spark, awkward_tables)
    n_malformed = len(plain_marc.find_malformed_seqs(awkward_tables))
    assert f" {n_malformed} harvested records are malformed" in caplog.text


def test_refresh_applies_inserts_updates_and_deletions(spark, any_tables, tmp_path):
    expected = {}
    for row in sorted(
        read_rows(any_tables, "registry_records"), key=lambda row: row["seq"]
    ):
        values = [row[name] for name in ("record_set", *PERSON_FIELDS, *BODY_FIELDS)]
        expected.setdefault(row["target_id"], ["kept", *values])
    expected.pop(None, None)
    for target_id, change in plain_marc.get_latest_changes(any_tables).items():
        refresh_kind = "updated" if expected.pop(target_id, None) else "inserted"
        if change.deleted_id is None:
            values = [
                change.record_set(),
                *change.person_fields(),
                *change.body_fields(),
            ]
            expected[target_id] = [refresh_kind, *values]

    refreshed_df = registry_extract_refresh(spark, any_tables, str(tmp_path))

    assert to_multiset(refreshed_df) == to_multiset(
        (target_id, *values) for target_id, values in expected.items()
    )
    output_path = get_latest_output_path(spark, tmp_path, "registry-extract")
    malformed_rows = spark.read.parquet(str(output_path / "malformed")).collect()
    assert sorted(row.seq for row in malformed_rows) == plain_marc.find_malformed_seqs(
        any_tables
    )
    assert all(row.record_xml is not None for row in malformed_rows)


def test_refresh_is_idempotent(spark, awkward_tables, tmp_path):
    first_df = registry_extract_refresh(spark, awkward_tables, str(tmp_path))
    extract_path = str(
        get_latest_output_path(spark, tmp_path, "registry-extract") / "rows"
    )
    inputs = Inputs(awkward_tables, tables={"registry_records": extract_path})
    second_df = registry_extract_refresh(spark, inputs, str(tmp_path))
    assert to_multiset(second_df.drop("refresh_kind")) == to_multiset(
        first_df.drop("refresh_kind")
    )


def _with_extract_as_registry(input_dir: str, output_dir: Path) -> str:
    extract_rows = [
        dict(zip(BODY_FIELDS, r.body_fields()), seq=r.row["seq"], target_id=r.target_id)
        for r in plain_marc.records(input_dir)
    ]
    copied_tables = ("decisions", "undecided", "past_decisions", "local_records")
    return write_tables(
        output_dir,
        registry_records=[{**row, "record_set": "body"} for row in extract_rows],
        **{table: read_rows(input_dir, table) for table in copied_tables},
    )


def test_cold_start_validates_against_extract(spark, any_tables, tmp_path):
    reference_dir = _with_extract_as_registry(any_tables, tmp_path)
    validated_df = validate_from_harvest(spark, any_tables)
    assert_matches_sql_definition(validated_df, "validate_body_links", reference_dir)


def test_reuses_saved_extract_and_ignores_partial_write(spark, small_tables, tmp_path):
    output_dir = tmp_path / "output"
    partial_path = output_dir / "body-extract" / "edition-000001" / "rows"
    harvest_extract_bodies(spark, small_tables).limit(1).write.parquet(
        str(partial_path)
    )
    no_harvest_dir = _with_extract_as_registry(small_tables, tmp_path / "tables")

    restarted_df = validate_from_harvest(spark, small_tables, str(output_dir))
    reused_df = validate_from_harvest(spark, no_harvest_dir, str(output_dir))

    assert_matches_sql_definition(restarted_df, "validate_body_links", no_harvest_dir)
    assert to_multiset(reused_df) == to_multiset(restarted_df)
