"""Test model accuracy on held-out sources, absence of label leakage, and saved model reuse."""

import re
import zlib

import pytest

from linkaudit import Inputs
from linkaudit.definitions import sql_definition
from linkaudit.errors import InputError
from linkaudit.plans.models import link_error_model, record_kind_model
from tests.support import to_multiset, read_rows, run_sql, write_rows


def is_held_out(source_id: str | None) -> bool:
    return source_id is not None and zlib.crc32(source_id.encode()) % 5 == 0


def override_input_table(
    input_dir: str, output_dir, table_name: str, rows: list[dict]
) -> Inputs:
    write_rows(output_dir / "changed.parquet", table_name, rows)
    return Inputs(input_dir, tables={table_name: str(output_dir / "changed.parquet")})


def only(input_dir: str, *table_names: str) -> Inputs:
    return Inputs(tables={name: f"{input_dir}/{name}.parquet" for name in table_names})


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def scored(spark, large_tables, output) -> list:
    return link_error_model(spark, large_tables, output).collect()


@pytest.fixture(scope="module")
def predicted(spark, large_tables, output) -> list:
    return record_kind_model(spark, large_tables, output).collect()


def get_scores_by_seq(rows) -> dict:
    return {row.seq: row.p_wrong for row in rows}


def kinds(rows) -> dict:
    return {row.source_id: row.predicted_kind for row in rows}


def test_link_model_meets_held_out_auc_threshold(scored):
    positive_scores, negative_scores = (
        [row.p_wrong for row in scored if row.held_out and row.is_wrong is label]
        for label in (True, False)
    )
    u_statistic = sum(
        (p > n) + (p == n) / 2 for p in positive_scores for n in negative_scores
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.8


def test_link_model_has_no_held_out_label_leakage(
    spark, large_tables, scored, tmp_path
):
    links = read_rows(large_tables, "agency_links")
    for link in links:
        if is_held_out(
            next(iter(re.findall("[0-9]{18}", link["raw_key"] or "")), None)
        ):
            link["target_id"] = "elsewhere"
    inputs = override_input_table(large_tables, tmp_path, "agency_links", links)
    assert get_scores_by_seq(
        link_error_model(spark, inputs).collect()
    ) == get_scores_by_seq(scored)


def test_saved_link_model_scores_without_agency_links(
    spark, large_tables, scored, output
):
    inputs = only(large_tables, "decisions", "local_records", "registry_records")
    assert get_scores_by_seq(
        link_error_model(spark, inputs, output, train=False).collect()
    ) == get_scores_by_seq(scored)


def test_every_automatic_link_is_labelled_and_scored(spark, any_tables):
    _, claims = run_sql(any_tables, sql_definition("provider_claims"))
    truth = {
        (source, target)
        for provider, source, target, _ in claims
        if provider == "agency"
    }
    truth_ids = {source for source, _ in truth}
    query = f"SELECT seq, source_id, target_id FROM ({sql_definition('auto_matches')})"
    expected = [
        (
            seq,
            (source, target) not in truth if source in truth_ids else None,
            is_held_out(source),
        )
        for seq, source, target in run_sql(any_tables, query)[1]
        if source is not None and target is not None
    ]
    rows = link_error_model(spark, any_tables).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.p_wrong <= 1 for row in rows)


def test_kind_model_meets_held_out_accuracy_threshold(predicted):
    eval_rows = [row for row in predicted if row.held_out and row.known_kind]
    assert len(eval_rows) >= 100
    assert (
        sum(row.predicted_kind == row.known_kind for row in eval_rows) / len(eval_rows)
        >= 0.9
    )


def test_kind_model_has_no_held_out_label_leakage(
    spark, large_tables, predicted, tmp_path
):
    records = [
        {**record, "kind": "family"} if is_held_out(record["source_id"]) else record
        for record in read_rows(large_tables, "local_records")
    ]
    inputs = override_input_table(large_tables, tmp_path, "local_records", records)
    assert kinds(record_kind_model(spark, inputs).collect()) == kinds(predicted)


def test_saved_kind_model_predicts_without_local_records(
    spark, large_tables, predicted, output
):
    predictions_df = record_kind_model(
        spark, only(large_tables, "decisions"), output, train=False
    )
    assert kinds(predictions_df.collect()) == kinds(predicted)


def test_predicts_kind_for_every_source_with_heading(spark, any_tables):
    def get_first_values(table: str, column: str) -> dict:
        rows_desc = sorted(read_rows(any_tables, table), key=lambda row: -row["seq"])
        return {row["source_id"]: row[column] for row in rows_desc if row[column]}

    known_kinds = get_first_values("local_records", "kind")
    expected = [
        (source, heading, known_kinds.get(source), is_held_out(source))
        for source, heading in get_first_values("decisions", "source_heading").items()
        if source is not None
    ]
    rows = record_kind_model(spark, any_tables).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    training_labels = {row.known_kind for row in rows if not row.held_out} - {None}
    assert {row.predicted_kind for row in rows} <= training_labels
    assert len({(r.heading, r.predicted_kind) for r in rows}) == len(
        {r.heading for r in rows}
    )


def test_inference_without_saved_model_raises_input_error(
    spark, small_tables, tmp_path
):
    with pytest.raises(InputError, match="train one first"):
        record_kind_model(spark, small_tables, str(tmp_path), train=False)
