"""Test link release, catalogue relinking and change impact against a pure Python reference."""

from collections import Counter
from functools import cache

from linkaudit.definitions import sql_definition
from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS
from linkaudit.plans.harvest import registry_change_impact
from linkaudit.plans.release import release_links, relink_catalogue
from tests import plain_marc
from tests.support import (
    to_multiset,
    get_latest_output_path,
    read_rows,
    run_sql,
    read_output_multiset,
)


def index_rows_by_key(
    folder: str, table: str, key: str, last: bool = False
) -> dict[str, dict]:
    rows = sorted(
        read_rows(folder, table), key=lambda row: row["seq"], reverse=not last
    )
    return {row[key]: row for row in rows if row[key] is not None}


@cache
def plain_release(folder: str) -> dict[str, tuple]:
    def select_distinct(
        column: str, definition_name: str, condition: str = "true"
    ) -> set:
        query = f"SELECT {column} FROM ({sql_definition(definition_name)}) WHERE {condition}"
        return {value for (value,) in run_sql(folder, query)[1]}

    malformed_seqs = select_distinct("seq", "report_quarantine")
    conflicting_ids = select_distinct(
        "source_id", "conflicting_decisions", "n_answers > 1"
    )
    failed_seqs = select_distinct(
        "seq", "verdicts_by_kind", "NOT starts_with(verdict, 'ok_')"
    )
    disputed_seqs = select_distinct(
        "decision_seq", "audit_against_matcher", "finding <> 'confirmed'"
    )
    deleted_ids = {
        change.deleted_id for change in plain_marc.get_latest_changes(folder).values()
    } - {None}
    pending_ids = {row["source_id"] for row in read_rows(folder, "undecided")} - {None}
    release = {
        source: (source, None, None, None, "pending", []) for source in pending_ids
    }
    for source, row in index_rows_by_key(
        folder, "decisions", "source_id", last=True
    ).items():
        seq, target = row["seq"], row["target_id"]
        checks = {
            "malformed": seq in malformed_seqs,
            "conflict": source in conflicting_ids,
            "other_repository": target is not None and row["target_repo"] != "registry",
            "failed_validation": seq in failed_seqs,
            "disputed": seq in disputed_seqs,
            "deleted_target": target in deleted_ids,
        }
        hold_reasons = [name for name, applies in checks.items() if applies]
        status = (
            "held" if hold_reasons else "no_match" if target is None else "released"
        )
        release[source] = (source, seq, target, row["decision"], status, hold_reasons)
    return release


def test_release_result_and_output_files_match_reference(spark, any_tables, tmp_path):
    expected = plain_release(any_tables).values()
    assert to_multiset(release_links(spark, any_tables, str(tmp_path))) == to_multiset(
        expected
    )
    output_path = get_latest_output_path(spark, tmp_path, "release")
    counts = Counter(r[4] for r in expected)
    released_links = ((row[0], row[2]) for row in expected if row[4] == "released")
    assert read_output_multiset(output_path / "load", "\t") == to_multiset(
        released_links
    )
    assert spark.read.parquet(str(output_path / "held")).count() == counts["held"]
    assert read_output_multiset(output_path / "summary") == to_multiset(
        (s, str(n)) for s, n in counts.items()
    )


def test_relinked_catalogue_matches_reference(spark, any_tables):
    release, expected = plain_release(any_tables), []
    status = {source: row[4] for source, row in release.items()}
    for bib_id, row in index_rows_by_key(
        any_tables, "bibliographic_records", "bib_id"
    ).items():
        cited = [
            source
            for source in dict.fromkeys(row["source_ids"] or ())
            if source is not None
        ]
        targets = [
            release[source][2] for source in cited if status.get(source) == "released"
        ]
        unmatched = [source for source in cited if status.get(source) == "no_match"]
        unresolved = [s for s in cited if status.get(s) not in ("released", "no_match")]
        state = (
            "settled"
            if not unresolved
            else "open" if unresolved == cited else "partial"
        )
        id_lists = list(dict.fromkeys(targets)), unmatched, unresolved
        metadata = bib_id, row["title"], row["publisher"]
        expected.append(
            (*metadata, *id_lists, len(targets), state if cited else "no_citations")
        )
    assert to_multiset(relink_catalogue(spark, any_tables)) == to_multiset(expected)


def test_registry_change_impact_matches_reference(spark, any_tables):
    def split_values(value: str | None) -> list[str]:
        return list(filter(None, (value or "").split("|")))

    existing_records = index_rows_by_key(any_tables, "registry_records", "target_id")
    impacts = {}
    for target, change in plain_marc.get_latest_changes(any_tables).items():
        new = dict(
            zip(
                PERSON_FIELDS + BODY_FIELDS,
                change.person_fields() + change.body_fields(),
            )
        )
        old = existing_records.get(target, new)
        if change.deleted_id is not None:
            impacts[target] = ("deleted", [], change.row["changed_at"])
        elif changed_fields := sorted(
            f for f in new if split_values(new[f]) != split_values(old[f])
        ):
            impacts[target] = ("altered", changed_fields, change.row["changed_at"])
    expected = [
        (row["seq"], row["source_id"], row["target_id"], row["decision"], *impact)
        for row in read_rows(any_tables, "decisions")
        if row["target_repo"] == "registry"
        and (impact := impacts.get(row["target_id"]))
    ]
    assert to_multiset(registry_change_impact(spark, any_tables)) == to_multiset(
        expected
    )
