"""Schemas of the input tables."""

from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS

REPORT_COLUMNS = (
    "source_id",
    "target_id",
    "n_candidates",
    "decision",
    "target_repo",
    "source_heading",
    "target_heading",
    "reviewer",
)

COLUMNS = {
    "decisions": ("seq", "report_file", *REPORT_COLUMNS),
    "past_decisions": ("seq", "report_file", "exported_at", *REPORT_COLUMNS),
    "undecided": ("report_file", "source_id", "source_heading"),
    "reviews": ("seq", "report_file", *REPORT_COLUMNS),
    "partner_links": (
        "seq",
        "extract_file",
        "partner_id",
        "target_id",
        "author_heading",
    ),
    "crosswalk": ("source_id", "partner_id", "partner_id_alt", "main_form"),
    "agency_links": (
        "seq",
        "set_name",
        "raw_key",
        "target_id",
        "candidate_name",
        "candidate_forename",
    ),
    "agency_trials": (
        "seq",
        "source_id",
        "target_id",
        "source_heading",
        "candidate_name",
        "bib_id",
    ),
    "local_records": ("seq", "kind", "source_id", "repo_id", "tag", "subfields"),
    "registry_records": (
        "seq",
        "record_set",
        "target_id",
        *PERSON_FIELDS,
        *BODY_FIELDS,
    ),
    "registry_harvest": ("seq", "file_name", "changed_at", "record_xml"),
    "registry_responses": ("seq", "target_id", "fetched_at", "status", "body"),
    "consensus": ("source_id", "target_id", "target_heading"),
    "bibliographic_records": ("seq", "bib_id", "title", "publisher", "source_ids"),
}

# All other columns are strings, which preserves leading zeros in ids.
TYPES = {
    "seq": "bigint",
    "status": "int",
    "exported_at": "timestamp",
    "changed_at": "timestamp",
    "fetched_at": "timestamp",
    "source_ids": "array<string>",
}


def get_table_schema(table: str) -> str:
    return ", ".join(f"{name} {TYPES.get(name, 'string')}" for name in COLUMNS[table])
