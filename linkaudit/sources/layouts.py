"""Layouts of the delimited input files, with their header-to-column mappings."""

from dataclasses import replace

from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS
from linkaudit.sources.delimited import FileLayout

REPORT = FileLayout(
    "\t",
    {
        "id source": "source_id",
        "id cible": "target_id",
        "nombre de candidats": "n_candidates",
        "décision d'alignement": "decision",
        "réservoir cible": "target_repo",
        "forme principale source": "source_heading",
        "forme principale cible": "target_heading",
        "arbitre": "reviewer",
    },
    required=("source_id", "target_id", "n_candidates", "decision"),
    file_column="report_file",
)
DATED_REPORT = replace(REPORT, dated=True)
REVIEW_REPORT = replace(REPORT, required=("source_id", "target_id", "decision"))
PENDING_REPORT = replace(REPORT, required=("source_id",))

PARTNER_EXTRACT = FileLayout(
    "\t",
    {name: name for name in ("partner_id", "target_id", "author_heading")},
    required=("partner_id", "target_id"),
    file_column="extract_file",
    encoding="ISO-8859-1",
    tidy_header=lambda header: header.replace(" ", "_"),
)
CROSSWALK = FileLayout(
    ",",
    {"id": "source_id"}
    | {name: name for name in ("partner_id", "partner_id_alt", "main_form")},
    required=("source_id", "partner_id"),
)

AGENCY_LINKS = FileLayout(
    ",",
    {
        "ID_EC": "raw_key",
        "CIBLE": "target_id",
        "NOMCANDIDAT": "candidate_name",
        "PRENOMCANDIDAT": "candidate_forename",
    },
)
AGENCY_TRIALS = FileLayout(
    ",",
    {
        "auth_id": "source_id",
        "CIBLE_CANDIDAT": "target_id",
        "auth_heading": "source_heading",
        "Appellation": "candidate_name",
        "bib_id": "bib_id",
    },
)
CONSENSUS = FileLayout(
    ",",
    {
        "source": "source_id",
        "cible": "target_id",
        "forme principale cible": "target_heading",
    },
    required=("source_id", "target_id"),
)

LOCAL_RECORDS = FileLayout(
    "\t",
    {
        "id": "source_id",
        "repo_id": "repo_id",
        "tag": "tag",
        "subfields_content_for_tag2": "subfields",
    },
    required=("source_id", "subfields"),
)
REGISTRY_EXTRACT = FileLayout(
    ",",
    {"target_id": "target_id"}
    | {f.removeprefix("f"): f for f in (*PERSON_FIELDS, *BODY_FIELDS)},
    required=("target_id",),
)
BIBLIOGRAPHIC_RECORDS = FileLayout(
    ",",
    {name: name for name in ("bib_id", "title", "publisher", "source_ids")},
    required=("bib_id",),
)
