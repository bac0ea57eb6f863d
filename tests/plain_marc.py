"""Harvested XML read record by record with the standard library, to check the jobs against."""

from dataclasses import dataclass
from xml.etree import ElementTree

from linkaudit.functions.marc import BODY_FIELDS, PERSON_FIELDS
from tests.support import read_rows


@dataclass
class HarvestedRecord:
    row: dict
    target_id: str | None
    deleted_id: str | None
    fields: list[tuple[str, list[tuple[str, str | None]]]]

    def person_fields(self) -> list[str | None]:
        first = next((subfields for tag, subfields in self.fields if tag == "100"), [])
        return [
            next((text for code, text in first if code == f[-1]), None)
            for f in PERSON_FIELDS
        ]

    def body_fields(self) -> list[str | None]:
        texts = [
            (f"f{tag}{code}", text)
            for tag, sub in self.fields
            for code, text in sub
            if text
        ]
        return [
            "|".join(text for at, text in texts if at == name) or None
            for name in BODY_FIELDS
        ]

    def main_name(self) -> str | None:
        first = next(
            (sub for tag, sub in self.fields if tag in ("100", "110", "111")), []
        )
        return next((text for code, text in first if code == "a"), None)

    @property
    def changed_id(self) -> str | None:
        return self.target_id if self.deleted_id is None else self.deleted_id

    def record_set(self) -> str:
        return "person" if any(tag == "100" for tag, _ in self.fields) else "body"


def parse(row: dict) -> HarvestedRecord | None:
    try:
        root = ElementTree.fromstring(row["record_xml"])
    except ElementTree.ParseError:
        return None
    record = next(root.iterfind("{*}metadata/{*}record"), root)
    target_id = record.findtext("{*}controlfield[@tag='001']")
    deleted_id = root.findtext("{*}header[@status='deleted']/{*}identifier")
    return HarvestedRecord(
        row,
        target_id and target_id.replace("(REG)", "").strip(),
        deleted_id and deleted_id.rpartition(":")[2].strip(),
        [
            (field.get("tag"), _parse_subfields(field))
            for field in record.iterfind("{*}datafield")
        ],
    )


def _parse_subfields(field: ElementTree.Element) -> list[tuple[str, str | None]]:
    subfields = field.iterfind("{*}subfield")
    return [(each.get("code"), "".join(each.itertext()) or None) for each in subfields]


def read_xml_rows(folder: str) -> list[dict]:
    rows = sorted(read_rows(folder, "registry_harvest"), key=lambda row: row["seq"])
    return [row for row in rows if row["file_name"].endswith(".xml")]


def records(folder: str) -> list[HarvestedRecord]:
    """The well-formed records with a field 001, in arrival order."""
    return [
        r for r in map(parse, read_xml_rows(folder)) if r and r.target_id is not None
    ]


def find_malformed_seqs(folder: str) -> list[int]:
    return [row["seq"] for row in read_xml_rows(folder) if parse(row) is None]


def read_changes(folder: str) -> list[HarvestedRecord]:
    """The versions and deletions, in arrival order."""
    return [
        change
        for change in map(parse, read_xml_rows(folder))
        if change and change.changed_id
    ]


def get_latest_changes(folder: str) -> dict[str, HarvestedRecord]:
    in_time = sorted(read_changes(folder), key=lambda change: change.row["changed_at"])
    return {change.changed_id: change for change in in_time}


def read_subfield_rows(folder: str) -> list[tuple]:
    rows, counts = [], {}
    for record in records(folder):
        file_name = record.row["file_name"]
        counts[file_name] = record_no = counts.get(file_name, 0) + 1
        rows += [
            (
                file_name,
                record_no,
                field_no,
                subfield_no,
                record.target_id,
                tag,
                code,
                text,
            )
            for field_no, (tag, subfields) in enumerate(record.fields, 1)
            for subfield_no, (code, text) in enumerate(subfields, 1)
        ]
    return rows
