"""Small edge-case input tables with nulls, duplicates, hot keys and unusual text.

All names, IDs and deliberately malformed XML and JSON here are synthetic test data.
"""

import random

from tests.support import make_timestamp

NBSP = "\N{NO-BREAK SPACE}"
LEFT_TO_RIGHT_MARK = "\N{LEFT-TO-RIGHT MARK}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

SOURCE_IDS = [f"0{n:017d}" for n in range(90)]
TARGET_IDS = [f"0{n:07d}X" for n in range(40)]
REPORT_FILES = [
    *("in/AA-P1-done.tsv", "in/AA-P1-done_more.tsv", "in/AA-B2-done.csv"),
    *("in/lot-deux/sans_nom.tsv", "in/bilan Thèses-Été.tsv", "AA-P1-done.tsv"),
]
NAMES = [
    *(
        "Grimwald, Amélie",
        "Grimwald, Amelie",
        "grimwald, amélie",
        f"Grimwald, Ame{COMBINING_ACUTE}lie",
    ),
    *("Rosemund, Jean-Luc", "Rosemund, Jean Luc", "Воронгард, Анна", "Воронгард, Ана"),
    *(
        "𠮷田 Hanabelle Yoshida",
        "吉田 Hanabelle Yoshida",
        'Vik, Ana "Nana"',
        "Vik,\tAna",
        "Oz",
    ),
    "Aaaaabbbbbcccccddddd",
    "Aaaaabbbbbcccccddxxx",
]
DATES = [
    *("1900-1980", "1900-1981", "19..-....", "18..-", "?-1980"),
    *("ca.0850-0910", "fl.0950", "1900-?", "20e siècle", "....", ""),
]
OCCUPATIONS = ["peintre", "peintres", "juriste", "Peintre", " ", ""]
CORPORATE_BODIES = [
    "Musée de Valbrune",
    "Musee de Valbrune",
    "État de Tramor",
    ", anonyme",
    "Archives",
]
PLACES = ["Valbrune", "Valbrune, Tramor", f"Valbrunes{NBSP}", "Osk", ", Tramor"]
NUMBERS = ["3", "03", " 3 ", "4", "0", "IV", "3e", "1990-1991", "9" * 25]
YEARS = ["1990", "01990", "1991", "199."]
BLANK_HEADINGS = [None, "", " ", NBSP, "(1900-1980)", "1901-", "?", "()"]
RESPONSES = [
    '{"record": {"datafield": [{"tag": "035"}, {"tag": 240}]}}',
    '{"record": {"datafield": [null, 7, {"tag": "240"}]}}',
    '{"record": {"datafield": [{"tag": 200, "subfield": {"content": 240}}]}}',
    '{"record": {"datafield": [{"tag": "0240"}, {"tag": [240]}]}}',
    '{"record": {"datafield": {"tag": 240}}}',
    '{"record": {"datafield": [{"tag": 240}, {"tag"',
    '{"record": {"datafield": [{"tag": 240}]}} and more',
    "{'record': {'datafield': [{'tag': 240}]}}",
    '[{"record": {"datafield": [{"tag": 240}]}}]',
    '{"record":{"datafield":[{"tag":240,"subfield":1,"subfield":2}]}}',
    '{"record":{"datafield":[7, {"tag":241,"subfield":240,"subfield":240}]}}',
    '{"record":{"datafield":[{"tag":240,"subfield":1,"subfield":2}]}} and more',
    '{"record": {"datafield": [{"tag": 240}]}}]',
    *("<html>240</html>", "", None, " null ", '"a"', "1, 2", "NaN"),
]


class EdgeCaseGenerator:
    """Generates rows from small value pools to cover nearly every combination of edge cases."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        return {
            "decisions": self.rows(600, self.decision),
            "past_decisions": self.rows(700, self.past_decision),
            "undecided": self.rows(60, self.pending_entry),
            "reviews": self.rows(120, self.review),
            "partner_links": self.rows(150, self.partner_link),
            "crosswalk": self.rows(110, self.crosswalk_row),
            "agency_links": self.rows(90, self.agency_link),
            "agency_trials": self.rows(200, self.trial),
            "local_records": self.rows(260, self.local_record),
            "registry_records": self.rows(110, self.registry_record),
            "registry_harvest": self.rows(220, self.harvested_record),
            "registry_responses": self.rows(70, self.response),
            "bibliographic_records": self.rows(80, self.bibliographic_record),
        }

    def rows(self, n: int, make_row) -> list[dict]:
        rows = [make_row() for _ in range(n)]
        rows += self.random.sample(rows, n // 10)
        sequence_numbers = self.random.sample(range(-50, 10 * n), len(rows))
        return [{**row, "seq": seq} for row, seq in zip(rows, sequence_numbers)]

    def sometimes(self, probability: float, value, default):
        return value if self.random.random() < probability else default

    def source(self, pool=SOURCE_IDS):
        invalid_id = self.pick(
            [None, None, "", "1.2E+17", TARGET_IDS[1], f"{SOURCE_IDS[1]}\n"]
        )
        return self.sometimes(
            0.1, invalid_id, self.sometimes(0.15, SOURCE_IDS[0], self.pick(pool))
        )

    def target(self):
        invalid_id = self.pick([None, None, None, "", "NA", "0000001x"])
        return self.sometimes(
            0.15, invalid_id, self.sometimes(0.33, TARGET_IDS[0], self.pick(TARGET_IDS))
        )

    def heading(self):
        name = self.pick(NAMES + CORPORATE_BODIES)
        heading = self.pick(
            [name, f"{name}, {self.pick(DATES)}", f" {name} ({self.pick(DATES)})"]
        )
        return self.sometimes(0.2, self.pick(BLANK_HEADINGS), heading)

    def partner_id(self):
        key = self.sometimes(0.2, 0, self.random.randrange(70))
        formatted_id = self.pick(
            [f"A{key:09d}", f"(NET)sys{key:09d}", f"A{key:09d}-7", f"A{key}"]
        )
        return self.sometimes(0.2, self.pick([None, None, "", "none"]), formatted_id)

    def decision(self):
        return {
            "report_file": self.pick(REPORT_FILES),
            "source_id": self.source(SOURCE_IDS[:75]),
            "target_id": self.target(),
            "n_candidates": self.pick(
                ["0", "0", "1", "1", "1", "2", "00", "0.0", "", None]
            ),
            "decision": self.pick(
                ["auto"] * 9 + ["manuel"] * 2 + ["externe", "Auto", "", None]
            ),
            "target_repo": self.pick(["registry"] * 8 + ["local", None]),
            "source_heading": self.heading(),
            "target_heading": self.heading(),
            "reviewer": self.pick(["ab12", "ab12 ", "cd34", "", None]),
        }

    def past_decision(self):
        timestamps = [
            make_timestamp(30, 23, 30),
            make_timestamp(31),
            make_timestamp(90, 5),
            make_timestamp(91),
            make_timestamp(200, 12),
        ]
        return {
            **self.decision(),
            "source_id": self.source(),
            "exported_at": self.pick(timestamps),
        }

    def pending_entry(self):
        return {
            "report_file": self.pick(
                ["in/AA-P1-open.tsv", "in/ZZ-X-open.tsv", "in/open.tsv"]
            ),
            "source_id": self.source(SOURCE_IDS[55:]),
            "source_heading": self.heading(),
        }

    def review(self):
        def add_paste_artifacts(text):
            return text and self.pick(
                [text, text, f"\t{text}{NBSP}", f"{LEFT_TO_RIGHT_MARK}{text}… "]
            )

        target_id = self.sometimes(
            0.15,
            self.pick(['"local-auth-file"', LEFT_TO_RIGHT_MARK, None]),
            self.target(),
        )
        return {
            **self.decision(),
            "source_id": add_paste_artifacts(self.source()),
            "target_id": add_paste_artifacts(target_id),
        }

    def partner_link(self):
        return {
            "extract_file": self.pick(["in/partner b.txt", "in/partner-a.tsv"]),
            "partner_id": self.partner_id(),
            "target_id": self.target(),
            "author_heading": self.heading(),
        }

    def crosswalk_row(self):
        return {
            "source_id": self.source(),
            "partner_id": self.partner_id(),
            "partner_id_alt": self.sometimes(0.5, None, self.partner_id()),
            "main_form": self.heading(),
        }

    def agency_link(self):
        source_id = self.source()
        return {
            "set_name": self.pick(["sure"] * 6 + ["negative"] * 2 + ["Sure"]),
            "raw_key": source_id
            and self.pick(
                [f"lot1_{source_id}_2", f"{source_id}99", f"x{source_id[1:]}"]
            ),
            "target_id": self.target(),
            "candidate_name": self.heading(),
            "candidate_forename": self.pick(["Ana", "null", None]),
        }

    def trial(self):
        return {
            "source_id": self.source(),
            "target_id": self.target(),
            "source_heading": self.heading(),
            "candidate_name": self.heading(),
            "bib_id": self.pick([None, "", *(f"B{n}" for n in range(6))]),
        }

    def local_record(self):
        pick = self.pick
        subfields_by_kind = {
            "person": [
                f"$$a {pick(NAMES)}, $$c {pick(OCCUPATIONS)}, $$d {pick(DATES)}",
                f"$$a {pick(NAMES)},{NBSP}, $$b II $$a {pick(NAMES)}",
                f"$$a , $$c {pick(OCCUPATIONS)}$ $$d{pick(DATES)}",
            ],
            "corporate": [
                f"$$a {pick(CORPORATE_BODIES)}. $$b {pick(CORPORATE_BODIES)}",
                f"$$a {pick(CORPORATE_BODIES)} $$b {pick(CORPORATE_BODIES)}\n",
                f"$$a {pick(CORPORATE_BODIES)} $$b Archives $$b Dépôt",
            ],
            "meeting": [
                f"$$a {pick(CORPORATE_BODIES)} $$n ({pick(NUMBERS)} : "
                f"$$d {pick(YEARS)} : $$c {pick(PLACES)})",
                f"$$a {pick(CORPORATE_BODIES)} $$d ({pick(YEARS)} : $$c {pick(PLACES)}^ $$c {pick(PLACES)})",
            ],
            "family": ["$$a Grimwald (famille)"],
        }
        kind = pick(["person"] * 4 + ["corporate"] * 3 + ["meeting"] * 3 + ["family"])
        return {
            "kind": kind,
            "source_id": self.source(),
            "repo_id": pick(["names", "", None]),
            "tag": pick(["100", "411", None]),
            "subfields": self.sometimes(
                0.15, pick([None, None, ""]), pick(subfields_by_kind[kind])
            ),
        }

    def registry_record(self):
        def make_pipe_delimited(pool):
            return (
                "|".join(self.random.choices(["", *pool], k=self.random.randrange(4)))
                or None
            )

        return {
            "record_set": self.pick(["person"] * 4 + ["body"] * 5 + ["work"]),
            "target_id": self.target(),
            "f100a": self.pick([None, "", *NAMES]),
            "f100b": self.pick([None, "II"]),
            "f100c": self.pick([None, *OCCUPATIONS]),
            "f100d": self.pick([None, *DATES]),
            **{
                name: make_pipe_delimited(CORPORATE_BODIES)
                for name in ("f110a", "f110b", "f110g", "f111a", "f411a")
            },
            **{f"f{tag}c": make_pipe_delimited(PLACES) for tag in (111, 411)},
            **{f"f{tag}d": make_pipe_delimited(YEARS) for tag in (111, 411)},
            **{f"f{tag}n": make_pipe_delimited(NUMBERS) for tag in (111, 411)},
        }

    def harvested_record(self):
        xml = self.pick(
            [self.marc_record] * 5 + [self.envelope] * 3 + [self.deletion]
        )()
        malformed = [
            xml[: len(xml) // 2],
            xml[:-1],
            f"{xml} junk",
            xml.replace(">", "> & ", 1),
            "",
        ]
        malformed += [
            xml * 2,
            f"{xml}<!-- a -- b -->",
            xml.replace(">", "><x:note/>", 1),
        ]
        with_declaration = f'<?xml version="1.0" encoding="UTF-8"?>\n{xml}\n'
        well_formed = [xml, xml, with_declaration, f"{xml}<!-- end -->"] * 2
        well_formed += [
            f"<!DOCTYPE record [<!ELEMENT note ANY>]>{xml}",
            f"<!-- </record> -->{xml}",
        ]
        return {
            "file_name": self.pick(
                ["h/a.xml"] * 4 + ["h/b+c d.xml", "é.xml", "h/a.xml.tmp"]
            ),
            "changed_at": make_timestamp(self.random.randrange(250, 254)),
            "record_xml": self.sometimes(
                0.12, self.pick(malformed), self.pick(well_formed)
            ),
        }

    def marc_record(self):
        prefix, namespace = self.pick(
            [("", ""), ("", ' xmlns="urn:m"'), ("m:", ' xmlns:m="urn:m"')]
        )
        indent = self.pick(["", "\n  "])
        texts = [
            *(
                "",
                " ",
                "&#32;\n",
                " padded ",
                "a &amp; b&#13;&#x20BB7;",
                "&lt;record>",
                "x|y",
            ),
            *("<![CDATA[<subfield> & co]]>", "cut<!-- note -->up", "007", *NAMES[:4]),
            *(
                "cut<?note here?>up",
                "/",
                "a/b/",
                "Ab<i>c</i>de",
                "<![CDATA[</record>]]>",
            ),
            *NAMES[6:9],
        ]

        def make_subfield():
            note_attr = self.sometimes(0.1, ' note="a>b"', "")
            start_tag = f'<{prefix}subfield{note_attr} code="{self.pick("aabcdgn")}"'
            return self.sometimes(
                0.1,
                f"{start_tag}/>",
                f"{start_tag}>{self.pick(texts)}</{prefix}subfield>",
            )

        def make_datafield():
            tag = self.pick(["100", "100", "110", "111", "411", "411", "035"])
            content = indent.join(
                make_subfield() for _ in range(self.random.randrange(5))
            )
            return f"<{prefix}datafield ind1=' ' tag='{tag}'>{indent}{content}{indent}</{prefix}datafield>"

        target_id = self.target() or ""
        ids = self.pick(
            [
                [f"(REG){target_id}"],
                [f" (REG) {target_id}{NBSP}(REG)", "2"],
                [target_id],
                [],
            ]
        )
        fields = [
            f'<{prefix}controlfield tag="001">{text}</{prefix}controlfield>'
            for text in ids
        ]
        fields += [make_datafield() for _ in range(self.random.randrange(5))]
        return f"<{prefix}record{namespace}>{indent}{indent.join(fields)}{indent}</{prefix}record>"

    def envelope(self):
        header = f"<header><identifier>oai:example:{self.pick(TARGET_IDS)}</identifier></header>"
        return f'<record xmlns="urn:o">{header}<metadata>{self.marc_record()}</metadata></record>'

    def deletion(self):
        identifier = f"<identifier>oai:example: {self.target() or ''}\n</identifier>"
        return f'<record><header status="deleted">{identifier}</header></record>'

    def bibliographic_record(self):
        source_ids = [self.source() for _ in range(self.random.randrange(7))]
        return {
            "bib_id": self.pick(
                [None, "", *(f"B{n}" for n in [*range(5), *range(60)])]
            ),
            "title": self.pick(
                [None, "", "Tides of Osk", "Tides of Osk", 'A "title",\nin lines']
            ),
            "publisher": self.pick([None, "", "Tramor"]),
            "source_ids": self.sometimes(0.1, None, source_ids),
        }

    def response(self):
        return {
            "target_id": self.pick(["", *TARGET_IDS]),
            "fetched_at": make_timestamp(
                280, self.random.randrange(3), self.pick([0, 59])
            ),
            "status": self.pick([200] * 7 + [404, None]),
            "body": self.pick(RESPONSES),
        }
