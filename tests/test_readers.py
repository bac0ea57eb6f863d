"""Round-trip tests for the input file readers. All data is synthetic, and some is malformed."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from linkaudit import Inputs
from linkaudit.errors import InputError
from linkaudit.operators.truth import normalize_truth
from linkaudit.plans.audit import clean_reviews
from linkaudit.plans.harvest import harvest_extract_persons, registry_extract_refresh
from linkaudit.plans.intake import check_report_lines, load_saved_lookups
from linkaudit.plans.reports import decision_states
from linkaudit.plans.worklists import lookup_worklist
from linkaudit.sources import readers
from linkaudit.sources.catalog import InputCatalog
from linkaudit.sources.delimited import ReadOptions
from linkaudit.sources.layouts import REPORT
from linkaudit.sources.marcxml import read_authority_xml, read_subfields
from tests.support import (
    to_multiset,
    get_latest_output_path,
    decision,
    make_timestamp,
    session_settings,
    write_delimited,
    write_tables,
)

HEADER = ["id source", "id cible", "nombre de candidats", "décision d'alignement"]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "0",
}


def collect_ordered(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("seq").select(*columns).collect()]


def test_reports_map_columns_by_header_and_preserve_file_order(spark, tmp_path):
    first = [
        [*HEADER, "note"],
        ["007", ' "a"\tb ', "NA", "auto", "x"],
        [""] * 5,
        ["#1", "c\\"],
    ]
    second = [HEADER[::-1], ["manuel", "0", "", "008"]]
    paths = [
        write_delimited(tmp_path / "z [1] é%.tsv", first, encoding="utf-8-sig"),
        write_delimited(tmp_path / "a.csv", second),
    ]
    columns = ("source_id", "target_id", "n_candidates", "note", "reviewer")
    assert collect_ordered(
        readers.read_reports(spark, paths), "report_file", "line_no", *columns
    ) == [
        (paths[0], 1, "007", ' "a"\tb ', None, "x", None),
        (paths[0], 2, None, None, None, None, None),
        (paths[0], 3, "#1", "c\\", None, None, None),
        (paths[1], 1, "008", None, "0", None, None),
    ]


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path):
    for part in range(3):
        lines = [
            [n, "x" * (n % 40), 1, "auto"]
            for n in range(part * 150 + 1, part * 150 + 151)
        ]
        write_delimited(tmp_path / f"part-{part}.tsv", [HEADER, *lines])
    (tmp_path / "_SUCCESS").touch()
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = readers.read_reports(spark, str(tmp_path))
    # With the config restored, Spark would compute different input splits, as it does when
    # executors are added or removed.
    assert collect_ordered(df, "line_no", "source_id") == [
        (n, str(n)) for n in range(1, 451)
    ]


def test_embedded_newline_raises_instead_of_splitting_row(spark, tmp_path):
    valid_lines = [HEADER, ["a\t", '"', '\t"', ""]]
    df = readers.read_reports(spark, write_delimited(tmp_path / "a.tsv", valid_lines))
    assert collect_ordered(df, "source_id", "target_id", "n_candidates") == [
        tuple(valid_lines[1][:3])
    ]
    with pytest.raises(PySparkException, match="b.tsv spans lines"):
        readers.read_reports(
            spark, write_delimited(tmp_path / "b.tsv", [HEADER, ["1", 'a"\nb']])
        )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("surplus", ["auto", ""])
def test_extra_fields_raise_error_with_file_name(spark, tmp_path, multiline, surplus):
    options = ReadOptions(multiline=multiline)
    valid_lines = [HEADER, ['a\t"b"\t', "\t\t"], ["1", "x" * 50_000, "1", "auto"]]
    path = write_delimited(tmp_path / "a.tsv", valid_lines)
    assert readers.read_reports(spark, path, options).count() == 2
    path = write_delimited(
        tmp_path / "b.tsv", [*valid_lines, ["1", "Ana" * 900_000, "2X", "1", surplus]]
    )
    with pytest.raises(PySparkException, match="b.tsv has more cells"):
        readers.read_reports(spark, path, options)


def test_line_check_quarantines_raw_lines_with_extra_fields(spark, tmp_path):
    lines = [HEADER, ["1", "2X", "1", "auto"], ["1", "Ana", "a\tb", "1", "auto"]]
    paths = [
        write_delimited(tmp_path / n, lines[:k])
        for n, k in (("a.tsv", 3), ("b.tsv", 1))
    ]
    inputs = Inputs(files={"decisions": paths})
    assert to_multiset(check_report_lines(spark, inputs, str(tmp_path))) == to_multiset(
        [
            ("decisions", paths[0], 2, 5, '1\tAna\t"a\tb"\t1\tauto', 4, 1, 1),
            ("decisions", paths[1], None, None, None, 4, 0, 0),
        ]
    )
    output_path = get_latest_output_path(spark, tmp_path, "line-check")
    assert collect_ordered(decision_states(spark, str(output_path)), "target_id") == [
        ("2X",)
    ]
    assert spark.read.parquet(str(output_path / "quarantine")).count() == 1
    with pytest.raises(InputError, match="line 2 of .*a.tsv"):
        check_report_lines(spark, inputs, strict=True)


def test_saved_lookups_load_as_registry_responses(spark, tmp_path, log_text):
    fetched_at = '"fetched_at": "2023-01-01T05:00:00"'
    valid = [f'{{"target_id": "01X", {fetched_at}, "status": 200, "body": "{{}}"}}']
    valid += [
        '{"fetched_at": "2023-01-01T07:00:00+01:00", "target_id": "02X", "note": 1}'
    ]
    invalid = [
        "[1]",
        "",
        '{"target_id": "03X"}',
        f"{{{fetched_at}}}",
        valid[0][:-1],
        valid[0] * 2,
    ]
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved" / "day.jsonl").write_text("\n".join(invalid + valid))
    links = [
        decision("1", t, source_heading="a", target_heading="b") for t in ("01X", "02X")
    ]
    folder = write_tables(tmp_path, decisions=links, registry_records=[])
    inputs = Inputs(folder, files={"registry_responses": str(tmp_path / "saved")})

    lookups_df = load_saved_lookups(spark, inputs, folder).select(
        "line_no", "fetched_at", "answer"
    )

    assert to_multiset(lookups_df) == to_multiset(
        [(7, make_timestamp(0, 5), "other"), (8, make_timestamp(0, 6), "failed")]
    )
    rejected_df = spark.read.parquet(
        str(get_latest_output_path(spark, tmp_path, "lookups") / "rejected")
    )
    assert to_multiset(rejected_df.drop("file_name")) == to_multiset(
        enumerate(invalid, 1)
    )
    assert " 6 lines of saved lookups are unusable" in log_text()
    worklist_df = lookup_worklist(spark, inputs).select("target_id", "reason")
    assert to_multiset(worklist_df) == to_multiset([("02X", "failed")])


def test_null_values_headers_and_multiline_are_configurable(spark, tmp_path):
    lines = [["local", *HEADER[1:]], ["NA", "a\nb", "-", "auto"]]
    path = write_delimited(tmp_path / "r.tsv", lines)
    options = ReadOptions(
        null_texts=["-"], headers={"local": "source_id"}, multiline=True
    )
    df = readers.read_reports(spark, path, options)
    assert collect_ordered(df, "source_id", "target_id", "n_candidates") == [
        ("NA", "a\nb", None)
    ]


def test_reads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "set.csv.gz"
    path.write_bytes(gzip.compress(b'id,name\r\n01,"Vik, Ana"\r\n\r\n02,\r\n'))
    df = readers.read_csv_tables(spark, str(path))
    assert collect_ordered(df, "line_no", "id", "name") == [
        (1, "01", "Vik, Ana"),
        (2, "02", None),
    ]


def test_missing_file_or_column_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no such input"):
        readers.read_reports(spark, str(tmp_path / "absent.tsv"))
    with pytest.raises(InputError, match="decision"):
        readers.read_reports(spark, write_delimited(tmp_path / "r.tsv", [HEADER[:3]]))
    spark.range(1).write.parquet(str(tmp_path / "undecided.parquet"))
    with pytest.raises(InputError, match="source_id"):
        InputCatalog(spark, str(tmp_path)).require("undecided")


def test_externally_loaded_report_gets_canonical_column_names(spark, tmp_path):
    report_df = spark.createDataFrame([["x"] * 5], [*HEADER, "note"])
    expected_columns = ["source_id", "target_id", "n_candidates", "decision", "note"]
    assert readers.canonicalize_report(report_df).columns == expected_columns
    converted_df = spark.createDataFrame(
        [[1, *"abcdefghi"]], ["seq", "report_file", *REPORT.headers]
    )
    converted_df.write.parquet(str(tmp_path / "decisions.parquet"))
    assert collect_ordered(decision_states(spark, str(tmp_path)), "source_id") == [
        ("b",)
    ]


def test_partner_extracts_are_decoded_as_latin_1(spark, tmp_path):
    lines = [
        ["partner id", "target id", "home town"],
        ["A01", "02X", "Valbrüne\xa0\x85é"],
    ]
    path = write_delimited(tmp_path / "extract.txt", lines, encoding="latin-1")
    df = readers.read_partner_extracts(spark, path)
    assert collect_ordered(df, "partner_id", "target_id", "home_town") == [
        tuple(lines[1])
    ]


def test_agency_layout_is_detected_from_header(spark, tmp_path):
    source_id = "0" * 18
    files = [
        [
            ["CIBLE_CANDIDAT", "auth_id", "Appellation"],
            ["2X", "7", "first"],
            ["2X", "7", "again"],
        ],
        [["ID_EC", "NOMCANDIDAT"], ["short", "Osk"]],
        [["ID_EC", "CIBLE", "set_name"], [f"ec-{source_id}", "1X", "their own"]],
    ]
    paths = [
        write_delimited(tmp_path / f"{n}.csv", lines, ",")
        for n, lines in enumerate(files)
    ]
    assert to_multiset(
        normalize_truth(**readers.read_agency_sets(spark, paths))
    ) == to_multiset(
        [
            ("trials", "7", "2X", "first", None),
            ("negative", None, None, "Osk", None),
            ("sure", source_id, "1X", None, None),
        ]
    )
    with pytest.raises(InputError, match="no known agency layout"):
        readers.read_agency_sets(
            spark, write_delimited(tmp_path / "x.csv", [["a", "b"]], ",")
        )


def record(number: int, prefix: str = "") -> str:
    tags = {
        name: f"{prefix}{name}"
        for name in ("record", "controlfield", "datafield", "subfield")
    }
    return (
        '<{record}><{controlfield} tag="001">(REG){n:03d}</{controlfield}><{datafield} tag="100">'
        '<{subfield} code="a">Name {n}</{subfield}></{datafield}></{record}>\n'
    ).format(n=number, **tags)


def write_xml(path, *records: str) -> None:
    content = "".join(records)
    path.write_text(
        f'<?xml version="1.0"?><all xmlns:m="urn:m">{content}</all>', encoding="utf-8"
    )


@pytest.mark.parametrize("prefix", ["", "m:"])
def test_large_xml_file_is_split_and_preserves_record_order(spark, tmp_path, prefix):
    write_xml(tmp_path / "big.xml", *(record(n, prefix) for n in range(1, 101)))
    with session_settings(spark, SMALL_SPLITS_CONF):
        df = read_subfields(spark, str(tmp_path)).select(
            "record_no", "target_id", "content"
        )
        counts_df = (
            read_authority_xml(spark, str(tmp_path))
            .groupBy(spark_partition_id())
            .count()
        )
        assert to_multiset(df) == to_multiset(
            (n, f"{n:03d}", f"Name {n}") for n in range(1, 101)
        )
        assert max(n_records for _, n_records in counts_df.collect()) < 40


def test_repository_id_prefix_and_placeholder_are_configurable(spark, tmp_path):
    rows = [decision("1", "here", target_repo="national"), decision("2", "2X")]
    harvest_row = {
        "changed_at": make_timestamp(0),
        "record_xml": record(7).replace("(REG)", "(NAT)"),
    }
    folder = write_tables(
        tmp_path, decisions=rows, reviews=rows, registry_harvest=[harvest_row]
    )
    inputs = Inputs(
        folder, repository="national", id_prefix="(NAT)", placeholder_target="here"
    )
    assert collect_ordered(decision_states(spark, inputs), "in_scope") == [
        (True,),
        (False,),
    ]
    assert collect_ordered(clean_reviews(spark, inputs), "target_id") == [("2X",)]
    assert collect_ordered(harvest_extract_persons(spark, inputs), "target_id") == [
        ("007",)
    ]


def test_reads_only_xml_files_and_respects_file_limit(spark, tmp_path):
    for number, name in enumerate(["b c.xml", "a.xml.bak", "d.xml", "a.xml"]):
        write_xml(tmp_path / name, record(number))
    file_names = {
        row.file_name for row in read_subfields(spark, str(tmp_path)).collect()
    }
    assert file_names == {"a.xml", "b c.xml", "d.xml"}
    inputs = Inputs(files={"registry_harvest": str(tmp_path)}, max_harvest_files=2)
    assert collect_ordered(harvest_extract_persons(spark, inputs), "target_id") == [
        ("003",),
        ("000",),
    ]


def test_harvest_handles_envelopes_deletions_and_malformed_records(
    spark, tmp_path, log_text
):
    harvest_dir = tmp_path / "harvest"
    harvest_dir.mkdir()
    write_xml(
        harvest_dir / "page.xml",
        record(1).replace("Name", "A & B"),
        f"<!-- {record(9)} -->",
        f"<record><header/><metadata>{record(2, 'm:')}</metadata></record>",
        '<record><header status="deleted"><identifier>oai:x:003</identifier></header></record>',
    )
    existing_records = [
        {"record_set": "person", "target_id": target} for target in ("001", "003")
    ]
    folder = write_tables(tmp_path, registry_records=existing_records)

    inputs = Inputs(folder, files={"registry_harvest": str(harvest_dir)})
    refreshed_df = registry_extract_refresh(spark, inputs).select(
        "target_id", "refresh_kind", "f100a"
    )

    assert to_multiset(refreshed_df) == to_multiset(
        [("001", "kept", None), ("002", "inserted", "Name 2")]
    )
    assert " 1 harvested records are malformed" in log_text()
