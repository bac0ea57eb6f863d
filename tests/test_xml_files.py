"""XML ingestion neither drops nor adds records. Data is synthetic, some deliberately malformed."""

import os
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from linkaudit import Inputs
from linkaudit.functions.plain_xml import is_plain
from linkaudit.plans.harvest import (
    harvest_change_log,
    harvest_extract_persons,
    registry_extract_refresh,
)
from linkaudit.sources.catalog import InputCatalog
from linkaudit.sources.marcxml import read_authority_xml, read_subfields
from linkaudit.sources.xml_splits import XmlFile
from tests import plain_marc
from tests.support import (
    to_multiset,
    get_latest_output_path,
    make_timestamp,
    session_settings,
    write_tables,
)

EDGE_CASE_TEXTS = [
    "Émile 㰀Ā㰼 𠮷",
    "<![CDATA[</record> <record> <!-- <? ]]>",
    "a<!-- </record><record> <![CDATA[ -->b",
    "a<?note </record> <!-- ?>b --> ?>",
]


def record(record_id: int, name: str, prefix: str = "") -> str:
    return (
        f'<{prefix}record><{prefix}controlfield tag="001">{record_id}</{prefix}controlfield>'
        f'<{prefix}datafield tag="100"><{prefix}subfield code="a">{name}</{prefix}subfield>'
        f"</{prefix}datafield></{prefix}record >"
    )


def envelope(content: str, date: str = "2023-01-01") -> str:
    header = f"<header><datestamp>{date}</datestamp></header>"
    return f"<record>{header}<metadata>\n{content}</metadata></record>"


def document(*records: str, encoding: str = "UTF-8") -> bytes:
    declaration = f"<?xml version='1.0' encoding='{encoding}'?>"
    return f'{declaration}<records xmlns:m="urn:m">{"".join(records)}</records>'.encode(
        encoding
    )


def make_harvest_inputs(tmp_path, files: dict[str, bytes]) -> Inputs:
    (tmp_path / "pages").mkdir()
    for name, content in files.items():
        (tmp_path / "pages" / name).write_bytes(content)
    return Inputs(str(tmp_path), files={"registry_harvest": str(tmp_path / "pages")})


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(EDGE_CASE_TEXTS), st.sampled_from(["", "m:"]), st.booleans()
        )
    ),
    st.sampled_from(["UTF-8", "UTF-16", "UTF-16BE"]),
    st.integers(5, 700),
)
def test_reads_each_record_exactly_once_for_any_split_size(
    record_specs, encoding, split_size
):
    records = [
        record(record_id, text, prefix)
        for record_id, (text, prefix, _) in enumerate(record_specs)
    ]
    records = [
        envelope(xml) if spec[2] else xml for xml, spec in zip(records, record_specs)
    ]
    content = document(
        *(f"<!-- {record(9, 'no')} -->{xml}" for xml in records), encoding=encoding
    )
    xml_file, state, actual_records = XmlFile(pa.BufferReader(content), "a.xml"), "", []
    for start in range(0, len(content), split_size):
        actual_records += xml_file.records(start, start + split_size, state)
        state = xml_file.state_changes(start, start + split_size)[state]
    assert [xml.replace(' xmlns:m="urn:m"', "") for xml in actual_records] == records


def test_reads_records_inside_other_wrappers_and_after_truncated_header():
    record_xml = record(1, "Vik")
    truncated_header = "<record><header><identifier>"
    content = document(
        f"<m:record><m:recordData>{record_xml}</m:recordData></m:record>",
        truncated_header,
        record_xml,
    )
    records = XmlFile(pa.BufferReader(content), "a.xml").records(0, len(content), "")
    assert list(records) == [record_xml, truncated_header, record_xml]


def test_ignores_record_tags_in_cdata_and_comments_across_splits(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 5, f"<![CDATA[{record(9, 'no') * 30}]]>", "last"]
    make_harvest_inputs(
        tmp_path,
        {"_p.xml": document(*(record(n, text) for n, text in enumerate(texts)))},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        subfields_df = read_subfields(spark, str(tmp_path)).select(
            "file_name", "record_no", "content"
        )
    expected_texts = (ElementTree.fromstring(f"<a>{text}</a>").text for text in texts)
    assert to_multiset(subfields_df) == to_multiset(
        ("pages/_p.xml", n, text) for n, text in enumerate(expected_texts, 1)
    )


def count_records_per_task(spark, input_dir) -> list[int]:
    partition_counts_df = (
        read_authority_xml(spark, str(input_dir)).groupBy(spark_partition_id()).count()
    )
    return [n_records for _, n_records in partition_counts_df.collect()]


def test_small_files_share_partitions_and_keep_per_file_record_numbers(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_names = [f"{index}.xml" for index in range(20 * parallelism)]
    page = document(record(1, "Vik"), "<record><leader>", record(1, ""))
    files_without_records = {"1-empty.xml": b"", "2-bare.xml": document()}
    inputs = make_harvest_inputs(
        tmp_path, dict.fromkeys(file_names, page) | files_without_records
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        assert len(count_records_per_task(spark, tmp_path)) == parallelism
        changes_df = harvest_change_log(spark, inputs).select(
            "file_name", "record_no", "name"
        )
    assert to_multiset(changes_df) == to_multiset(
        (name, *fields) for name in file_names for fields in [(1, "Vik"), (3, None)]
    )


def test_two_small_files_yield_two_partitions_regardless_of_idle_cores(spark, tmp_path):
    make_harvest_inputs(
        tmp_path, dict.fromkeys(["a.xml", "b.xml"], document(record(1, "Vik")))
    )
    assert read_authority_xml(spark, str(tmp_path)).rdd.getNumPartitions() == 2


def test_partitions_are_balanced_with_skewed_file_sizes(spark, tmp_path):
    record_xml = record(1, "Vik")
    small_files = {f"{index}.xml": document(record_xml) for index in range(200)}
    make_harvest_inputs(
        tmp_path, small_files | {"large.xml": document(record_xml * 1000)}
    )
    split_conf = {"spark.sql.files.maxPartitionBytes": str(50 * len(record_xml))}
    with session_settings(spark, split_conf | {"spark.sql.files.openCostInBytes": "0"}):
        counts = count_records_per_task(spark, tmp_path)
    assert sum(counts) == 1200 and max(counts) <= 100


def test_handles_encodings_entities_and_truncated_records(spark, tmp_path, log_text):
    complete_xml = record(1, "Émile")
    truncated_xml = complete_xml[: complete_xml.index("<datafield")]
    inputs = make_harvest_inputs(
        tmp_path,
        {
            "a.xml": document(
                truncated_xml,
                envelope(complete_xml, "2023-01-02T03:00:00Z"),
                encoding="latin1",
            ),
            "b.xml": document(
                complete_xml, truncated_xml, encoding="UTF-16"
            ).removesuffix(b">\0"),
            "c.xml": b"<a>" + complete_xml.encode("latin-1") + b"</a>",
            "d.xml": f'<!DOCTYPE a [<!ENTITY e "É">]><a>{record(1, "&e;mile")}</a>'.encode(),
            "empty.xml": b"",
        },
    )
    changes_df = harvest_change_log(spark, inputs, str(tmp_path)).drop(
        "target_id", "deleted"
    )
    default_timestamp = make_timestamp(0).replace(year=1970)
    assert to_multiset(changes_df) == to_multiset(
        [
            ("a.xml", "LATIN1", 2, make_timestamp(1, 3), "Émile"),
            ("b.xml", "UTF-16", 1, default_timestamp, "Émile"),
            ("d.xml", "UTF-8", 1, default_timestamp, "Émile"),
        ]
    )
    assert " 3 harvested records are malformed" in log_text()
    quarantine_dir = (
        get_latest_output_path(spark, tmp_path, "harvest-changes") / "malformed"
    )
    assert truncated_xml in {
        row.record_xml for row in spark.read.parquet(str(quarantine_dir)).collect()
    }


def test_unknown_encoding_raises_error_with_file_name(spark, tmp_path):
    inputs = make_harvest_inputs(
        tmp_path, {"odd.xml": document().replace(b"UTF-8", b"X-MADE-UP")}
    )
    with pytest.raises(PySparkException, match="odd.xml declares an unknown encoding"):
        harvest_change_log(spark, inputs)


def test_selects_latest_record_by_datestamp_then_path_ignoring_mtime(spark, tmp_path):
    files = {
        "a.xml": document(
            envelope(record(1, "October"), "2023-10-01"), record(2, "first")
        ),
        "b.xml": document(
            envelope(record(1, "September"), "2023-09-01"), record(2, "second")
        ),
    }
    inputs = make_harvest_inputs(tmp_path, files)
    write_tables(tmp_path, registry_records=[])
    for age, name in enumerate(files):
        os.utime(tmp_path / "pages" / name, (1000 - age,) * 2)
        refreshed_df = registry_extract_refresh(spark, inputs).select(
            "target_id", "f100a"
        )
        assert to_multiset(refreshed_df) == to_multiset(
            [("1", "October"), ("2", "second")]
        )


def test_full_run_after_limited_run_reads_all_files(spark, tmp_path):
    inputs = make_harvest_inputs(
        tmp_path, {f"{n}.xml": document(record(n, "Vik")) for n in range(3)}
    )
    limited_inputs = Inputs(files=inputs.files, max_harvest_files=1)
    assert harvest_extract_persons(spark, limited_inputs, str(tmp_path)).count() == 1
    assert harvest_extract_persons(spark, inputs, str(tmp_path)).count() == 3


def test_typical_harvest_needs_python_fallback_only_for_malformed_records(
    spark, medium_tables
):
    harvest_df = InputCatalog(spark, medium_tables)["registry_harvest"].filter(
        "file_name LIKE '%.xml'"
    )
    fallback_rows = harvest_df.filter(~is_plain(col("record_xml"))).collect()
    assert {row.seq for row in fallback_rows} <= set(
        plain_marc.find_malformed_seqs(medium_tables)
    )
