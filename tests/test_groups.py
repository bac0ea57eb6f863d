"""Check source groups (connected components) against a reference breadth-first search."""

import random
import re
from collections import defaultdict

from linkaudit.definitions import sql_definition
from linkaudit.operators.components import group_sources
from linkaudit.plans.providers import crosswalk_groups, link_clusters
from tests.support import to_multiset, read_rows, run_sql


def reference_groups(links) -> list[tuple]:
    keys_by_source = defaultdict(set)
    sources_by_key = defaultdict(set)
    for source, key in links:
        keys_by_source[source] |= {key} - {None}
        sources_by_key[key].add(source)
    rows, unvisited = [], set(keys_by_source)
    while unvisited:
        sources, keys, frontier = set(), set(), {unvisited.pop()}
        while frontier:
            sources |= frontier
            new_keys = {
                key for source in frontier for key in keys_by_source[source]
            } - keys
            keys |= new_keys
            frontier = {
                source for key in new_keys for source in sources_by_key[key]
            } - sources
        unvisited -= sources
        rows += [(source, min(sources), len(sources), len(keys)) for source in sources]
    return rows


def test_link_clusters(spark, any_tables):
    _, claims = run_sql(any_tables, sql_definition("provider_claims"))
    expected = reference_groups((source, target) for _, source, target, _ in claims)
    assert to_multiset(link_clusters(spark, any_tables)) == to_multiset(expected)


def test_crosswalk_groups(spark, any_tables):
    links = [
        (row["source_id"], next(iter(re.findall("[0-9]+", row[column] or "")), None))
        for row in read_rows(any_tables, "crosswalk")
        for column in ("partner_id", "partner_id_alt")
        if row["source_id"] is not None
    ]
    assert to_multiset(crosswalk_groups(spark, any_tables)) == to_multiset(
        reference_groups(links)
    )


def test_group_sources_handles_long_chains_hubs_and_id_collisions(spark):
    rng = random.Random(5)
    chain_links = [
        (f"c{n:04d}", f"k{n + offset:04d}") for n in range(1500) for offset in (0, 1)
    ]
    hub_links = [(f"h{n}", key) for n in range(500) for key in ("hub", f"spoke{n}")]
    random_links = [
        (f"t{rng.randrange(400)}", f"t{rng.randrange(400)}") for _ in range(400)
    ]
    links = [
        *chain_links,
        *hub_links,
        *random_links,
        ("alone", None),
        ("h1", None),
        ("", ""),
        ("𠮷", ""),
    ]
    result_df = group_sources(
        spark.createDataFrame(links, "source_id string, key string")
    )
    assert to_multiset(result_df) == to_multiset(reference_groups(links))
