"""A two-level index that maps URLs to record locations in WARC files.

Index lines (`KEY PAGE_ID {json}`) are sorted by key across all shards. Each shard has two files:

    NAME.cdxj.gz   the index lines, in independently compressed blocks
    NAME.idx       the sparse directory: each block's first key, offset and length

A lookup binary-searches the shards' first keys and then one directory, fetches a block with one
range read, and binary-searches that block. The Parquet table `shards` is written last.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    struct,
    to_json,
    url_encode,
)

from linkaudit.batches import Rows, map_rows
from linkaudit.filesystem import Location
from linkaudit.llm.outputs import unique_part_name
from linkaudit.llm.ranking import estimate_num_partitions
from linkaudit.llm.urls import url_key
from linkaudit.task_files import SharedFolder
from linkaudit.workspace import save_parquet

# 0xFF never occurs in UTF-8, so prefix + sentinel sorts after every key with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def capture_key(url: Column, page_id: Column | None = None) -> Column:
    """Build the key prefix for one capture or, without `page_id`, for all captures of a URL."""
    page = (
        []
        if page_id is None
        else [coalesce(url_encode(page_id.cast("string")), lit("-"))]
    )
    return concat_ws(" ", url_key(url), *page, lit(""))


def write_index(
    captures: DataFrame,
    folder: Location,
    block_lines: int,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Index captures by `key`, storing the other columns as JSON, and return the shard table."""
    payload = to_json(struct(*(name for name in captures.columns if name != "key")))
    lines = captures.select(concat("key", payload).cast("binary").alias("line"))
    lines = lines.repartitionByRange(
        estimate_num_partitions(captures, shard_bytes), "line"
    )
    shards = map_rows(
        lines.sortWithinPartitions("line"),
        partial(_write_shard, uri=folder.uri, block_lines=block_lines),
        "first_key binary, name string, n_blocks long, n_lines long",
    )
    return save_parquet(shards, (folder / "shards").path)


def list_shards(folder: Location) -> list[tuple[bytes, str]]:
    """Collect each shard's first key and name, sorted. Shard count and key size are bounded."""
    shards = folder.spark.read.parquet((folder / "shards").pattern).select(
        "first_key", "name"
    )
    return sorted((bytes(first_key), name) for first_key, name in shards.collect())


class CaptureIndex:
    """A per-task index reader with LRU caches for directories and blocks."""

    def __init__(self, uri: str, shards: Sequence[tuple[bytes, str]]):
        self._folder = SharedFolder(uri)
        self._first_keys = [first_key for first_key, _ in shards]
        self._names = [name for _, name in shards]
        self.directory = lru_cache(8)(self._read_directory)
        self.block = lru_cache(64)(self._read_block)

    def find(self, prefix: bytes) -> Iterator[dict]:
        """Yield the JSON payload of each capture whose key starts with `prefix`, in key order."""
        for name in self._names[_find_prefix_range(self._first_keys, prefix)]:
            first_keys, ranges = self.directory(name)
            for offset, length in ranges[_find_prefix_range(first_keys, prefix)]:
                lines = self.block(name, offset, length)
                start, stop = bisect_left(lines, prefix), bisect_left(
                    lines, prefix + _MAX_KEY_SENTINEL
                )
                yield from (
                    json.loads(line.split(b" ", 2)[2]) for line in lines[start:stop]
                )

    def _read_directory(self, name: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        with self._folder.open(f"{name}.idx") as file:
            entries = [line.split(b"\t") for line in file.read().splitlines()]
        ranges = [(int(offset), int(length)) for _, offset, length in entries]
        return [first_key for first_key, _, _ in entries], ranges

    def _read_block(self, name: str, offset: int, length: int) -> list[bytes]:
        with self._folder.open(f"{name}.cdxj.gz") as file:
            return gzip.decompress(file.read_at(length, offset)).splitlines()


def _find_prefix_range(first_keys: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of sorted shards or blocks that may contain keys starting with `prefix`."""
    start = max(bisect_left(first_keys, prefix) - 1, 0)
    return slice(start, bisect_left(first_keys, prefix + _MAX_KEY_SENTINEL))


def _write_shard(rows: Rows, uri: str, block_lines: int) -> Rows:
    if (first_row := next(rows, None)) is None:
        return
    lines = (line for (line,) in chain([first_row], rows))
    folder = SharedFolder(uri)
    name = unique_part_name()
    n_blocks = n_lines = 0
    with folder.create(f"{name}.cdxj.gz") as blocks, folder.create(
        f"{name}.idx"
    ) as directory:
        while block := list(islice(lines, block_lines)):
            compressed = gzip.compress(
                b"\n".join([*block, b""]), compresslevel=6, mtime=0
            )
            directory.write(
                b"%s\t%d\t%d\n"
                % (_extract_key(block[0]), blocks.tell(), len(compressed))
            )
            blocks.write(compressed)
            n_blocks, n_lines = n_blocks + 1, n_lines + len(block)
    yield _extract_key(first_row[0]), name, n_blocks, n_lines


def _extract_key(line: bytes) -> bytes:
    return b"%s %s " % tuple(line.split(b" ", 2)[:2])
