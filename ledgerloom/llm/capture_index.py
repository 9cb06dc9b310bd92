"""A two-level index from URLs to the byte ranges of their captures in web archives.

Captures are sorted by a SURT-style key that starts with the reversed host, so a site's pages and
subdomains sort together. The sorted lines are stored in compressed *blocks*. Each index file has a
sparse index, its *directory*, with the first and last key of each block. A lookup binary-searches
the directory, reads only the blocks that may contain its keys, and binary-searches those.

A small manifest table lists the files and their key ranges. It is written last, which makes index
creation atomic. The captures of one URL may span any number of blocks and files.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.columns import let
from ledgerloom.llm.gzip_members import read_members, write_members
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.files import Location

CAPTURE_SCHEMA = (
    "url_key string, page_id long, url string, record_type string, payload_digest string, "
    "file string, offset long, length long"
)
# One index file is written per shuffle partition, up to this limit, which bounds the manifest size.
MAX_FILES = 50_000

_INDEX_FILE_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_ENTRY_SCHEMA = "url_key string, entry string"
# Regex groups: scheme, user, host, port, path and query of a lowercase URL.
_URL_PATTERN = (
    r"^(?:([a-z][a-z0-9+.-]*+)://)?([^/?#@]*+@)?"
    r"(\[[^\]]*+\]|[^/?#:]*+)(:[0-9]*+)?([^?#]*+)\??([^#]*+)"
)
_MAX_UNICODE_CHAR = "\U0010ffff"
_BATCH_ROWS = 10_000


def url_key(url: Column) -> Column:
    """``https://www.Example.com/a?y=1&x=2#top`` as ``com,example)/a?x=2&y=1``.

    Case, scheme, user, a leading ``www``, a default port, the order of parameters and the fragment
    make no difference. Any text has a key; null counts as empty.
    """

    def build_key(clean_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(clean_url, _URL_PATTERN, group) for group in (3, 4, 5, 6)
        )
        host_labels = split(regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        return concat_ws(
            "",
            array_join(reverse(host_labels), ","),
            regexp_replace(port, "^:(80|443)?$", ""),
            lit(")"),
            coalesce(nullif(path, lit("")), lit("/")),
            concat(lit("?"), nullif(sorted_query, lit(""))),
        )

    return let(regexp_replace(lower(trim(nvl(url, lit("")))), r"\s", "%20"), build_key)


def write_index(captures: DataFrame, folder: str, block_lines: int = 3000) -> None:
    """Write an index of materialized ``CAPTURE_SCHEMA`` rows to a new folder."""
    spark = captures.sparkSession
    location = Location(spark, folder)
    location.make_folder()
    uri = location.uri
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_FILE_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        key_ranges = []

        def iter_blocks(block: list[str]) -> Iterator[bytes]:
            while block:
                key_ranges.append([_parse_key(block[0]), _parse_key(block[-1])])
                yield "".join(f"{line}\n" for line in block).encode()
                block = list(islice(lines, block_lines))

        if first_block := list(islice(lines, block_lines)):
            name, byte_ranges = write_members(uri, ".cdxj.gz", iter_blocks(first_block))
            directory = [
                [*keys, name, *byte_range]
                for keys, byte_range in zip(key_ranges, byte_ranges, strict=True)
            ]
            name, (byte_range,) = write_members(
                uri, ".directory.gz", [json.dumps(directory).encode()]
            )
            manifest_row = [key_ranges[0][0], key_ranges[-1][1], name, *byte_range]
            yield pa.record_batch([[value] for value in manifest_row], schema)

    sort_cols = ["url_key", "page_id", "file", "offset"]
    entry = to_json(struct(*captures.drop("url_key").columns))
    (
        captures.repartitionByRange(
            min(get_shuffle_partitions(spark), MAX_FILES), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select(concat_ws(" ", "url_key", entry).alias("line"))
        .mapInArrow(write_partition, _INDEX_FILE_SCHEMA)
        .write.parquet(f"{folder}/files")
    )


def find_captures_by_url(urls: DataFrame, folder: str) -> DataFrame:
    """Return each capture matching an input ``url`` by key, once. Unknown URLs yield no rows."""
    keys = urls.select(url_key(col("url")).alias("low")).distinct()
    return _find_captures_in_ranges(keys.withColumn("high", col("low")), folder)


def find_captures_by_site(sites: DataFrame, folder: str) -> DataFrame:
    """Return the distinct captures from the host of each ``url`` and its subdomains."""
    host = regexp_extract(url_key(col("url")), r"^(\[[^\]]*\]|[^:)]*)", 1)
    prefixes = array(*(concat(host, lit(delimiter)) for delimiter in "),:"))
    keys = sites.select(explode(prefixes).alias("low")).distinct()
    key_ranges = keys.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR)))
    return _find_captures_in_ranges(key_ranges, folder).distinct()


def _find_captures_in_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures in each row's key range, from ``low`` to ``high`` inclusive."""
    spark = key_ranges.sparkSession
    uri = Location(spark, folder).uri
    manifest = sorted(
        map(
            tuple,
            spark.read.schema(_INDEX_FILE_SCHEMA).parquet(f"{folder}/files").collect(),
        )
    )
    manifest_bc = spark.sparkContext.broadcast(manifest)

    @arrow_udf("array<int>")
    def find_candidate_files(low: pa.Array, high: pa.Array) -> pa.Array:
        lookups = zip(low.to_pylist(), high.to_pylist(), strict=True)
        file_indices = [
            list(_find_overlapping_entries(manifest_bc.value, *keys))
            for keys in lookups
        ]
        return pa.array(file_indices, pa.list_(pa.int32()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_idx, rows in groupby(lookups, itemgetter(0)):
            lines = _search_file(
                uri, manifest_bc.value[file_idx][2:], (row[1:] for row in rows)
            )
            while batch_lines := list(islice(lines, _BATCH_ROWS)):
                keys, entries = zip(
                    *(line.split(" ", 1) for line in batch_lines), strict=True
                )
                yield pa.record_batch({"url_key": keys, "entry": entries})

    matches = (
        key_ranges.select(
            explode(find_candidate_files("low", "high")).alias("file"), "low", "high"
        )
        .repartition(get_shuffle_partitions(spark), "file")
        .sortWithinPartitions("file", "low")
        .mapInArrow(search_partition, _ENTRY_SCHEMA)
    )
    json_schema = StructType(StructType.fromDDL(CAPTURE_SCHEMA).fields[1:])
    return matches.select("url_key", inline(array(from_json("entry", json_schema))))


def _search_file(
    uri: str, directory_location: tuple, key_ranges: Iterable[tuple[str, str]]
) -> Iterator[str]:
    """Yield the lines in each key range. Blocks are read once if ranges are sorted and disjoint."""
    (directory,) = map(json.loads, read_members(uri, [directory_location]))
    cached_block_idx, lines = None, []
    for low, high in key_ranges:
        for block_idx in _find_overlapping_entries(directory, low, high):
            if block_idx != cached_block_idx:
                (data,) = read_members(uri, [directory[block_idx][2:]])
                cached_block_idx = block_idx
                lines = data.decode().split("\n")[:-1]
            start = bisect_left(lines, low, key=_parse_key)
            yield from lines[start : bisect_right(lines, high, key=_parse_key)]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> range:
    """Return indices of the sorted ``(first_key, last_key, ...)`` entries overlapping a range."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return range(start, bisect_right(entries, high, key=itemgetter(0)))


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]
