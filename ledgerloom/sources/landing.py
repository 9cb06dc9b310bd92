"""Readers and writers for the landing zone, where source systems deliver CSV files with headers.

A *delivery* is normally a single file, identified by its path relative to the source folder. A very
large delivery can be split into part files under a ``delivery=<file name>`` folder. Each part
starts with the header, and together they are treated as one file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring_index,
    trim,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.errors import MissingSourceError
from ledgerloom.functions.csv import split_fields
from ledgerloom.functions.parsing import as_type
from ledgerloom.functions.times import time_literal
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import run_in_parallel, get_shuffle_partitions
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import materialize

# Standard CSV: a quote is escaped by doubling it, and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Bounds on the default number of lines per part when unpack_lines splits a large file.
LINES_PER_PART_RANGE = (25_000, 1_000_000)
PARTS_FOLDER = "delivery"
FILE_KEY_COLUMNS = ["folder", "file_name"]

# Two Unicode noncharacters, which should not occur in ordinary text.
_UNUSED_SEPARATOR = "\uffff\ufffe"


def find_source(spark: SparkSession, landing_root: str, name: str) -> str | None:
    """Return the path of the folder ``name`` or file ``name.csv``, or None if no file has landed."""
    locations = _find_source_locations(spark, landing_root, name)
    return next((location.path for location in locations if location.has_files()), None)


def list_deliveries(
    spark: SparkSession, path: str, full_paths: bool = False
) -> DataFrame:
    """List the ``source_file`` of each delivery without reading any file contents."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        _delivery_name(spark, path, full_paths).alias("source_file")
    ).distinct()


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    full_paths: bool = False,
    as_stream: bool = False,
) -> DataFrame:
    """Read all CSV records under ``path`` as a batch or streaming DataFrame.

    The added ``source_file`` column is relative to ``path`` unless ``full_paths`` is set. Fields are
    mapped by position, so renamed headers have no effect. They are read as strings and then cast,
    so a malformed date nulls only that value rather than the whole record. Without a schema Spark
    infers one, which takes an extra pass, converts IDs such as ``007`` to numbers, and also treats
    a lone CR as a line ending.
    """
    reader = (spark.readStream if as_stream else spark.read).options(**CSV_OPTIONS)
    reader = reader.option("recursiveFileLookup", True)
    source_file = _delivery_name(spark, path, full_paths).alias("source_file")
    if schema is None:
        df = reader.csv(path, inferSchema=True).select("*", source_file)
        timestamp_cols = [
            name for name, data_type in df.dtypes if data_type == "timestamp"
        ]
        return df.withColumns(
            {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
        )

    def strip_trailing_cr(position: int) -> Column:
        # Lines are split on LF only, so CRLF leaves a trailing CR on the last non-null field.
        name, *later_cols = schema.names[position:]
        is_last_sql = "".join(f" AND `{col_name}` IS NULL" for col_name in later_cols)
        stripped_sql = f"nullif(left(`{name}`, length(`{name}`) - 1), '')"
        return expr(
            f"if(endswith(`{name}`, '\\r'){is_last_sql}, {stripped_sql}, `{name}`) AS `{name}`"
        )

    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    df = reader.schema(string_schema).csv(path, lineSep="\n")
    typed_cols = (
        as_type(col(field.name), field.dataType).alias(field.name) for field in schema
    )
    return df.select(*map(strip_trailing_cr, range(len(schema))), source_file).select(
        *typed_cols, "source_file"
    )


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the ``ingestion_timestamp`` lineage column to the output of ``read_records``."""
    data_cols = [name for name in df.columns if name != "source_file"]
    ingestion_timestamp = time_literal(load_time).alias("ingestion_timestamp")
    return df.select(*data_cols, ingestion_timestamp, "source_file")


@dataclass(frozen=True)
class Deliveries:
    """Raw contents of delivered files, for pre-load validation.

    ``headers`` has the columns folder, file_name and ``names`` (the header fields). ``records`` also
    has ``line_text``. Both exclude blank lines. The headers are materialized first so that Spark
    knows their size and can broadcast them instead of shuffling the lines by file.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Deliveries":
        """Build from a DataFrame with the columns line_id, folder, file_name and line_text."""
        headers_df = _extract_headers(lines_df.withColumnRenamed("line_id", "place"))
        records_df = lookup_join(
            lines_df.filter(_is_non_blank()), headers_df, FILE_KEY_COLUMNS
        ).filter("line_id > place")
        return cls(
            headers_df.drop("place"),
            records_df.select(*FILE_KEY_COLUMNS, "names", "line_text"),
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, landing_root: str, folders: Sequence[str]
    ) -> "Deliveries":
        """Build from the named landing zone sources, skipping any that have no folder or file."""
        position = struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        )
        line_dfs, record_dfs = [], []
        for folder in folders:
            if locations := _find_source_locations(spark, landing_root, folder):
                path = find_source(spark, landing_root, folder) or locations[0].path
                file_name = _delivery_name(spark, path)
                key_cols = (lit(folder).alias("folder"), file_name.alias("file_name"))
                line_dfs.append(
                    _read_text_lines(spark, path).select(
                        *key_cols, "*", position.alias("place")
                    )
                )
                record_dfs.append(
                    _read_lines_after_header(spark, path).select(*key_cols, "line_text")
                )
        if not line_dfs:
            raise MissingSourceError(f"{landing_root} holds none of {list(folders)}")
        headers_df = _extract_headers(union_all(line_dfs)).drop("place")
        return cls(
            headers_df, lookup_join(union_all(record_dfs), headers_df, FILE_KEY_COLUMNS)
        )


def unpack_lines(
    lines_df: DataFrame,
    landing_root: str,
    folders: Sequence[str],
    part_lines: int | None = None,
) -> None:
    """Append a DataFrame of lines to the landing zone as CSV deliveries.

    Large files are hash-partitioned into parts of about ``part_lines`` lines. The default is the
    average line count per shuffle partition, clamped to ``LINES_PER_PART_RANGE``. Each part
    contains the header followed by its lines in ``line_id`` order.
    """
    spark = lines_df.sparkSession
    observation = Observation()
    header_id = F.min(when(_is_non_blank(), col("line_id")))
    file_stats_df = materialize(
        lines_df.filter(col("folder").isin(*folders))
        .groupBy(FILE_KEY_COLUMNS)
        .agg(header_id.alias("header_id"), count("*").alias("lines"))
        .observe(observation, zeroifnull(F.sum("lines")).alias("lines"))
    )
    min_lines, max_lines = LINES_PER_PART_RANGE
    lines_per_task = min(
        max(observation.get["lines"] // get_shuffle_partitions(spark), min_lines),
        max_lines,
    )
    part_count = ceil(col("lines") / (part_lines or lines_per_task))
    part_ids = when(
        expr("line_id = header_id"), sequence(lit(0), part_count - 1)
    ).otherwise(array(pmod(xxhash64("line_id"), part_count)))
    # CSV readers skip lines such as tab-only ones as blank, so quote them to preserve the record.
    line_text = regexp_replace("line_text", r"^(?! *\z)[\x00-\x20\uFEFF]++\z", '"$0"')
    parts_df = lookup_join(lines_df, file_stats_df, FILE_KEY_COLUMNS).select(
        "folder",
        url_encode("file_name").alias(PARTS_FOLDER),
        explode(part_ids).alias("part"),
        "line_id",
        line_text.alias("line_text"),
    )

    def write_folder(folder: str) -> None:
        (
            parts_df.filter(col("folder") == folder)
            .repartition(PARTS_FOLDER, "part")
            .sortWithinPartitions(PARTS_FOLDER, "part", "line_id")
            .drop("folder", "line_id")
            .write.mode("append")
            .partitionBy(PARTS_FOLDER, "part")
            .text(f"{landing_root}/{folder}")
        )

    run_in_parallel(spark, (partial(write_folder, folder) for folder in folders))


def _find_source_locations(
    spark: SparkSession, landing_root: str, name: str
) -> list[Location]:
    root = Location(spark, landing_root)
    return [
        location
        for location in (root / name, root / f"{name}.csv")
        if location.exists()
    ]


def _delivery_name(spark: SparkSession, path: str, full_paths: bool = False) -> Column:
    """Return each row's delivery path, relative to ``path`` unless ``full_paths`` is set."""
    folder = Location(spark, path).escaped_folder
    file_path = substring_index("_metadata.file_path", folder, -1)
    file_path = concat(lit(folder if full_paths else "/"), file_path)
    marker = f"/{PARTS_FOLDER}="
    # A multipart name is encoded three times: by unpack_lines, as a partition value and as a URI.
    encoded_name = substring_index(substring_index(file_path, marker, -1), "/", 1)
    multipart_name = when(
        file_path.contains(marker), url_decode(url_decode(url_decode(encoded_name)))
    )
    base_path = url_decode(
        replace(substring_index(file_path, marker, 1), lit("+"), lit("%2B"))
    )
    delivery_path = concat_ws("/", base_path, multipart_name)
    return delivery_path if full_paths else substr(delivery_path, lit(2))


def _is_non_blank() -> Column:
    return trim("line_text") != ""


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the position (``place``) and fields (``names``) of each file's first non-blank line."""
    first_line = F.min(struct("place", "line_text")).alias("first")
    header_without_bom = regexp_replace("first.line_text", r"^\uFEFF", "")
    header_fields = split_fields(header_without_bom).alias("names")
    first_lines_df = (
        lines_df.filter(_is_non_blank()).groupBy(FILE_KEY_COLUMNS).agg(first_line)
    )
    return materialize(
        first_lines_df.select(*FILE_KEY_COLUMNS, "first.place", header_fields)
    )


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema("line_text string")
    return _strip_line_endings(
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def _read_lines_after_header(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines, using the CSV reader to skip each file's header.

    Disabling quoting and setting an unused separator prevents it from splitting lines into fields.
    """
    reader = spark.read.schema("line_text string").options(
        **CSV_OPTIONS, recursiveFileLookup=True
    )
    return _strip_line_endings(
        reader.csv(path, sep=_UNUSED_SEPARATOR, quote="", lineSep="\n")
    )


def _strip_line_endings(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))
