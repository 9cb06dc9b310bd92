"""Compare every fully deterministic query with its reference SQL."""

import pyarrow.parquet as pq
import pytest

from ledgerloom.operators.ordered import SLICE_ROWS_CONF_KEY
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.queries.sql import build_sql_query, find_sql_files
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERY_NAMES_WITH_SQL = [name for name in QUERIES if name in find_sql_files()]


@pytest.fixture(autouse=True)
def demanding_session(configure):
    """Split groups into slices as on a large cluster, and use a time zone with DST transitions."""
    configure(
        {SLICE_ROWS_CONF_KEY: 25, "spark.sql.session.timeZone": "America/New_York"}
    )


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_reference_sql(spark, extracts, name):
    assert_matches_sql(QUERIES[name](spark, extracts), build_sql_query(name), extracts)


@pytest.mark.parametrize(
    "name", ["bronze_ingest_run", "landing_to_gold_run", "overwrite_replace_schema"]
)
def test_loads_handle_empty_landing_zone(spark, extracts, tmp_path, name):
    empty_table = pq.read_schema(f"{extracts}/landing_lines.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "landing_lines.parquet")
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), build_sql_query(name), str(tmp_path)
    )
