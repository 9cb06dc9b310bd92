"""Fixtures for the training-data operators."""

import random
import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

# Synthetic rows appended to the sample corpus. Omitted columns are null.
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 9001},
        {"doc_id": 9002, "text": "", "lang": "en", "source": "src1"},
        {"doc_id": 9003, "text": " 12\t34\r\n", "lang": "de"},
        *(
            {"doc_id": doc_id, "text": "Short ITEM!", "source": "src0"}
            for doc_id in (9004, 9005, 9006)
        ),
    ],
    "pages": [
        {"page_id": 9001},
        *(
            {"page_id": page_id, "url": "http://a.example/", "html": "é" * 50}
            for page_id in (9002, 9003)
        ),
    ],
    "embeddings": [
        {"vec_id": 9000},
        {"vec_id": 9020, "embedding": [float("nan")] * 64},
        {"vec_id": 9040, "embedding": [0.0] * 64},
        {"vec_id": 9041, "embedding": [None] * 64},
    ],
    "benchmark": [{"item_id": 9001}, {"item_id": 9002, "text": "short item"}],
}


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> str:
    """Copy the smallest sample corpus, adding edge-case rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch) -> None:
    """Fail if a pickled task references a library module that executors would have to import."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_with_check(serializer: CloudPickleSerializer, task: object) -> bytes:
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"ledgerloom\.(?!llm)\w+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_with_check)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def documents(frame) -> Callable[..., DataFrame]:
    """Build a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture
def assert_built_in_only(monkeypatch) -> Callable[[DataFrame], None]:
    """Assert that final and intermediate plans use no Python UDFs, cross or nested loop joins."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args, **options) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    def check_plans(result_df: DataFrame) -> None:
        for df in [*written_dfs, result_df]:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return check_plans
