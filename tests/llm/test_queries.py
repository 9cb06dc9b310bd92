"""Test named queries against reference SQL or accuracy targets on a corpus with edge cases."""

import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.__main__ import main
from ledgerloom.llm.corpus import TRAINING_MIX
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.queries.sql import build_sql_query, find_sql_files
from tests.comparison import assert_matches_sql
from tests.llm.test_personal_data import brute_force_pii_spans

QUERIES = discover_queries([queries])
SQL_FOLDERS = [Path(queries.__file__).parent]


def read_column_by_id(data_dir: str | Path, table: str, column: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in find_sql_files(SQL_FOLDERS)]
)
def test_query_matches_reference_sql(spark, corpus, name):
    assert_matches_sql(
        QUERIES[name](spark, corpus), build_sql_query(name, SQL_FOLDERS), corpus
    )


def test_cli_writes_query_result(spark, corpus, tmp_path):
    main(["documents_without_boilerplate", corpus, str(tmp_path / "stripped.parquet")])
    actual = read_column_by_id(tmp_path, "stripped", "source")
    assert actual == read_column_by_id(corpus, "documents", "source")


def test_pii_counts_and_hashes_match_brute_force(spark, corpus):
    texts = read_column_by_id(corpus, "documents", "text")
    rows = queries.personal_data_spans(spark, corpus).collect()
    assert len(rows) == len(texts)
    for row in rows:
        rule_spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in brute_force_pii_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert set(rule_spans) <= set(row.spans.split(","))
        for kind in queries.COUNTED_KINDS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in rule_spans)


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    labels = read_column_by_id(corpus, "documents", "lang")
    rows = queries.document_languages(spark, corpus).collect()
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % row[0]) % 5 == 0 for row in rows
    ]
    eval_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        > 0.95 * len(eval_rows)
        > 20
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "toxic")
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % row[0]) % 4 == 2 for row in rows
    ]
    eval_pairs = [
        (row.predicted, labels[row[0]])
        for row in rows
        if row.held_out and row[0] in labels
    ]
    true_pos, false_neg, false_pos = map(eval_pairs.count, [(1, 1), (0, 1), (1, 0)])
    assert true_pos > 0.85 * (true_pos + false_neg) and true_pos > 0.95 * (
        true_pos + false_pos
    )


def test_training_mix_matches_domain_weights(spark, corpus):
    domain_tokens_df = (
        queries.training_mix(spark, corpus).groupBy("domain").sum("n_taken")
    )
    tokens = dict(domain_tokens_df.collect())
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    texts = read_column_by_id(corpus, "documents", "text").values()
    assert sum(tokens.values()) == sum(
        len((text or "").encode().split()) for text in texts
    )
    assert shares == pytest.approx(TRAINING_MIX.levels[0].weights, abs=0.05)
