"""End-to-end pipeline tests on synthetic documents that exercise every stage."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ledgerloom.llm.corpus import Corpus
from ledgerloom.sources.scratch import materialize
from tests.llm.prose import replace_random_words, generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
        "row": pa.string(),
        "n_lines": pa.string(),
    }
)


def write_corpus(data_dir: Path, rows: list[tuple], benchmark_text: str) -> str:
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, None, "a", "b", "c"))) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, rng):
    benchmark_text = generate_text(rng, 15)
    footer = generate_text(rng, 60)
    languages = ["north", "south"] * 10
    texts = [generate_text(rng, 200, language) for language in languages]
    rows = [(n, f"{texts[n]}\n{footer}", languages[n], "site") for n in range(20)]
    rows += [(20, None, "north", "site"), (21, "1 + 2", None, None), rows[5]]
    # A near duplicate of the first document, but only after that document's footer is stripped.
    rows += [(22, replace_random_words(rng, texts[0], 1), "north", "other")]
    rows += [
        (23, f"{generate_text(rng, 50)} {benchmark_text.upper()}", "north", "other")
    ]
    rows += [(24, generate_text(rng, 50_000, "south"), None, None)]
    data_dir = write_corpus(tmp_path, rows, benchmark_text)

    docs_df = Corpus(spark, data_dir).documents()
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.orderBy("doc_id").collect())
    identified, stripped, deduplicated, decontaminated, mixed = results

    def validate_and_get_ids(stage_rows: list) -> list[int]:
        assert all(
            row.__fields__ == DOCUMENTS_SCHEMA.names and row[5:] == ("a", "b", "c")
            for row in stage_rows
        )
        return [row.doc_id for row in stage_rows]

    assert (
        validate_and_get_ids(identified)
        == validate_and_get_ids(stripped)
        == sorted([*range(20), 5, 22, 23, 24])
    )
    assert identified[-1].lang == "south"
    assert (stripped[0].text, stripped[0].n_chars) == (texts[0], len(texts[0]))
    assert validate_and_get_ids(deduplicated) == [*range(20), 23, 24]
    assert validate_and_get_ids(decontaminated) == [*range(20), 24]
    assert sum(row.n_taken for row in mixed) == 20 * 200 + 50_000
    assert [row.epoch for row in mixed].count(1) == 20


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "an item")).collect()
        == []
    )
