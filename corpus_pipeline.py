"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last preserve the input columns, including any extra ones. Every stage accepts an empty
DataFrame. See the operators' docstrings for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ledgerloom.llm.boilerplate import strip_boilerplate
from ledgerloom.llm.corpus import TRAINING_MIX, Corpus, with_domain
from ledgerloom.llm.decontamination import decontaminate
from ledgerloom.llm.language_id import (
    identify_languages,
    is_identified,
    train_language_model,
)
from ledgerloom.llm.mixing import mix_documents
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.sources.scratch import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Predict ``lang`` from the text, using a model trained on the documents' language labels.

    A document is dropped if its text is null or has no letters, or if no language both scores best
    and compresses it. Documents with a null ``lang`` are not used for training but are classified.
    """
    predictions_df = identify_languages(
        _wrap_row(docs, "text"), train_language_model(docs)
    )
    identified_df = predictions_df.filter(is_identified())
    return _unwrap_row(identified_df, lang=col("lang_pred"))


def strip_site_boilerplate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``.

    No documents are dropped: null text stays null, and boilerplate-only text becomes empty.
    """
    stripped_df = strip_boilerplate(_wrap_row(docs, "text", "source"), col("source"))
    return _unwrap_row(
        stripped_df, text=col("text"), n_chars=length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle overlap and keep the lowest id in each.

    Documents with no words or no id are all kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram, or all the words, of a benchmark item.

    Rows are evaluated independently, and those with null or empty text are kept.
    """
    return decontaminate(docs, Corpus(spark, sf_dir).benchmark())


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample documents to the target domain, language and source weights.

    Documents with no words are dropped. A null language or source forms its own group. The
    mix columns (``domain``, ``epoch``, etc.) overwrite input columns of the same name.
    """
    return mix_documents(with_domain(docs), TRAINING_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_site_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a struct, to avoid column name clashes."""
    return docs.select(struct("*").alias("row"), *input_cols)


def _unwrap_row(df: DataFrame, **updates) -> DataFrame:
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
