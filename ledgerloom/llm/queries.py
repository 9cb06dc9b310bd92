"""Queries that run each operator on its full table in a corpus folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from ledgerloom.llm.boilerplate import strip_boilerplate
from ledgerloom.llm.corpus import TRAINING_MIX, Corpus, in_fold, with_domain
from ledgerloom.llm.decontamination import find_leaks
from ledgerloom.llm.language_id import identify_languages, train_language_model
from ledgerloom.llm.mixing import mix_documents
from ledgerloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ledgerloom.llm.personal_data import find_personal_data
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.top_k import BitSlicedIndex, quantise
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerloom.llm.warc import WebArchive
from ledgerloom.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.3
COUNTED_KINDS = ("email", "ip", "card", "phone")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then read each record back by looking up its URL in the index."""
    pages = Corpus(spark, sf_dir).pages()
    archive = WebArchive(spark, scratch_folder(spark))
    archive.write(pages)
    return archive.read(archive.captures(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from every document."""
    stripped = strip_boilerplate(Corpus(spark, sf_dir).documents(), col("source"))
    return stripped.select("doc_id", "source", "n_lines", "n_dropped", "text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    corpus = Corpus(spark, sf_dir)
    held_out = in_fold(2, 4)
    model = train_toxicity_model(corpus.documents(), corpus.labels().filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(corpus.documents(), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix manifest, with one row per document and epoch."""
    return mix_documents(
        with_domain(Corpus(spark, sf_dir).documents()), TRAINING_MIX
    ).select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens", "n_taken"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the four base rules' matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def filter_rule_spans(*kinds: str) -> Column:
        return F.filter(
            "spans", lambda span: (span.found_by == "rule") & span.kind.isin(*kinds)
        )

    return find_personal_data(Corpus(spark, sf_dir).documents()).select(
        "doc_id",
        *(
            size(filter_rule_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_rule_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(array_remove("spans.found_by", "rule")).cast("long").alias("n_by_context"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    return group_near_duplicates(
        Corpus(spark, sf_dir).documents(), SimilarityConfig(3, 85)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ bytes; return removal counts and a digest of the remaining text."""
    return remove_repeated_passages(
        Corpus(spark, sf_dir).documents(), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    documents = Corpus(spark, sf_dir).documents()
    held_out = in_fold(0, 5)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 matches, excluding itself, for each embedding whose id is divisible by 20."""
    embeddings = Corpus(spark, sf_dir).embeddings()
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), scale=64).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return BitSlicedIndex.build(vectors).search(queries, k=20)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams and the items they match."""
    corpus = Corpus(spark, sf_dir)
    return find_leaks(corpus.documents(), corpus.benchmark(), width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
