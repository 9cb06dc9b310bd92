"""Read a text corpus stored as a folder of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, nvl

from ledgerloom.llm.columns import map_lookup
from ledgerloom.llm.mixing import Level, Recipe

# Domain of each curated source. All other sources are web crawls.
DOMAINS = {
    "src1": "reference",
    "src2": "reference",
    "src3": "books",
    "src4": "books",
    "src5": "news",
    "src6": "news",
}
# A mix the same size as the corpus that upweights curated text and lower-resource languages.
TRAINING_MIX = Recipe(
    levels=(
        Level("domain", {"web": 0.55, "reference": 0.2, "books": 0.15, "news": 0.1}),
        Level("lang", {"en": 3.0}),
        Level("source"),
    ),
    max_epochs=2,
)


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic``."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the test items that must be excluded from training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the raw crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def with_domain(documents: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    return documents.withColumn(
        "domain", nvl(map_lookup(col("source"), DOMAINS), lit("web"))
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
