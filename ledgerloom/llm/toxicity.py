"""Toxicity scoring with a factorization machine over hashed terms.

A text is represented as a set of terms. Each term has a weight and a short latent factor vector,
and each pair of terms in a text adds the dot product of their vectors to its log-odds. This lets
the model learn that a word is abusive only when it co-occurs with the name of a group, which a
linear model cannot express. The pairwise sum takes time linear in the term count (Rendle, 2010).

Terms are 32-bit hashes of words, which are split on non-alphanumeric ASCII characters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_in_sorted,
    pack_lists,
    segment_ids,
    expand_ranges,
    unpack_lists,
)
from ledgerloom.llm.columns import with_struct_fields
from ledgerloom.llm.texts import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    as_bytes,
    iter_chunks,
    configure_arrow_batch_size,
)
from ledgerloom.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    At most ``max_examples`` labelled documents are sampled by id hash. The vocabulary combines the
    ``telling_terms`` most discriminative terms with the ``common_terms`` terms of highest document
    frequency, which may matter only in pairwise interactions. The model is fitted on the driver,
    using a feature matrix whose size is bounded by these three settings.
    """

    max_examples: int = 20_000
    telling_terms: int = 2000
    common_terms: int = 100
    factors: int = 4
    steps: int = 600
    batch_examples: int = 256
    learning_rate: float = 0.05
    weight_penalty: float = 0.3
    factor_penalty: float = 30.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a ``bias``, plus a weight and ``factors`` column per entry in sorted ``terms``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text as a whole is toxic."""
        text_idx, terms = _extract_terms(texts)
        in_vocabulary, term_idx = find_in_sorted(self.terms, terms)
        return self.forward(text_idx[in_vocabulary], term_idx, len(texts))[0]

    def forward(
        self, text_idx: np.ndarray, term_idx: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, ...]:
        """Compute per-text probabilities and factor sums from (text, term) index pairs."""
        factor_sums = _sum_by_group(text_idx, self.factors[:, term_idx], num_texts)
        adjusted_weights = self.weights - (self.factors**2).sum(axis=0) / 2
        log_odds = (
            self.bias
            + np.bincount(text_idx, adjusted_weights[term_idx], num_texts)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on ``labels`` (``doc_id``, ``toxic``) and the full ``text`` of ``documents``.

    Labels that are null, have no id or match no document are ignored. Conflicting labels resolve
    to toxic, and duplicate rows count once. With no training examples, every text scores 0.
    """
    examples = materialize(_sample_examples(documents, labels, config.max_examples))
    num_toxic, num_examples = examples.agg(count_if("toxic"), count("*")).first()
    vocabulary = (
        _select_vocabulary(examples, num_toxic, num_examples, config)
        .toArrow()
        .sort_by("term")
    )
    terms = vocabulary["term"].to_numpy()

    @arrow_udf("array<int>")
    def encode_terms(column: pa.Array) -> pa.Array:
        hashes, counts = unpack_lists(pa.chunked_array([column]))
        in_vocabulary, term_idx = find_in_sorted(terms, hashes)
        counts = np.bincount(segment_ids(counts)[in_vocabulary], minlength=len(counts))
        return pack_lists(term_idx.astype(np.int32), counts)

    matrix = examples.select(
        "doc_id", "toxic", encode_terms("terms").alias("terms")
    ).toArrow()
    return _fit(
        terms, vocabulary["evidence"].to_numpy(), matrix.sort_by("doc_id"), config
    )


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity of each row's full ``text``, from 0 to 1.

    Null or empty text is scored from the bias alone. Scores depend only on the text, so duplicate
    rows get equal scores. Empty input returns no rows.
    """
    configure_arrow_batch_size(documents.sparkSession)

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        texts = as_bytes(column)
        return pa.array(
            np.concatenate([model.scores(texts[chunk]) for chunk in iter_chunks(texts)])
        )

    return with_struct_fields(documents, struct(score("text").alias("score")))


def _extract_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash for each distinct term in each text."""
    words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
    pairs = distinct((words.hashes() >> 32 << 31).view(np.int64) | words.text_of)
    return pairs % (1 << 31), pairs >> 31


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return their ``doc_id``, ``toxic`` and ``terms``."""
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @arrow_udf("array<long>")
    def extract_term_hashes(column: pa.Array) -> pa.Array:
        texts, term_lists = as_bytes(column), []
        for chunk in iter_chunks(texts):
            text_idx, terms = _extract_terms(texts[chunk])
            counts = np.bincount(text_idx, minlength=len(texts[chunk]))
            term_lists.append(
                pack_lists(terms[np.argsort(text_idx, kind="stable")], counts)
            )
        return pa.concat_arrays(term_lists)

    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "toxic", extract_term_hashes("text").alias("terms"))
    )


def _select_vocabulary(
    examples: DataFrame, num_toxic: int, num_examples: int, config: TrainingConfig
) -> DataFrame:
    """Return each vocabulary ``term`` with an ``evidence`` score for how discriminative it is.

    The score is the absolute log odds ratio minus two standard errors, floored at zero.
    """
    counts = (
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
        .filter("in_toxic + in_clean > 1")
    )

    def smooth_counts(doc_frequency: Column, class_size: int) -> list[Column]:
        # Smooth both contingency table cells with a pseudocount proportional to the class prior.
        pseudocount = 4 * (class_size + 1) / (num_examples + 2)
        return [doc_frequency + pseudocount, class_size - doc_frequency + pseudocount]

    a, b, c, d = smooth_counts(col("in_toxic"), num_toxic) + smooth_counts(
        col("in_clean"), num_examples - num_toxic
    )
    standard_error = sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    evidence = greatest(F.abs(log(a * d / (b * c))) - 2 * standard_error, lit(0.0))
    scored_terms = materialize(counts.withColumn("evidence", evidence))
    discriminative_terms = scored_terms.filter("evidence > 0").orderBy(
        desc("evidence"), "term"
    )
    common_terms = scored_terms.orderBy(desc(col("in_toxic") + col("in_clean")), "term")
    vocabulary = discriminative_terms.limit(config.telling_terms).union(
        common_terms.limit(config.common_terms)
    )
    return vocabulary.select("term", "evidence").distinct()


def _fit(
    terms: np.ndarray, evidence: np.ndarray, examples: pa.Table, config: TrainingConfig
) -> FactorizationMachine:
    """Minimise log loss with Adam, regularising a term's weight less as its evidence increases.

    Otherwise, the thousands of harmless terms in a long text would outweigh a single insult.
    """
    rng = np.random.default_rng(config.seed)
    num_examples = len(examples)
    is_toxic = examples["toxic"].to_numpy()
    prior_scale = 0.1 + evidence**2
    model = FactorizationMachine(
        terms,
        np.array(
            [
                (
                    np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))
                    if num_examples
                    else -np.inf
                )
            ]
        ),
        np.zeros(len(terms)),
        rng.normal(0, 0.01, (config.factors, len(terms))),
    )
    if not num_examples:
        return model

    flat_term_idx, lengths = unpack_lists(examples["terms"])
    starts = lengths_to_offsets(lengths)
    batch_size = min(config.batch_examples, num_examples)
    parameters = [model.bias, model.weights, model.factors]
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, config.steps + 1):
        batch = rng.choice(num_examples, batch_size, replace=False)
        text_idx = segment_ids(lengths[batch])
        term_idx = flat_term_idx[expand_ranges(starts[batch], lengths[batch])]
        scores, factor_sums = model.forward(text_idx, term_idx, batch_size)
        errors = (scores - is_toxic[batch]) / batch_size
        weight_grad = np.bincount(term_idx, errors[text_idx], len(terms))
        factor_grad = (
            _sum_by_group(term_idx, (factor_sums * errors)[:, text_idx], len(terms))
            - model.factors * weight_grad
        )
        gradients = [
            errors.sum(),
            weight_grad
            + config.weight_penalty / num_examples * model.weights / prior_scale**2,
            factor_grad + config.factor_penalty / num_examples * model.factors,
        ]
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - step / (config.steps + 1))
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the values in each row by group id."""
    return np.array([np.bincount(group_ids, row, num_groups) for row in rows]).reshape(
        len(rows), num_groups
    )
