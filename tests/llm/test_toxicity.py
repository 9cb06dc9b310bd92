"""Test toxicity model accuracy on held-out texts. The abusive texts are synthetic."""

import numpy as np
import pytest

from ledgerloom.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.llm.prose import generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def test_learns_term_interactions_where_linear_model_fails(documents, frame, rng):
    # Each word is as common in toxic texts as in clean ones.
    pair_labels = {
        "martians vermin": 1,
        "gardens vermin": 0,
        "martians welcome": 0,
        "gardens welcome": 1,
    }
    cases = [
        (f"{generate_text(rng, 5)} {pair} {generate_text(rng, 5)}", pair_labels[pair])
        for pair in [*pair_labels] * 400
    ]
    texts, labels = zip(*cases, strict=True)

    def evaluate_accuracy(config: TrainingConfig) -> float:
        labels_df = frame(LABEL_SCHEMA, *enumerate(labels[:1200]))
        model = train_toxicity_model(documents(texts), labels_df, config)
        scores = model.scores([text.encode() for text in texts[1200:]])
        return np.mean((scores > 0.5) == labels[1200:])

    assert evaluate_accuracy(TrainingConfig()) > 0.97
    assert evaluate_accuracy(TrainingConfig(factors=0)) < 0.8


def test_scores_full_text_and_handles_edge_case_rows(frame, rng):
    texts = [
        generate_text(rng, rng.randint(5, 200)) + " Dolt!" * (doc_id % 5 == 0)
        for doc_id in range(500)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "dolt"), (600, None)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    labels += [(0, 0), (1, None), (None, 1), (600, 0), (999, 1)]
    model = train_toxicity_model(
        frame("doc_id long, text string", *rows),
        frame(LABEL_SCHEMA, *labels),
        TrainingConfig(max_examples=400),
    )
    long_text = generate_text(rng, 300_000)
    cases = [
        (None, 0),
        ("", 0),
        (long_text, 0),
        (f"{long_text} dolt", 1),
        ("DOLT", 1),
        ("DOLT", 1),
    ]
    rows = frame(
        "text string, toxic int, score string", *((*case, "old") for case in cases)
    )
    scored = score_toxicity(rows, model).collect()
    assert [row.score >= 0.3 for row in scored] == [row.toxic for row in scored]
    assert len(scored) == 6 and scored[0].score == scored[1].score
    assert all(0 <= row.score <= 1 for row in scored)


@pytest.mark.parametrize(
    "toxic, low, high", [([], 0, 0), ([0] * 9, 0, 0.2), ([1] * 9, 0.8, 1)]
)
def test_trains_with_no_labels_or_single_class(documents, frame, toxic, low, high):
    model = train_toxicity_model(
        documents(["some words"] * 9), frame(LABEL_SCHEMA, *enumerate(toxic))
    )
    assert (
        low <= score_toxicity(documents(["other words"]), model).first().score <= high
    )
    assert score_toxicity(documents([]), model).collect() == []
