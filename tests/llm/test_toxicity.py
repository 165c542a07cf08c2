from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import pmod, xxhash64

from swathbook.llm.linear import Examples, LinearModel, fit_linear
from swathbook.llm.queries import train_moderation_chain, read_table
from swathbook.llm.toxicity import (
    ClassifierChain,
    drop_toxic,
    predict_out_of_fold,
    score_toxicity,
    train_chain,
)
from tests.builders import make_df
from tests.llm.corpora import make_documents, generate_text

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
# Placeholder words for an insult and a threat.
INSULT, THREAT = "zorblat", "quexify"


@pytest.fixture(scope="module")
def labelled(spark):
    flags = [(int(doc_id % 7 == 0), int(doc_id % 11 == 0)) for doc_id in range(400)]
    texts = [
        f"{generate_text(n, 40)} {INSULT * insult} {THREAT * threat}"
        for n, (insult, threat) in enumerate(flags)
    ]
    labels = [
        (doc_id, *doc_flags, max(doc_flags)) for doc_id, doc_flags in enumerate(flags)
    ]
    edge_case_labels = [
        (None, 1, 1, 1),
        (1, None, None, None),
        (7, 0, 0, 0),
        (400, 1, 1, 1),
        (999, 1, 1, 1),
    ]
    return make_documents(spark, [*texts, None, (0, texts[0])]), make_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def chain(labelled):
    return train_chain(*labelled, CATEGORIES)


def test_chain_passes_probability_to_next_model():
    def make_model(dense_weights, bias):
        return LinearModel(
            np.empty(0, np.uint32), np.empty(0), np.array(dense_weights), bias
        )

    classifier = ClassifierChain(
        ("first", "second"),
        (make_model([0, 0, 0, 0], np.log(3)), make_model([0, 0, 0, 0, 4], -3)),
    )
    assert classifier.predict(pa.array(["text"]))[0] == pytest.approx([0.75, 0.5])


def test_out_of_fold_predictions_do_not_leak_labels():
    fold_ids = np.arange(200) % 2
    target = np.arange(200) < 40
    one_feature_per_fold = np.where(target, 1 + fold_ids, 0).astype(np.uint32)
    examples = Examples(one_feature_per_fold, np.ones(200, int), np.zeros((200, 1)))
    assert fit_linear(examples, target).predict(examples)[target].min() > 0.9
    assert predict_out_of_fold(examples, target, fold_ids)[target].max() < 0.2


@pytest.mark.parametrize("bound", [dict(max_examples=3), dict(max_features=200)])
def test_training_sample_respects_size_limits(labelled, bound):
    assert all(
        len(model.features) == 0
        for model in train_chain(*labelled, CATEGORIES, **bound).models
    )


def test_training_is_independent_of_partitioning(labelled, chain):
    retrained = train_chain(*(df.repartition(5) for df in labelled), CATEGORIES)
    assert [model.weights.tolist() for model in retrained.models] == [
        model.weights.tolist() for model in chain.models
    ]


def test_drops_no_documents_without_positive_labels(labelled):
    docs, labels = labelled
    for label_subset in (labels.limit(0), labels.where("toxic = 0")):
        assert (
            drop_toxic(docs, train_chain(docs, label_subset, CATEGORIES)).count()
            == docs.count()
        )


def test_held_out_precision_and_recall(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_held_out = pmod(xxhash64("text"), 4) == 0
    scored_df = score_toxicity(
        docs.where(is_held_out),
        train_moderation_chain(docs.where(~is_held_out), labels),
    )
    eval_df = scored_df.join(
        labels.selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    counts_df = eval_df.selectExpr(
        "count_if(toxic AND truth)", "count_if(toxic)", "count_if(truth)"
    )
    true_positives, predicted_positives, actual_positives = counts_df.first()
    assert (
        true_positives / predicted_positives >= 0.95
        and true_positives / actual_positives >= 0.9
    )
