"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from swathbook.llm import pii
from swathbook.llm.pii.boosting import fit_trees, predict, predict_probability
from swathbook.llm.pii.examples import generate_training_examples
from swathbook.llm.queries import pii_spans
from tests.builders import make_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, match.start(), match.end()


def get_certain_spans(row):
    return sorted(
        (span["kind"], span["start"], span["end"])
        for span in row["pii_spans"]
        if span["certain"]
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_span_model(generate_training_examples(spark))


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 40, (500, 3))
    labels = (features[:, 0] > 10) & (features[:, 1] < 20) | (features[:, 2] > 28)
    forest = fit_trees(features[:400], labels[:400])
    expected = predict(forest, features[400:])
    assert ((expected > 0.5) == labels[400:]).mean() >= 0.97
    df = make_df(
        spark, "features array<int>", [(row,) for row in features[400:].tolist()]
    )
    assert [
        row[0]
        for row in df.select(predict_probability(forest, col("features"))).collect()
    ] == pytest.approx(expected)


def test_calibration_returns_lowest_threshold_meeting_target_precision():
    scores = np.array([0.55, 0.605, 0.7, 0.9])
    labels = np.array([True, False, True, True])
    assert [
        pii.calibrate_threshold(scores, labels, precision) for precision in (0.75, 0.9)
    ] == [0.5, 0.61]
    assert pii.calibrate_threshold(scores, ~labels, 0.9) == math.inf


def test_training_raises_without_candidates(spark):
    with pytest.raises(ValueError, match="no candidate"):
        pii.train_span_model(generate_training_examples(spark, 0))
