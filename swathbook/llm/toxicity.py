"""Toxicity scoring with a classifier chain (Read et al., 2011): each model uses earlier probabilities as features."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    element_at,
    first,
    forall,
    isnotnull,
    lit,
    map_from_arrays,
    xxhash64,
)

from swathbook.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    tokenize_words,
    to_utf8_bytes,
    hash_words,
)
from swathbook.llm.frames import pack_rows, make_text_udf, unpack_rows
from swathbook.llm.linear import Examples, LinearModel, fit_linear

# Word prefixes of these byte lengths are features too, so that a model learns a stem from some of its inflections.
STEM_BYTES = (4, 6)
# A long text contains almost any stem somewhere, so terms that reach this relative frequency get a separate feature.
FREQUENT_TERM_RATIO = 0.01

_NUM_STYLE_FEATURES = 4
_UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in execution order. The last category gives the overall toxicity score."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a row of category probabilities for each text; all zeros for a text without words."""
        examples = extract_text_features(texts)
        for model in self.models:
            examples = examples.with_number(model.predict(examples))
        return examples.numbers[:, _NUM_STYLE_FEATURES:] * (examples.sizes > 0)[:, None]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 4,
    max_examples: int = 20_000,
    max_features: int = 12_000_000,
) -> ClassifierChain:
    """Fit a chain to documents and their ``labels``: a ``doc_id`` and one 0/1 column per category.

    Later models are trained on the out-of-fold probabilities of earlier ones, so their weights reflect performance
    on unseen text. Texts are deduplicated, so copies cannot leak across folds.

    Training runs in memory on a hash-based sample: at most ``max_examples`` whole documents with at most
    ``max_features`` features (four bytes each) in total. Rows with a null id, text or label are ignored, and
    conflicting labels resolve to positive. A category without positive examples is never predicted.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    sample = _sample_labelled_docs(
        docs, labels, categories, max_examples
    ).toLocalIterator()
    examples, targets = _collect_training_data(
        islice(sample, max_examples), len(categories), max_features
    )
    fold_ids = np.arange(len(targets)) % num_folds
    models = []
    for target in targets.T:
        models.append(fit_linear(examples, target))
        if len(models) < len(categories):
            examples = examples.with_number(
                predict_out_of_fold(examples, target, fold_ids)
            )
    return ClassifierChain(tuple(categories), tuple(models))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``category_scores`` (a map), ``toxicity`` (the last category's score) and ``toxic`` (above ``threshold``).

    Texts are scored in full, without a shuffle. A null text, or one without words, scores zero.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return _matrix_to_list_array(chain.predict(texts))

    toxicity = element_at("scores", -1)
    return unpack_rows(
        pack_rows(docs, scores=make_text_udf(score_batch, "array<double>")("text")),
        category_scores=map_from_arrays(lit(list(chain.categories)), "scores"),
        toxicity=toxicity,
        toxic=toxicity > threshold,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic and return the rest unchanged."""
    return unpack_rows(
        score_toxicity(pack_rows(docs, text=col("text")), chain, threshold).where(
            ~col("toxic")
        )
    )


def predict_out_of_fold(
    examples: Examples, target: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        probabilities[held_out] = fit_linear(
            examples.where(~held_out), target[~held_out]
        ).predict(examples.where(held_out))
    return probabilities


def extract_text_features(texts: pa.Array) -> Examples:
    """Extract hashed terms and style features: log length, type-token ratio, letter ratio and uppercase ratio."""
    term_hashes, style_features = [], []
    for text, words in zip(to_utf8_bytes(texts), tokenize_words(texts)):
        term_hashes.append(
            np.sort(hash_words([_extract_terms(words)]).astype(np.uint32))
        )
        type_token_ratio = len(set(words)) / max(1, len(words))
        size = max(1, len(text))
        num_letters = len(b"".join(words))
        num_uppercase = len(text) - len(text.translate(None, _UPPERCASE_BYTES))
        style_features.append(
            (np.log(size), type_token_ratio, num_letters / size, num_uppercase / size)
        )
    return Examples(
        np.concatenate(term_hashes),
        np.array([len(hashes) for hashes in term_hashes]),
        np.array(style_features),
    )


def _extract_terms(words: list[bytes]) -> list[bytes]:
    """Return the distinct words and stems, plus the frequent ones marked by a trailing space, which no word has."""
    counts = Counter(words)
    for length in STEM_BYTES:
        counts.update([word[:length] for word in words if len(word) > length])
    min_count = max(2, FREQUENT_TERM_RATIO * len(words))
    return [
        *counts,
        *(term + b" " for term, count in counts.items() if count >= min_count),
    ]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], size: int
) -> DataFrame:
    """Sample ``size`` ids and return features and ``targets`` for their distinct texts, in deterministic hash order."""
    flags = [F.max(labels[name].cast("int")) > 0 for name in categories]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(array(*flags).alias("targets"))
        .where(forall("targets", isnotnull))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(size)
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        term_hashes, sizes, style_features = extract_text_features(texts)
        columns = [
            binary_array(sizes_to_offsets(sizes) * term_hashes.itemsize, term_hashes),
            _matrix_to_list_array(style_features),
        ]
        return pa.StructArray.from_arrays(
            [columns[0].cast(pa.binary()), columns[1]], ["present", "numbers"]
        )

    texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    features = make_text_udf(featurize_batch, "present binary, numbers array<double>")(
        "text"
    )
    sample = texts.select(
        xxhash64("text").alias("draw"), "targets", features.alias("features")
    )
    merged_targets = array(*(F.max(col("targets")[i]) for i in range(len(categories))))
    deduplicated = sample.groupBy("draw").agg(
        first("features").alias("features"), merged_targets.alias("targets")
    )
    return deduplicated.orderBy("draw").select("features.*", "targets")


def _collect_training_data(
    sample: Iterable[Row], num_categories: int, max_features: int
) -> tuple[Examples, np.ndarray]:
    """Collect examples and targets from the sample, skipping rows that would take the total over ``max_features``."""
    term_hashes = bytearray()
    sizes = []
    style_features = []
    targets = []
    for row in sample:
        if len(term_hashes) + len(row.present) <= 4 * max_features:
            term_hashes += row.present
            sizes.append(len(row.present) // 4)
            style_features.append(row.numbers)
            targets.append(row.targets)
    style_features = np.reshape(style_features, (-1, _NUM_STYLE_FEATURES))
    examples = Examples(
        np.frombuffer(term_hashes, np.uint32), np.array(sizes, int), style_features
    )
    return examples, np.array(targets, bool).reshape(-1, num_categories)
