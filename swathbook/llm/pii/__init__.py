"""Finding and redacting e-mail addresses, IP addresses, card numbers and telephone numbers.

Strict and loose generators propose overlapping spans. Those whose format is proof are always taken. Boosted trees
judge the others by format and context, against thresholds that are calibrated on held-out examples. On the corpus,
all of this is one projection of built-in expressions.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    encode,
    exists,
    explode,
    get,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from swathbook.llm.frames import let, pack_rows, unpack_rows
from swathbook.llm.pii.boosting import Tree, fit_trees, predict, predict_probability
from swathbook.llm.pii.candidates import (
    PII_KINDS,
    find_candidate_spans,
    features,
    prefix_scan,
)


@dataclass(frozen=True)
class SpanModel:
    """Trees that score a candidate, and by kind the least score at which it is redacted."""

    forest: list[Tree]
    thresholds: dict[str, float]


def train_span_model(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a model to rows of ``text`` and their true ``spans`` (``kind``, ``start``, ``end``; null for none).

    A candidate is right if it lies within a true span of its kind. At most ``max_candidates``, drawn by the hash of
    their text, are fitted in memory. A third of the texts is held out to set each kind's threshold: the lowest score,
    from one half, at which the redactions there have the given ``precision``. A kind that never gets there is redacted
    only where its format is proof. Texts without any candidate cannot train a model, and are refused.
    """

    def holds(span: Column) -> Column:
        return (col("candidate.kind") == span["kind"]) & _covers(span, col("candidate"))

    proposed = annotated.select(
        "text", "spans", explode(find_candidate_spans(col("text"))).alias("candidate")
    )
    sample = proposed.select(
        xxhash64("text").alias("draw"),
        "candidate.kind",
        "candidate.certain",
        coalesce(exists("spans", holds), lit(False)).alias("label"),
        features(col("candidate")).alias("features"),
    )
    rows = sample.orderBy(*sample.columns).limit(max_candidates).collect()
    if not rows:
        raise ValueError("the annotated texts hold no candidate spans")
    draws, kinds, certain, labels, described = map(np.array, zip(*rows))

    held_out = draws % 3 == 0
    forest = fit_trees(described[~held_out], labels[~held_out])
    scores = predict(forest, described)
    judged = {kind: held_out & ~certain & (kinds == kind) for kind in PII_KINDS}
    return SpanModel(
        forest,
        {
            kind: calibrate_threshold(scores[own], labels[own], precision)
            for kind, own in judged.items()
        },
    )


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest threshold, in hundredths from one half, above which that share of the labels is true."""
    for threshold in np.arange(50, 100) / 100:
        taken = labels[scores >= threshold]
        if len(taken) and taken.mean() >= precision:
            return float(threshold)
    return inf


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the ``pii_spans`` of each text, and the ``redacted_text`` in which they read ``[EMAIL]``, ``[IP]`` and so on.

    A span has ``start`` and ``end`` (code points from 0, without the end), ``kind``, ``score``, and whether it is
    ``certain``: an e-mail address, an IPv4 address with parts up to 255, a run of 16 to 19 digits that passes Luhn's
    check, or a number of 8 to 15 digits after a plus. Certain spans are all kept, even if they overlap; one that the
    model adds is left out if another covers it. Spans come by start, and overlapping ones are replaced as one.

    A null text has no spans and stays null. Nothing is shuffled, so repeated rows and null ids need no care.
    """
    thresholds = create_map(
        *(lit(part) for entry in model.thresholds.items() for part in entry)
    )

    def scored(candidate: Column) -> Column:
        score = let(
            features(candidate),
            lambda described: predict_probability(model.forest, described),
        )
        own = (
            candidate[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return struct(*own, score.alias("score"))

    def is_taken(span: Column) -> Column:
        return span["certain"] | (span["score"] >= thresholds[span["kind"]])

    taken = F.filter(transform(find_candidate_spans(col("text")), scored), is_taken)
    # A generator's output is computed once, however often later steps use it.
    found = pack_rows(docs, spans=explode(array(_drop_covered_spans(taken))))
    spans, text = col("spans"), col("row.text")
    redacted = when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(text)
    return unpack_rows(found, pii_spans=spans, redacted_text=redacted)


def _covers(outer: Column, inner: Column) -> Column:
    return (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])


def _max_preceding_ends(spans: Column) -> Column:
    """For each span, and then for the end of the text, the furthest end of the spans before it."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _drop_covered_spans(spans: Column) -> Column:
    """Spans by start, longest first, less the uncertain ones that an earlier one covers."""

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["score"],
            span.alias("span"),
        )

    def uncovered(ordered: Column) -> Column:
        def keep(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, at: span["certain"] | (span["end"] > get(reach, at)),
            )

        return let(_max_preceding_ends(ordered), keep)

    return let(sort_array(transform(spans, sort_key))["span"], uncovered)


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text is cut as UTF-32, where a code point's place is known without counting up to it.

    Each piece gets a byte order mark, or else decoding would swallow one that belongs to the text.
    """

    def rewritten(wide: Column, reach: Column) -> Column:
        def gap_and_label(start: Column, at: Column) -> Column:
            span = get(spans, at)
            size = coalesce(4 * (span["start"] - start), length(wide))
            gap = decode(
                concat(lit(BOM_UTF32_BE), substring(wide, 4 * start + 1, size)),
                "UTF-32",
            )
            return when(
                size >= 0,
                concat_ws("", gap, concat(lit("["), upper(span["kind"]), lit("]"))),
            )

        return array_join(transform(reach, gap_and_label), "")

    return let(
        encode(text, "UTF-32"),
        lambda wide: let(
            _max_preceding_ends(spans), lambda reach: rewritten(wide, reach)
        ),
    )
