"""Edge-case tests for document operators and pipeline stages: nulls, duplicates, empty tables and extra columns."""

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from swathbook.llm import pii
from swathbook.llm.decontamination import flag_contamination
from swathbook.llm.line_dedup import remove_repeated_lines
from swathbook.llm.piece_codec import encode
from swathbook.llm.piece_model import load_model
from swathbook.llm.pii.examples import generate_training_examples
from swathbook.llm.queries import train_moderation_chain, read_table
from swathbook.llm.simhash import cluster_near_duplicates
from swathbook.llm.substring_dedup import remove_repeated_passages
from swathbook.llm.token_counts import count_tokens
from swathbook.llm.toxicity import score_toxicity
from tests.llm.corpora import make_documents

OPERATORS = {
    "encode": lambda spark, docs, folder: encode(docs, load_model()),
    "count": lambda spark, docs, folder: count_tokens(docs, load_model()),
    "lines": lambda spark, docs, folder: remove_repeated_lines(docs),
    "passages": lambda spark, docs, folder: remove_repeated_passages(docs),
    "simhash": lambda spark, docs, folder: cluster_near_duplicates(docs),
    "leaks": lambda spark, docs, folder: flag_contamination(
        docs, read_table(spark, folder, "benchmark")
    ),
    "pii": lambda spark, docs, folder: pii.redact(
        docs, pii.train_span_model(generate_training_examples(spark, 300))
    ),
    "toxicity": lambda spark, docs, folder: score_toxicity(
        docs, train_moderation_chain(docs, read_table(spark, folder, "labels"))
    ),
}
EDGE_CASE_ROWS = [
    (None, None),
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (3, "the same id"),
]
INTERNAL_COLUMN_NAMES = "row salt salts doc_order text_hash ranges first copy reference parsed spans scores counts a.b".split()
OUTPUT_COLUMN_NAMES = "N_TOKENS n_removed Fingerprint matches pii_spans toxic".split()


def with_columns(docs, columns):
    return docs.select(
        "*",
        lit(None).cast("long").alias("n_chars"),
        *(lit("kept").alias(name) for name in columns)
    )


@pytest.mark.parametrize("name", ["encode", "passages", "leaks"])
def test_operators_tolerate_invalid_utf8(spark, sample_folder, name):
    # Two synthetic texts that share a prefix and end in an invalid UTF-8 byte.
    text = concat(
        lit("word " * 13), col("id").cast("string"), lit(b"\xff").cast("string")
    )
    docs = spark.range(2).select(col("id").alias("doc_id"), text.alias("text"))
    assert len(OPERATORS[name](spark, docs, sample_folder).collect()) == 2


@pytest.mark.parametrize("name, step", [*OPERATORS.items(), *corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, sample_folder, name, step):
    assert (
        step(
            spark, with_columns(make_documents(spark, []), []), sample_folder
        ).collect()
        == []
    )
