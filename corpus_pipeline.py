"""Corpus pipeline: toxicity filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from swathbook.llm.decontamination import drop_contaminated
from swathbook.llm.frames import pack_rows, stage_and_free_shuffles, unpack_rows
from swathbook.llm.line_dedup import remove_repeated_lines
from swathbook.llm.piece_codec import encode
from swathbook.llm.piece_model import load_model
from swathbook.llm.queries import train_moderation_chain, read_table
from swathbook.llm.simhash import drop_near_duplicates
from swathbook.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a moderation chain on the labelled documents in ``sf_dir`` and drop the documents it flags as toxic.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    chain = train_moderation_chain(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, chain)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and recompute ``n_chars`` for the modified texts.

    Documents with every line removed are dropped. Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeated_lines(
        pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(
        deduplicated.where("n_removed = 0 OR n_removed < n_lines"),
        text=col("text"),
        n_chars=n_chars,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which are null for a null text."""
    return encode(docs, load_model())


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs
