"""Queries that apply the corpus operators to a folder of tables, each with the signature ``(spark, folder)``.

The tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Queries that can be expressed
in SQL are followed by an equivalent DuckDB statement over the same table names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from swathbook.llm import piece_codec, pii
from swathbook.llm.decontamination import flag_contamination
from swathbook.llm.line_dedup import remove_repeated_lines
from swathbook.llm.neighbours import find_nearest_neighbours
from swathbook.llm.piece_model import load_model
from swathbook.llm.pii.examples import generate_training_examples
from swathbook.llm.simhash import cluster_near_duplicates
from swathbook.llm.substring_dedup import remove_repeated_passages, split_words
from swathbook.llm.token_counts import count_tokens
from swathbook.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from swathbook.sources.filesystem import literal_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def train_moderation_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain on ``labels``: first ``spam`` (a ``quality`` of 0), then ``toxic``."""
    categories = labels.select(
        "doc_id", coalesce(1 - col("quality"), lit(0)).alias("spam"), "toxic"
    )
    return train_chain(docs, categories, ["spam", "toxic"])


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids, its token count, and whether the ids decode back to the original text."""
    return piece_codec.encode(_read_documents(spark, folder), load_model()).drop("text")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen three-line windows from each document and report which lines were removed."""
    return remove_repeated_lines(_read_documents(spark, folder))


DEDUPLICATED_LINES_SQL = r"""
WITH docs AS (SELECT DISTINCT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, text, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS n FROM docs),
windows AS (
  SELECT *, list(line) OVER (PARTITION BY doc_id, text ORDER BY n ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
  FROM numbered),
judged AS (
  SELECT *, len(three) = 3 AND regexp_matches(array_to_string(three, ''), '[^\x20\x09-\x0D]')
            AND row_number() OVER (PARTITION BY three ORDER BY doc_id NULLS LAST, n) > 1 AS is_repeat
  FROM windows),
covered AS (
  SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id, text ORDER BY n ROWS 2 PRECEDING) AS goes FROM judged),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY doc_id, text ORDER BY n) AS run FROM covered WHERE goes),
cuts AS (
  SELECT doc_id, text, {'start': min(n)::INT, 'end': max(n)::INT + 1} AS cut FROM runs GROUP BY doc_id, text, run),
removed AS (SELECT doc_id, text, list(cut ORDER BY cut) AS removed_lines FROM cuts GROUP BY ALL),
kept AS (
  SELECT doc_id, text, coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT goes), '') AS rest,
         count(*) AS n_lines, count(*) FILTER (goes) AS n_removed
  FROM covered GROUP BY doc_id, text)
SELECT d.doc_id, rest AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(removed_lines, []) AS removed_lines
FROM documents d
LEFT JOIN kept k ON d.doc_id IS NOT DISTINCT FROM k.doc_id AND d.text = k.text
LEFT JOIN removed r ON d.doc_id IS NOT DISTINCT FROM r.doc_id AND d.text = r.text
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's label and probabilities with a chain trained on a sample of the labelled documents."""
    docs = _read_documents(spark, folder)
    scored = score_toxicity(
        docs, train_moderation_chain(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id",
        "toxic",
        "toxicity",
        col("category_scores")["spam"].alias("spam_score"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens and pre-tokens in each document."""
    return count_tokens(_read_documents(spark, folder), load_model()).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and list the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    return flag_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).drop("text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 100 == 0), k=10
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster, linking up to Hamming distance 3."""
    return cluster_near_duplicates(
        _read_documents(spark, folder), shingle_words=3, max_distance=3
    ).drop("text")


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` spans, plus all ``spans`` as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*(_filter_by_kind(spans, kind) for kind in pii.PII_KINDS))
        return array_join(
            transform(
                by_kind, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    redacted = pii.redact(
        _read_documents(spark, folder),
        pii.train_span_model(generate_training_examples(spark)),
    )
    certain_spans = F.filter("pii_spans", lambda span: span["certain"])
    return redacted.select(
        "doc_id",
        *(
            size(_filter_by_kind(certain_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PII_KINDS
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word passages seen in earlier documents, and hash the remaining words."""
    remaining_digest = sha2(concat_ws(" ", split_words("text")), 256)
    deduplicated = remove_repeated_passages(
        _read_documents(spark, folder), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", remaining_digest.alias("kept_sha256")
    )


DEDUPLICATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
numbered AS (
  SELECT doc, doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM docs),
windows AS (
  SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY n ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
  FROM numbered),
judged AS (
  SELECT *, coalesce(n + 12 <= size AND doc_id > min(doc_id) OVER (PARTITION BY run), false) AS is_repeat FROM windows),
covered AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc ORDER BY n ROWS 12 PRECEDING) AS goes FROM judged)
SELECT docs.doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT goes), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc) GROUP BY doc, docs.doc_id
"""
