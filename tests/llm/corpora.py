"""Helpers for building small synthetic text corpora."""

import random
import re

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def make_documents(spark, texts):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = ["ba", "do", "fi", "gu", "ké", "lo", "mi", "nu", "pa", "ri", "so", "tü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_ranges(positions):
    """Merge consecutive positions into half-open ranges."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def sort_rows(rows):
    return sorted(rows, key=repr)
