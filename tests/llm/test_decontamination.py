import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swathbook.llm.decontamination import min_substring_edit_distance
from swathbook.llm.queries import benchmark_contamination
from tests.builders import make_df

ITEMS_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = "Which river runs through the capital of the old kingdom?"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


@settings(deadline=None, max_examples=300, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )
