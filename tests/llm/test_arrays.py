"""Test the bit-packed row sort against Python's built-in sort."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from trailflow.llm.arrays import sort_rows

values = st.sampled_from([0, 1, 2, 2**30, 2**30 + 1, 2**62])


@given(st.lists(st.tuples(values, values, values, values), max_size=60))
@settings(database=None, deadline=None, max_examples=300)
def test_sorts_and_groups_rows_of_any_bit_width(rows):
    order, is_first = sort_rows(list(np.array(rows * 2, np.int64).reshape(-1, 4).T))
    sorted_rows = [(rows * 2)[index] for index in order]
    assert sorted_rows == sorted(rows * 2)
    assert [
        row for row, starts_group in zip(sorted_rows, is_first) if starts_group
    ] == sorted(set(rows))
