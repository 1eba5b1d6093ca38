"""Ranges of seen ids. All ids here are made up."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from tickstream.streaming.dedupe import  unseen, with_ids


@given(st.lists(st.lists(st.integers(-40, 40))))
def test_ranges_are_a_set_of_ids(batches):
    seen, firsts, lasts = set(), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        ids = np.array(sorted(set(batch)), np.int64)
        fresh = unseen(ids, firsts, lasts)
        assert ids[fresh].tolist() == sorted(set(batch) - seen)
        seen |= set(batch)
        if fresh.any():
            firsts, lasts = with_ids(ids[fresh], firsts, lasts)
        assert {i for a, b in zip(firsts, lasts, strict=True) for i in range(a, b + 1)} == seen
        assert len(firsts) == sum(i - 1 not in seen for i in seen)
