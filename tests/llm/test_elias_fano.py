"""Elias-Fano codes give back any range of the numbers they hold."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carepath.llm.elias_fano import EliasFano


@given(st.lists(st.integers(-2 ** 40, 2 ** 40), max_size=600), st.data())
def test_ranges(numbers, data):
    values = np.sort(np.array(numbers, np.int64))
    coded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    first = data.draw(st.integers(0, len(values)))
    last = data.draw(st.integers(first, len(values)))
    assert coded.select(first, last).tolist() == values[first:last].tolist()


def test_space_and_bounds():
    values = np.arange(0, 10 ** 7, 250)
    coded = EliasFano.of(values)
    assert len(coded.to_bytes()) < 11 * len(values) / 8 and coded[777] == values[777]
    with pytest.raises(IndexError):
        coded.select(0, len(values) + 1)
