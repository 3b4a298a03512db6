import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ratelens.llm.suffix_groups import lyndon_groups, suffix_order


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffixes_are_in_order(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_order(np.array(symbols)).tolist() == expected


@given(st.lists(st.integers(1, 3), max_size=30))
def test_groups_share_their_longest_lyndon_prefix(symbols):
    symbols = [*symbols, 0]

    def longest_lyndon_prefix(start):
        ends = range(len(symbols), start, -1)
        words = (symbols[start:end] for end in ends)
        return next(tuple(w) for w in words if all(w < w[i:] for i in range(1, len(w))))

    prefixes = [longest_lyndon_prefix(i) for i in range(len(symbols))]
    group, _ = lyndon_groups(np.array(symbols))
    assert len(set(group)) == len(set(prefixes)) == len(set(zip(group, prefixes, strict=True)))


def test_one_symbol_repeated():
    assert suffix_order(np.array([1] * 5000 + [0])).tolist() == list(range(5000, -1, -1))
