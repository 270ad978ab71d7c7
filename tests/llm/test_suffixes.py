"""Test suffix arrays and longest common prefix (LCP) arrays against brute-force references."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import suffixes

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abaab" * 3])
).map(b"".join)


def reference_lcp_array(data: bytes, suffix_array) -> list[int]:
    return [0] + [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]


@given(repetitive_bytes.filter(len))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_reference(data):
    symbols = np.frombuffer(data, np.uint8).astype(np.int64)
    suffix_array = suffixes.build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    assert suffixes.build_lcp_array(
        symbols, suffix_array
    ).tolist() == reference_lcp_array(data, suffix_array)


@given(repetitive_bytes, st.integers(1, 60))
@settings(deadline=None, max_examples=300)
def test_bounded_lcp_array_matches_reference_up_to_limit(data, limit):
    suffix_array, bwt = suffixes.burrows_wheeler(np.frombuffer(data, np.uint8), limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = np.minimum(reference_lcp_array(data, suffix_array), limit)
    assert suffixes.build_bounded_lcp_array(bwt, limit).tolist() == expected.tolist()
