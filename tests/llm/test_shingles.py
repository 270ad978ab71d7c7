"""Test shingle sets and overlap sizes against a reference built on Python sets."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import shingles
from tests.llm.made_up import apply_word_edits, generate_text, split_words

TEXTS = st.text("abAÉé\x00 \t\n\x0b ", max_size=30)


def reference_overlap(left_text, right_text, width):
    def build_shingle_set(text):
        words = split_words(text.encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    left_shingles = build_shingle_set(left_text)
    right_shingles = build_shingle_set(right_text)
    return len(left_shingles & right_shingles), len(left_shingles | right_shingles)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=6), st.integers(1, 5))
def test_set_and_overlap_sizes_match_reference_for_short_texts(pairs, width):
    left_texts, right_texts = map(pa.array, zip(*pairs))
    expected = [reference_overlap(*pair, width) for pair in pairs]
    assert (
        list(zip(*shingles.overlap_sizes(left_texts, right_texts, width))) == expected
    )
    sizes = shingles.hashed_sets(left_texts, width).value_lengths().to_pylist()
    assert sizes == [reference_overlap(text, "", width)[1] for text, _ in pairs]


def test_long_texts_spanning_multiple_chunks():
    long_text = generate_text(1, 50_000)
    pairs = [
        (long_text, apply_word_edits(long_text, edits, 0)) for edits in (1000, 1400)
    ] + [("", ""), ("a", "A")]
    left_texts, right_texts = map(pa.array, zip(*pairs))
    assert list(zip(*shingles.overlap_sizes(left_texts, right_texts, 5))) == [
        reference_overlap(*p, 5) for p in pairs
    ]
    assert shingles.are_similar(left_texts, right_texts, 5, 80).to_pylist() == [
        True,
        False,
        False,
        True,
    ]
