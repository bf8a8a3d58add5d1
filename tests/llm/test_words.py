import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbline.llm.tasks import slice_text_batches
from kerbline.llm.words import SPLIT_ON_PUNCTUATION, SPLIT_ON_WHITESPACE, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    word_ngrams,
    spaced_words,
)

TEXT_FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "é",
    "😀",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "-",
    "_",
    "7",
    "\xa0",
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


@settings(deadline=None, database=None)
@given(texts)
@example(EDGE_CASE_TEXTS)
def test_words_match_reference_split_and_map_one_to_one_to_hashes(texts):
    for split_mode, reference_split in (
        (SPLIT_ON_PUNCTUATION, alphanumeric_words),
        (SPLIT_ON_WHITESPACE, spaced_words),
    ):
        words = Words(pa.array(["skipped", *texts], pa.string()).slice(1), split_mode)
        expected = [word for text in texts for word in reference_split(text)]
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        assert [
            words.spelling(i, i + 1).decode() for i in range(len(expected))
        ] == expected
        assert (
            len(set(zip(expected, words.hashes)))
            == len(set(expected))
            == len(set(words.hashes))
        )


@settings(deadline=None, database=None)
@given(texts)
@example(["a b c a b c", "A B", "a  b", "b a", "a b c"])
def test_shingle_set_sizes_and_intersections_match_reference(texts):
    values, offsets = Words(
        pa.array(texts, pa.string()), SPLIT_ON_WHITESPACE
    ).shingle_sets(3)
    hashed = [values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    expected = [set(word_ngrams(spaced_words(text), 3)) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_batch_slicing_does_not_split_texts():
    column = [None, "a" * 25, "", "b" * 4, "c" * 4, "d" * 4, None]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": column})], 10)
    ]
    assert len(slices) == 3 and sum(slices, []) == column
