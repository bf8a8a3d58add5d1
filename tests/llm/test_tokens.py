"""Tests for tokenization, grammar compression, shards and flat token files."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import queries, tokens
from kerbline.llm.grammar import Grammar, compress
from kerbline.llm.separator_scan import count_tokens, list_token_files
from kerbline.llm.shards import read_documents, read_token_range, write_shards
from kerbline.llm.tables import default_vocabulary
from kerbline.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_folder

TOKENIZER = Tokenizer.from_file(default_vocabulary().path)
TEXT_FRAGMENTS = [
    *"as7.'<|é²\x00\x1c\x85\xa0\u2003😀",
    " ",
    " ",
    "\n",
    "\t",
    "'ll",
    "The",
    "<|endoftext|>",
    "longword" * 3,
]


def plain_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=6,
    )
)
@example([*EDGE_CASE_TEXTS, "ends\n\n ", "next"])
def test_cached_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(default_vocabulary(), texts) == list(map(plain_ids, texts))


def test_encoding_is_correct_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 64)
    encoder = tokens._CachingEncoder(TOKENIZER)
    for seed in range(5):
        assert encode_to_lists(encoder, [make_random_text(seed, 500, "ab")]) == [
            plain_ids(make_random_text(seed, 500, "ab"))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = Vocabulary.named("word_bpe_49k.json")
    texts = ["Some  Words, and more.", None]
    assert encode_to_lists(vocabulary, texts) == [
        plain_ids(text, Tokenizer.from_file(vocabulary.path)) for text in texts
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    (ids,) = encode_to_lists(
        replace(default_vocabulary(), specials_as_text=True), ["a <|endoftext|> b"]
    )
    assert (
        TOKENIZER.token_to_id("<|endoftext|>") not in ids
        and TOKENIZER.decode(ids) == "a <|endoftext|> b"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    st.integers(0, 99),
    st.integers(0, 600),
)
def test_grammar_round_trips_any_token_range(pattern, repeats, start, stop):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("pattern", [[5], list(range(100))])
def test_repeated_patterns_compress_to_nested_rules(pattern):
    ids = np.resize(np.array(pattern, np.uint32), 100_000)
    grammar = compress(ids)
    assert len(grammar.to_bytes()) < 1000 and grammar.lengths.max() > 10_000


def test_grammar_rejects_invalid_bytes():
    with pytest.raises(ValueError):
        Grammar.from_bytes(b"PAR1")


def test_sample_documents_round_trip_through_shards(spark):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_shards(spark, data_folder("sf0.001")), expected)


def test_multiple_shards_form_ordered_stream_with_random_access(
    spark, tmp_path, without_adaptive_execution
):
    texts = [
        *EDGE_CASE_TEXTS,
        "!",
        make_random_text(0, 30_000),
        *(make_random_text(seed, 40) for seed in range(80)),
    ]
    rows = [(None, "no id"), (-9, "twin"), (-9, "twin"), *enumerate(texts)]
    write_shards(
        make_corpus(spark, rows[::-1]),
        str(tmp_path),
        default_vocabulary(),
        shard_bytes=1000,
    )
    documents = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    expected = [[*plain_ids(text), 0] for _, text in rows]
    assert [row.doc_id for row in documents] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in documents] == expected
    assert [row.start + row.n_tokens for row in documents] == np.cumsum(
        list(map(len, expected))
    ).tolist()

    stream = sum(expected, [])
    chunks = sorted(
        read_token_range(
            spark, str(tmp_path), len(stream) - 14_000, len(stream) - 5
        ).collect()
    )
    assert (
        len(chunks) > 8
        and sum((chunk.ids for chunk in chunks), []) == stream[-14_000:-5]
    )


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_shards(make_corpus(spark, []), str(tmp_path), default_vocabulary())
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_shards(make_corpus(spark, []), str(tmp_path), default_vocabulary())


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 1000)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    # The content token IDs contain the separator's bytes at different offsets, to catch unaligned matches.
    separator_id = 0x0201
    content_ids = [0x0100, 0x0002]
    doc_lengths_by_file = {
        "a b+%.bin": [1, 1, 5, 7, 40, 2, 1, 13],
        "empty.bin": [],
        "open.bin": [6, 30],
        "endless.bin": [16],
    }
    expected = []
    for name, lengths in doc_lengths_by_file.items():
        is_unterminated = name in ("open.bin", "endless.bin")
        ids = [
            token
            for length in lengths
            for token in [*np.resize(content_ids, length - 1), separator_id]
        ]
        np.array([*ids[:-1], 9] if is_unterminated else ids, f"<u{token_bytes}").tofile(
            tmp_path / name
        )
        for ordinal, length in enumerate(lengths):
            expected.append(
                (
                    name[0],
                    ordinal,
                    sum(lengths[:ordinal]),
                    length,
                    not is_unterminated or ordinal + 1 < len(lengths),
                )
            )
    files = list_token_files(spark, str(tmp_path)).collect()
    files_df = make_corpus(
        spark,
        [*files, *files, (None, 4), ("file:/nowhere", None)],
        "file string, n_bytes long",
    )
    token_counts = count_tokens(
        files_df, separator_id, token_bytes, block_tokens
    ).collect()
    assert_same_rows(
        [(file.rpartition("/")[2][0], *rest) for file, *rest in token_counts], expected
    )


def test_empty_directory_returns_no_rows_and_truncated_file_raises(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 0).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="torn.bin"):
        count_tokens(list_token_files(spark, str(tmp_path)), 0)
