"""Test that fast-path token counts exactly match those of the tokenizer library."""

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from rolodisc.llm import jobs
from rolodisc.llm.token_counts import (
    SPACE_MARKER,
    SentencePieceCounter,
    TokenizerFileCounter,
    count_tokens,
)
from tests.support import assert_rows

FRAGMENTS = [
    *f"   {SPACE_MARKER}\n\r\t.7é中😀ﬁ\x00",
    " " * 17,
    "the",
    "ing",
    "<s>",
    "<unk>",
    "<0x41>",
]
ADDED_TOKENS = ["<|endoftext|>", "<|StartOfText|>", "<|endof"]


@pytest.fixture(scope="module")
def counter(piece_model_path):
    return SentencePieceCounter.prove(piece_model_path)


@search(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_sentencepiece_counts_match_encoded_lengths(counter, texts):
    assert [row[0] for row in counter.count(texts)] == list(
        map(len, counter.model.encode(texts))
    )


def test_single_token_words_are_counted_without_model(counter):
    counter_without_model = SentencePieceCounter(None, counter.whole_words)
    assert list(counter_without_model.count(["the cat sat on the mat", ""])) == [
        (6, 6, 6),
        (0, 0, 0),
    ]


def test_counts_match_encoded_lengths_for_entire_vocabulary(counter):
    pieces = counter.model.id_to_piece(list(range(counter.model.get_piece_size())))
    texts = [f"a{piece} {piece}" for piece in pieces]
    assert [row[0] for row in counter.count(texts)] == list(
        map(len, counter.model.encode(texts))
    )


def test_token_counts_job_matches_sentencepiece(
    spark, generated_dir, generated, counter
):
    counts = map(len, counter.model.encode([row["text"] for row in generated]))
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row, count in zip(generated, counts)
    ]
    result_df = jobs.document_token_counts(spark, generated_dir)
    assert_rows(
        result_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_file(request):
    return jobs.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def file_counter(tokenizer_file):
    return TokenizerFileCounter.prove(tokenizer_file)


def encoded_lengths(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@search(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + ADDED_TOKENS)).map("".join) | st.text()
    )
)
def test_tokenizer_file_counts_match_encoded_lengths(file_counter, texts):
    counts = [row[0] for row in file_counter.count(texts)]
    assert counts == encoded_lengths(file_counter.tokenizer, texts)


def test_tokenizer_file_counts_common_words_as_single_tokens(file_counter):
    assert list(file_counter.count(["the cat sat on the mat", ""])) == [
        (6, 6, 6),
        (0, 0, 0),
    ]


def test_count_tokens_supports_tokenizer_file(documents, tokenizer_file, file_counter):
    texts = [
        None,
        "",
        "Twice.",
        "Twice.",
        "one<|endoftext|>two",
        "unheard-of wörds " * 20_000,
    ]
    counts_df = count_tokens(documents(texts), tokenizer_file).select(
        "doc_id", "n_tokens"
    )
    assert_rows(
        counts_df, list(enumerate(encoded_lengths(file_counter.tokenizer, texts)))
    )
