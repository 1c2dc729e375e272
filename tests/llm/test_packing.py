"""Tests that sequence packing is lossless, preserves document order and minimizes cut cost."""

from itertools import accumulate, combinations, groupby, pairwise
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rolodisc.llm import jobs, packing
from rolodisc.llm.byte_bpe import ByteBpe
from rolodisc.llm.packing import (
    Windows,
    as_sequences,
    choose_cuts,
    pack_documents,
    stored_order,
)
from tests.llm.corpus import generate_text

FRAGMENTS = [
    *"  \n\t\r\xa0\x85\x1c .,'!7éж中😀\x00",
    "a",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode(byte_bpe_path):
    tokenizer = Tokenizer.from_file(byte_bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_bpe(byte_bpe_path):
    return ByteBpe(byte_bpe_path)


def ids_of(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@search(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(byte_bpe, encode, texts):
    token_ids, end_offsets = byte_bpe.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(token_ids, end_offsets)] == [
        *map(encode, texts),
        [],
    ]


def test_character_classes_match_reference_tokenizer(byte_bpe, encode):
    text = "".join(
        f" a{char}'s 1{char}2 ({char}) {char} " for char in map(chr, range(0x600))
    )
    assert byte_bpe.encode([text.encode()])[0].tolist() == encode(text)


def test_rejects_tokenizer_that_normalizes_input():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(jobs.tokenizer_path("word_bpe_49k.json"))


@search(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=10)
)
def test_cut_cost_matches_brute_force_minimum(candidates):
    positions = list(accumulate((gap for gap, _ in candidates), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in candidates)]))

    def compute_cost(cuts):
        fits = all(end - start <= 10 for start, end in pairwise(cuts))
        return (
            sum(10 - (end - start) + penalties[end] for start, end in pairwise(cuts))
            if fits
            else np.inf
        )

    interior_subsets = (
        subset
        for count in range(len(candidates))
        for subset in combinations(positions[1:-1], count)
    )
    cuts = choose_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert compute_cost(cuts) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in interior_subsets
    )


def test_packing_round_trips_documents(
    documents, as_if_large, monkeypatch, byte_bpe_path, encode
):
    monkeypatch.setattr(packing, "MAX_SHARDS", 4)
    texts = [
        *(generate_text(n, words=7 * n) for n in range(30)),
        None,
        "",
        "no stop " * 300,
        "a\n",
        "b.",
    ]
    packed_df = pack_documents(
        documents(texts), byte_bpe_path, 1, Windows(100), run_bytes=2000
    )
    pieces = collect_sorted_pieces(packed_df)
    assert sum(map(ids_of, pieces), []) == sum(
        ([*encode(text), 1] for text in texts), []
    )
    for piece in pieces:
        doc_token_ids = [*encode(texts[piece.doc_id]), 1]
        assert (
            ids_of(piece)
            == doc_token_ids[piece.start : piece.start + piece.length]
            != []
        )
        assert piece.doc_tokens == len(doc_token_ids)

    sequences = {
        row.sequence_id: row for row in as_sequences(packed_df, 7, 100).collect()
    }
    for sequence_id, (*sequence_pieces,) in groupby(
        pieces, lambda piece: piece.sequence_id
    ):
        *offsets, num_tokens = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and num_tokens <= 100
        assert ids_of(sequences[sequence_id]) == sum(
            map(ids_of, sequence_pieces), []
        ) + [7] * (100 - num_tokens)

    repacked_df = pack_documents(
        documents(texts, 1), byte_bpe_path, 1, Windows(100), run_bytes=2000
    )
    assert collect_sorted_pieces(repacked_df) == pieces


def test_cuts_at_sentence_boundaries_and_prefers_document_boundaries(
    documents, byte_bpe_path
):
    sentence = " It is 3.14 or so."
    df = documents([sentence * 4, sentence * 2, sentence * 7])
    pieces = collect_sorted_pieces(pack_documents(df, byte_bpe_path, 1, Windows(44)))
    actual = [(piece.sequence_id, piece.doc_id, piece.length) for piece in pieces]
    assert actual == [(0, 0, 33), (1, 1, 17), (1, 2, 24), (2, 2, 33)]


def test_packing_can_preserve_stored_order(
    spark, documents, tmp_path, as_if_large, byte_bpe_path
):
    sorted_df = documents([generate_text(n, words=n) for n in range(60)]).orderBy(
        "text", "doc_id"
    )
    sorted_df.write.parquet(str(tmp_path / "sorted"))
    stored_df = spark.read.parquet(str(tmp_path / "sorted"))
    packed_df = pack_documents(
        stored_df, byte_bpe_path, 1, order_by=stored_order(), run_bytes=1500
    )
    packed_doc_ids = [
        piece.doc_id for piece in collect_sorted_pieces(packed_df) if piece.start == 0
    ]
    assert packed_doc_ids == [row.doc_id for row in sorted_df.collect()]


def test_job_packs_all_tokens_with_little_padding(
    spark, generated_dir, generated, encode
):
    pieces = jobs.packed_pieces(spark, generated_dir).collect()
    token_ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 1], "<u4") for row in generated
    }
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset + piece.length <= 2048
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
