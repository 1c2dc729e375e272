"""Count BPE tokens while running as few merges as possible.

Merges never cross *pre-token* boundaries, so a text's token count is the sum over its pre-tokens.
Every vocabulary entry is encoded up front to find those that encode to a single token. Pre-tokens
in that set count as one token. Only the remaining pre-tokens are encoded, and each distinct one
only once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from rolodisc.llm.rows import map_texts

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE_RUN = re.compile("  +")
# Normalisers change at least one of these: outer and doubled spaces, a tab, a ligature, a capital.
_NORMALIZATION_PROBE = " A  \t\N{LATIN SMALL LIGATURE FI} "


@dataclass(frozen=True)
class SentencePieceCounter:
    """Token counter for a SentencePiece model.

    The model replaces spaces with a marker and prepends one to the text. If no piece has the marker
    after another character, each pre-token is a word with its leading spaces. ``whole_words`` holds
    the pre-tokens that encode to a single token, with their first marker removed.
    """

    model: SentencePieceProcessor
    whole_words: pa.Array

    @classmethod
    def prove(cls, model_path: str) -> SentencePieceCounter:
        """Load the model, validate that it encodes word by word, and find single-token words."""
        model = SentencePieceProcessor(model_file=model_path)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        preserves_text = model.normalize(
            _NORMALIZATION_PROBE
        ) == SPACE_MARKER + _NORMALIZATION_PROBE.replace(" ", SPACE_MARKER)
        if (
            not preserves_text
            or SPACE_MARKER not in pieces
            or any(SPACE_MARKER in x.lstrip(SPACE_MARKER) for x in pieces)
        ):
            raise ValueError(
                f"{model_path} changes its input or has pieces that span words"
            )
        words = [piece[1:] for piece in pieces if piece.startswith(SPACE_MARKER)]
        encoded = model.encode(words, num_threads=1)
        # A bare marker cannot be passed to the model, but a single character has nothing to merge.
        whole_words = [
            word for word, ids in zip(words, encoded) if len(ids) == 1 or not word
        ]
        return cls(model, pa.array(whole_words, pa.large_string()))

    def count(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Return the token, pre-token and single-token word counts for each text."""
        pre_tokens = pc.split_pattern(
            pa.array(map(_mark_extra_spaces, texts), pa.large_string()), " "
        )
        words = pre_tokens.flatten().dictionary_encode()
        is_whole = np.array(pc.is_in(words.dictionary, self.whole_words))
        to_encode = (
            words.dictionary.filter(~is_whole).to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.ones(len(is_whole), np.int64)
        if to_encode:
            lengths[~is_whole] = list(
                map(len, self.model.encode(to_encode, num_threads=1))
            )

        idx = words.indices.to_numpy()
        offsets = pre_tokens.offsets.to_numpy()
        sums = [
            np.add.reduceat(x[idx], offsets[:-1], dtype=np.int64)
            for x in (lengths, is_whole)
        ]
        counts = np.array([sums[0], np.diff(offsets), sums[1]]) * list(map(bool, texts))
        return zip(*counts.tolist())


@dataclass(frozen=True)
class TokenizerFileCounter:
    """Token counter for a ``tokenizers`` BPE model; ``whole_words`` are its single-token words."""

    tokenizer: Tokenizer
    whole_words: frozenset[str]

    @classmethod
    def prove(cls, model_path: str) -> TokenizerFileCounter:
        """Load and validate a deterministic BPE with a pre-tokenizer; find single-token words."""
        tokenizer = Tokenizer.from_file(model_path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        model = tokenizer.model
        if (
            not isinstance(model, BPE)
            or model.dropout
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError(
                f"{model_path} is not a BPE with a pre-tokenizer and without dropout"
            )
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        words = {
            token.removesuffix(model.end_of_word_suffix or "") for token in vocabulary
        }
        return cls(
            tokenizer,
            frozenset(word for word in words if len(model.tokenize(word)) == 1),
        )

    def count(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the token, pre-token and single-token word counts for each text.

        Added tokens have their own matching rules, so a text containing one is encoded in full.
        """
        tokenizer = self.tokenizer
        normalizer = self.tokenizer.normalizer
        normalize = str if normalizer is None else normalizer.normalize_str
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        added_tokens = {*added_tokens, *map(normalize, added_tokens)}
        count_word_tokens = cache(lambda word: len(tokenizer.model.tokenize(word)))
        for text, normalized in zip(texts, map(normalize, texts)):
            if any(token in text or token in normalized for token in added_tokens):
                encoding = tokenizer.encode(text, add_special_tokens=False)
                yield len(encoding), len(set(encoding.word_ids)), 0
            else:
                words = [
                    word
                    for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                ]
                to_encode = [word for word in words if word not in self.whole_words]
                num_whole = len(words) - len(to_encode)
                yield num_whole + sum(map(count_word_tokens, to_encode)), len(
                    words
                ), num_whole


def count_tokens(
    documents: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_pre_tokens`` and ``n_whole_words``.

    ``model_path`` points to either a ``tokenizers`` .json file or a SentencePiece model.
    ``n_tokens`` is the length of that library's own encoding of the full text, without BOS or EOS
    tokens. A special string such as <s> is therefore one token with a .json file that lists it, and
    ordinary text with SentencePiece. A null or empty text has no tokens.
    """
    counter_cls = (
        TokenizerFileCounter if model_path.endswith(".json") else SentencePieceCounter
    )
    schema = "n_tokens bigint, n_pre_tokens bigint, n_whole_words bigint"
    return map_texts(
        documents, "text", keep, counter_cls.prove(model_path).count, schema
    )


def _mark_extra_spaces(text: str) -> str:
    """Keep spaces only at pre-token boundaries and replace the rest with ``SPACE_MARKER``."""
    prefixed = " " + text.replace(SPACE_MARKER, " ")
    return _SPACE_RUN.sub(
        lambda match: " " + SPACE_MARKER * (len(match[0]) - 1), prefixed
    )[1:]
