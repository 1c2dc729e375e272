"""Fast batch encoding with a byte-level BPE file from the ``tokenizers`` library.

Texts are split at guaranteed pre-tokenizer boundaries, and each distinct word is encoded once.
Short words in European scripts use ``tiktoken``, which merges several times faster. This is safe
because the vocabulary is validated first: if ids follow merge order and every token re-encodes to
itself, then merging by rank is equivalent to merging by the listed pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")
# The split regex used by the byte-level pre-tokenizer.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Visible Latin, Greek and Cyrillic characters, classified the same by all Unicode versions in use.
_PLAIN = r"!-~\x{A1}-\x{4FF}"
_SENTENCE_END_PUNCTUATION = re.compile(r"[.!?…][\"'”’»)\]]*\Z")
_SENTENCE_BREAK = re.compile(r"[\n。！？]\Z")


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a file, with precomputed per-token metadata."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        config = json.loads(tokenizer.to_str())
        _require_independent_words(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _merge_ranks(tokenizer, config["model"])
        ids = range(tokenizer.get_vocab_size())
        decoded = [
            tokenizer.decode([token_id], skip_special_tokens=False) for token_id in ids
        ]
        # A byte-level token string has one character per byte.
        self._byte_counts = np.array(
            [len(tokenizer.id_to_token(token_id)) for token_id in ids]
        )
        self._is_mark = np.array(
            [bool(_SENTENCE_END_PUNCTUATION.search(text)) for text in decoded]
        )
        self._is_break = np.array(
            [bool(_SENTENCE_BREAK.search(text)) for text in decoded]
        )
        self._opens_word = np.array([text[:1].isspace() for text in decoded])

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and each text's end offset."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = _word_breaks(data)
        is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        words = slices(data, boundaries).dictionary_encode()
        _, offsets, ids = (
            self._encode_words(words.dictionary).take(words.indices).buffers()
        )
        words_before_end = np.searchsorted(boundaries, text_ends)
        end_offsets = (
            np.frombuffer(offsets, np.int64)[words_before_end] // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, end_offsets[-1]), end_offsets

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the offsets after a line break, or between terminal punctuation and whitespace."""
        is_end = self._is_break[ids]
        punct_indices = np.flatnonzero(self._is_mark[ids[:-1]])
        is_end[punct_indices] |= self._opens_word[ids[punct_indices + 1]]
        return np.flatnonzero(is_end) + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value."""
        words = words.cast(pa.large_string())
        is_plain = np.array(
            pc.match_substring_regex(words, rf"^[\n {_PLAIN}]{{1,64}}$")
        )
        for token in self._added:
            is_plain &= ~np.array(pc.match_substring(words, token))
        # Words whose only whitespace is one leading space keep their boundaries when concatenated,
        # so they can be encoded in a single call.
        is_batchable = is_plain & np.array(pc.match_substring_regex(words, r"^ \S+$"))
        groups = [
            np.flatnonzero(x)
            for x in (is_batchable, is_plain & ~is_batchable, ~is_plain)
        ]
        batchable, plain, fallback = (
            words.take(x).to_numpy(zero_copy_only=False) for x in groups
        )
        word_ids = chain(
            map(self._fast.encode_ordinary, plain), map(self._encode_any, fallback)
        )
        batch_ids = self._fast.encode_to_numpy("".join(batchable))
        ids = np.append(batch_ids, np.fromiter(chain.from_iterable(word_ids), ID_TYPE))

        order = np.concatenate(groups)
        byte_offsets = np.append(0, pc.binary_length(words).to_numpy()[order].cumsum())
        token_offsets = np.searchsorted(
            self._byte_counts[ids].cumsum(), byte_offsets, "right"
        )
        return slices(ids, token_offsets).take(np.argsort(order, kind="stable"))

    def _encode_any(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _fast(self) -> Encoding:
        return Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices between consecutive offsets as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask of adjacent byte pairs that the pre-tokenizer splits regardless of context.

    It always splits where whitespace follows non-whitespace, or punctuation follows a letter.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_space = (after == ord(" ")) | (after == ord("\n"))
    return is_visible & is_space | is_letter & (
        (after == ord(".")) | (after == ord(","))
    )


def _require_independent_words(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch(r"[!-+\-/-~]+", token["content"])
        for token in config["added_tokens"]
    )
    if (
        not is_standard
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or spans_words
    ):
        raise ValueError(
            "expected a byte-level BPE that splits words in the standard way"
        )


def _merge_ranks(tokenizer: Tokenizer, model: dict) -> dict[bytes, int]:
    merged = list(map("".join, model["merges"]))
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids) or any(
        len(parts) > 1 for parts in map(tokenizer.model.tokenize, merged)
    ):
        raise ValueError(
            "expected a byte-level BPE whose ids follow the order of its merges"
        )
    # Visible Latin-1 bytes map to themselves; the other bytes map to code points from U+0100 up.
    alphabet = sorted(ByteLevel.alphabet())
    byte_map = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    return {
        bytes(map(byte_map.get, token)): model["vocab"][token]
        for token in alphabet + merged
    }
