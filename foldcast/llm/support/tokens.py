"""Encode documents as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldcast.llm.support.arrays import RaggedArray, lengths_to_bounds

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Each distinct word is encoded once per slice, so larger slices gain more from deduplication.
ENCODE_BYTES = 6 << 20

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A Unicode noncharacter reserved for internal use. Texts containing it still encode correctly.
_SEPARATOR = "\ufdd0"

# tiktoken's regex engine overflows its stack on very long runs of a single character class.
_MAX_FAST_PIECE_BYTES = 10_000


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_BE_IN_MULTIBYTE_SPACE = _build_byte_mask(b"\x80\x81\x9a\xc2")


@dataclass(frozen=True)
class DocumentEncoder:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast[str]
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, end_id: int, path: str | None = None
    ) -> DocumentEncoder:
        """Load a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``.

        The file only needs to exist on the driver.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        return cls(spark.sparkContext.broadcast(definition), end_id, dtype)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids followed by ``end_id``, adding no other special tokens."""
        ids = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(
            ids.values.astype(self.dtype), ids.bounds[1:], self.end_id
        )
        return RaggedArray(terminated_ids, ids.bounds + np.arange(len(ids.bounds)))


class WholeTextEncoder:
    """Encodes each text directly with ``tokenizers``. Supports any tokenizer type."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must be non-null."""
        rows = [
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(rows), np.uint32)
        return RaggedArray(ids, lengths_to_bounds([len(row) for row in rows]))


class PieceEncoder:
    """A much faster equivalent of :class:`WholeTextEncoder` for plain byte-level BPE.

    Texts are split only at guaranteed token boundaries. The pieces are deduplicated and encoded by
    ``tiktoken`` with the same vocabulary, then their ids are gathered back into the original order.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        byte_decoder = _unicode_to_bytes()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._separator_id = max(ranks.values()) + 1
        self._fast = tiktoken.Encoding(
            "pieces",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self._separator_id},
        )
        self._careful = WholeTextEncoder(definition)
        self._needs_care = "|".join(map(re.escape, [_SEPARATOR, *added_tokens]))

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether the tokenizer is plain byte-level BPE with token ids in merge order."""
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            config["normalizer"]
            or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
        ):
            return False
        for token in config["added_tokens"]:
            is_context_sensitive = (
                token["lstrip"] or token["rstrip"] or token["single_word"]
            )
            if is_context_sensitive or re.search(r"[\s.,]", token["content"]):
                return False
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        return merge_ids == sorted(set(merge_ids))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must be non-null."""
        text_bytes = RaggedArray.from_bytes(texts)
        split_points = _find_safe_split_points(text_bytes)
        pieces = (
            RaggedArray(text_bytes.values, split_points).to_bytes().dictionary_encode()
        )
        ids = self._encode_distinct(pieces.dictionary.cast(pa.large_string()))
        ids = ids.take(pieces.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(split_points, text_bytes.bounds)]
        )

    def _encode_distinct(self, pieces: pa.Array) -> RaggedArray:
        needs_fallback = pc.match_substring_regex(pieces, self._needs_care).to_numpy(
            zero_copy_only=False
        )
        needs_fallback = needs_fallback | (
            pc.binary_length(pieces).to_numpy() > _MAX_FAST_PIECE_BYTES
        )

        joined_text = _SEPARATOR.join(
            [*pieces.filter(~needs_fallback).to_numpy(zero_copy_only=False), ""]
        )
        fast_ids = self._fast.encode_to_numpy(joined_text, allowed_special="all")
        is_separator = fast_ids == self._separator_id
        fast_lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        fallback_ids = self._careful.encode(pieces.filter(needs_fallback))

        combined_ids = RaggedArray(
            np.concatenate([fast_ids[~is_separator], fallback_ids.values]),
            lengths_to_bounds(np.concatenate([fast_lengths, fallback_ids.lengths])),
        )
        positions = np.where(
            needs_fallback,
            len(fast_lengths) + np.cumsum(needs_fallback),
            np.cumsum(~needs_fallback),
        )
        return combined_ids.take(positions - 1)


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> PieceEncoder | WholeTextEncoder:
    return (PieceEncoder if PieceEncoder.suits(definition) else WholeTextEncoder)(
        definition
    )


def _unicode_to_bytes() -> dict[int, int]:
    """Map a byte-level vocabulary's placeholder code points back to their unprintable bytes."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _find_safe_split_points(texts: RaggedArray) -> np.ndarray:
    """Return offsets of text boundaries, whitespace starts, and periods or commas after letters."""
    text_bytes = texts.values
    is_split_point = np.zeros(len(text_bytes) + 1, bool)
    before_prev = text_bytes[:-2]
    prev = text_bytes[1:-1]
    current = text_bytes[2:]

    spaces = np.flatnonzero(
        ((current == ord(" ")) | (current == ord("\n"))) & (prev > ord(" "))
    )
    is_split_point[spaces + 2] = ~_MAY_BE_IN_MULTIBYTE_SPACE[before_prev[spaces]]
    punctuation = np.flatnonzero((current == ord(".")) | (current == ord(",")))
    is_split_point[punctuation + 2] = _IS_LETTER[prev[punctuation]]

    is_split_point[texts.bounds] = True
    return np.flatnonzero(is_split_point)
