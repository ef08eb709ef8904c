"""Word tokenization and dictionary encoding for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

from foldcast.llm.support.arrays import RaggedArray, RollingHash, lengths_to_bounds


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as rows of indices into a per-batch vocabulary.

    String operations run once per distinct word rather than once per occurrence.
    """

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace without normalizing the words. Texts must be non-null."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric words. Texts must be non-null."""
        raw = cls.split(texts)
        lowercase_vocab = pc.utf8_lower(raw.vocabulary)
        parts = cls._from_lists(
            pc.split_pattern_regex(lowercase_vocab, r"[^\pL\pM\pN]+")
        )
        part_codes = parts.codes.take(raw.codes.values)
        return cls(
            parts.vocabulary,
            RaggedArray(part_codes.values, part_codes.bounds[raw.codes.bounds]),
        )

    @classmethod
    def _from_lists(cls, word_lists: pa.Array) -> TokenizedTexts:
        encoded = word_lists.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(),
            lengths_to_bounds(word_lists.value_lengths().to_numpy()),
        )
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        return cls(encoded.dictionary, codes.where(is_word[codes.values]))

    def hashes(self) -> RaggedArray:
        """Return each text as 64-bit word hashes that are stable across batches."""
        vocab_bytes = RaggedArray.from_bytes(self.vocabulary)
        vocab_hashes = RollingHash(vocab_bytes.values).of(
            vocab_bytes.bounds[:-1], vocab_bytes.bounds[1:]
        )
        return RaggedArray(vocab_hashes[self.codes.values], self.codes.bounds)
