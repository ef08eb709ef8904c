"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a sample of each language. The correct
language yields the fewest phrases. Weighting the phrase count by the logarithm of the sample length
gives an estimate of cross-entropy and makes samples of different sizes comparable.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.core.execution import TooManyRowsError
from foldcast.core.tables import materialize
from foldcast.llm.suffix_automaton import PADDING, SuffixAutomaton
from foldcast.llm.support.arrays import RaggedArray, lengths_to_bounds
from foldcast.llm.support.sampling import sample_per_class
from foldcast.llm.support.tasks import (
    Columns,
    column,
    map_groups,
    map_values,
    repartition_small_texts,
    sanitize_text_column,
    with_struct_fields,
)

UNDETERMINED = "und"

# Texts are parsed in vectorized lanes of this many bytes, so a long text does not stall the batch.
# Phrases end at lane boundaries, which penalizes every language equally.
LANE_BYTES = 256

# Each language's transition table is rebuilt per slice, so a worker holds only one at a time.
PARSE_BYTES = 8 << 20

# The automata are broadcast and use up to 36 bytes per byte of sample.
MAX_SAMPLE_BYTES = 8 << 20

# Map digits, punctuation and control characters to spaces, as they carry little language signal.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_lowercase else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one suffix automaton per language, sorted by language name."""

    languages: list[str]
    automata: Broadcast[list[SuffixAutomaton]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        language_col: str = "lang",
        sample_docs: int = 512,
        sample_chars: int = 65_536,
    ) -> LanguageIdentifier:
        """Fit the model on a bounded sample of the labelled documents.

        Up to ``sample_docs`` documents per language contribute ``sample_chars`` characters in
        total, as equal-length excerpts from the middle of each, where boilerplate is rarest.
        Rows with a null id, a null language or no letters are ignored.
        """
        labels = docs.select(column(id_col), column(language_col).cast("string"))
        sample = sample_per_class(
            docs, labels, id_col, text_col, language_col, sample_docs
        )
        sample = materialize(
            sample.where(F.col("text").rlike(r"\p{L}")), "language-sample"
        )

        quotas = sample.groupBy("label").agg(
            F.expr(f"int(ceil({sample_chars} / count(*))) AS n")
        )
        excerpts = sample.join(F.broadcast(quotas), "label").selectExpr(
            "label",
            "id",
            "substr(text, greatest((length(text) - n) div 2, 0) + 1, n) AS text",
        )
        n_bytes = excerpts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
        if n_bytes > MAX_SAMPLE_BYTES:
            raise TooManyRowsError(
                f"the samples have {n_bytes} bytes; lower sample_chars"
            )

        edges = "sources array<int>, symbols array<int>, targets array<int>"
        automata_df = map_groups(
            excerpts, ["label"], _build_automaton, f"label string, length int, {edges}"
        )
        languages, lengths, *edges = automata_df.toArrow().sort_by("label").columns
        automata = [
            SuffixAutomaton(
                length.as_py(), *(np.array(array.values) for array in edge_arrays)
            )
            for length, *edge_arrays in zip(lengths, *edges)
        ]
        return cls(
            languages.to_pylist(), docs.sparkSession.sparkContext.broadcast(automata)
        )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from each full text.

        The score is the predicted language's normalized likelihood, derived from the code lengths.
        Ties are broken alphabetically. Texts that are null or have no letters get ``und`` with
        score 0 and null entropy, as do all texts if the model has no languages. All rows are
        returned, including duplicates, and existing columns with these names are replaced.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        prediction = map_values(
            docs.sparkSession,
            self._predict,
            schema,
            sanitize_text_column(text_col),
            max_bytes=PARSE_BYTES,
        )
        return with_struct_fields(repartition_small_texts(docs), prediction)

    def _predict(self, texts: pa.Array) -> pa.Array:
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = is_scorable & bool(self.languages)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, entropies = np.zeros((2, len(texts)))
        if is_scorable.any():
            normalized = _normalize_texts(texts.filter(is_scorable))
            bits = self._code_lengths(normalized)
            labels[is_scorable] = np.array(self.languages, object)[bits.argmin(axis=0)]
            scores[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            entropies[is_scorable] = bits.min(axis=0) / normalized.lengths
        fields = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(entropies, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    def _code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        lane_offsets = lengths_to_bounds(-(-texts.lengths // LANE_BYTES))
        padded = np.full(lane_offsets[-1] * LANE_BYTES, PADDING, np.uint8)
        for row, start in enumerate(lane_offsets[:-1] * LANE_BYTES):
            text = texts[row]
            padded[start : start + len(text)] = text
        lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        return np.array(
            [
                np.add.reduceat(automaton.count_phrases(lanes), lane_offsets[:-1])
                * np.log2(automaton.sample_length + 256)
                for automaton in self.automata.value
            ]
        )


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Return the texts as lowercase UTF-8, collapsing runs of ASCII non-letters to one space."""
    text_bytes = RaggedArray.from_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        text_bytes.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_extra_space = np.zeros(len(normalized) + 1, bool)
    is_extra_space[1:-1] = (normalized[1:] == ord(" ")) & (normalized[:-1] == ord(" "))
    is_extra_space[text_bytes.bounds] = False
    n_dropped = np.searchsorted(np.flatnonzero(is_extra_space), text_bytes.bounds)
    return RaggedArray(normalized[~is_extra_space[:-1]], text_bytes.bounds - n_dropped)


def _build_automaton(excerpts: pa.RecordBatch) -> Columns:
    sample_text = " ".join(excerpts.sort_by("id")["text"].to_pylist())
    automaton = SuffixAutomaton.of(
        _normalize_texts(pa.array([sample_text])).values.tobytes()
    )
    edges = automaton.sources, automaton.symbols, automaton.targets
    return (
        excerpts["label"][:1],
        [automaton.sample_length],
        *([array] for array in edges),
    )
