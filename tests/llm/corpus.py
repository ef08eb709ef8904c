"""Small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from tokenizers import Tokenizer

from foldcast.core.tables import create_local_table
from foldcast.llm.support.tokens import DEFAULT_TOKENIZER_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "score",
    "label",
    "bucket",
    "component",
    "kept",
    "ids",
    "start",
    "position",
    "n",
)


def generate_text(seed: int, n_words: int, consonants: str = "bdgklmnprst") -> str:
    """Generate sentences of pronounceable words. Texts with different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word() -> str:
        syllables = (
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(1, 3))
        )
        return "".join(syllables) + rng.choices(["", ",", "."], [20, 1, 2])[0]

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, and duplicates."""
    duplicate_row = (5, generate_text(5, 40), "xx", "web")
    return [
        (1, None, None, None),
        (2, "", "xx", "web"),
        (3, " \t\n ", "xx", None),
        (4, generate_text(4, 60_000), "xx", "books"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(5, 40), None, "web"),
        (None, generate_text(5, 40), "xx", "web"),
        (7, "🔥 İstanbul\x00 \ufdd0 <|endoftext|> 日本語", "yy", "books"),
        (8, "x" * 50_000, "yy", "web"),
        (-9, "12 34 !!", "yy", ""),
    ]


def documents(spark, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame with extra columns that conflict with the operators' column names."""
    extra_cols = (f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    return create_local_table(spark, rows, schema).selectExpr("*", *extra_cols)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER_FILE) -> Tokenizer:
    """Load a public tokenizer for computing expected token IDs."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None, name: str = DEFAULT_TOKENIZER_FILE) -> list[int]:
    """Return a document's token IDs, followed by the end-of-document ID 1."""
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum ID in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
