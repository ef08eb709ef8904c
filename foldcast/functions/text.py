"""Text normalization for short posts and their search keywords."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware character class contents (no brackets), since Java's \s and \w are ASCII-only.
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD = r"\p{L}\p{N}_"

# Rules that replace markup in a lowercased post with marker tokens. Order matters: a question
# mark inside a URL must be removed along with the URL.
MARKUP_RULES = (
    ("&amp;", " and "),
    ("&lt;|&gt;", " "),
    (rf"(?:https?://|www\.)[^{SPACE}]++", " url "),
    (rf"@[{WORD}]++", " user "),
    (rf"#([{WORD}]++)", " $1 hashtag "),
    ("!", " excl "),
    (r"\?", " qmark "),
    ("[^a-z0-9]++", " "),
)

# Plain variant: strip shortened URLs and symbols without inserting marker tokens.
PLAIN_RULES = (
    (rf"https?://t[^\n]co/[^{SPACE}]++", ""),
    (rf"[^a-z0-9{SPACE}]++", ""),
    (rf"[{SPACE}]++", " "),
)

# Keyword encoding in the input, and keyword tokens in the output document.
ENCODED_SPACE = "%20"
KEYWORD_PREFIX = "kw_"
NO_KEYWORD = "nokeyword"


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _apply_regex_rules(text: Column | str, rules: Iterable[tuple[str, str]]) -> Column:
    result = F.lower(text)
    for pattern, replacement in rules:
        result = F.regexp_replace(result, pattern, replacement)
    return F.trim(result)


def _decode_spaces(keyword: Column | str) -> Column:
    return F.replace(_null_to_empty(keyword), F.lit(ENCODED_SPACE), F.lit(" "))


def normalize_text_with_markers(text: Column | str) -> Column:
    """Normalize a post to lowercase ASCII words, with marker tokens for markup. Never null."""
    return _apply_regex_rules(_null_to_empty(text), MARKUP_RULES)


def normalize_plain_text(text: Column | str) -> Column:
    """Normalize a post to lowercase ASCII words, stripping everything else. Preserves nulls."""
    return _apply_regex_rules(text, PLAIN_RULES)


def keyword_tokens(keyword: Column | str) -> Column:
    """Prefix each keyword token so that a model can distinguish it from the same word in a post."""
    tokens = _apply_regex_rules(
        _decode_spaces(keyword),
        [(rf"[{SPACE}]++", " "), ("[^ ]++", f"{KEYWORD_PREFIX}$0")],
    )
    return F.regexp_replace(tokens, r"\A\z", NO_KEYWORD)


def marked_document(keyword: Column | str, text: Column | str) -> Column:
    """Concatenate the keyword tokens, a space and the normalized text with markers. Never null."""
    return F.concat(
        keyword_tokens(keyword), F.lit(" "), normalize_text_with_markers(text)
    )


def build_plain_document(keyword: Column | str, text: Column | str) -> Column:
    """Concatenate the decoded keyword, a space and the plain text. Null if ``text`` is null."""
    return F.concat(_decode_spaces(keyword), F.lit(" "), normalize_plain_text(text))
