"""DuckDB SQL reference implementations of the post queries, used by the tests."""

from __future__ import annotations

_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
_WORD = r"\p{L}\p{N}_"


def _lower_sql(expr: str) -> str:
    """Build SQL that lowercases ``expr`` according to Unicode rules.

    A dotted capital I lowercases to i plus a combining dot, which DuckDB would otherwise drop.
    """
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def _regexp_replace_sql(expr: str, *rules: tuple[str, str]) -> str:
    for pattern, replacement in rules:
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return f"trim({expr}, ' ')"


_MARKED_TEXT = _regexp_replace_sql(
    _lower_sql("coalesce(text, '')"),
    ("&amp;", " and "),
    ("&[lg]t;", " "),
    (rf"(https?://|www\.)[^{_SPACE}]+", " url "),
    (f"@[{_WORD}]+", " user "),
    (f"#([{_WORD}]+)", r" \1 hashtag "),
    ("!", " excl "),
    (r"\?", " qmark "),
    ("[^a-z0-9]", " "),
    (" +", " "),
)

_PLAIN_TEXT = _regexp_replace_sql(
    _lower_sql("text"),
    (f"https?://t.co/[^{_SPACE}]+", ""),
    (f"[^a-z0-9{_SPACE}]", ""),
    (f"[{_SPACE}]+", " "),
)

_KEYWORD = "replace(coalesce(keyword, ''), '%20', ' ')"


def _counts(terms_table: str) -> str:
    return f"""
    SELECT term, sum(tf)::BIGINT AS total, count(*) AS doc_count,
           1 + ln((1 + (SELECT count(*) FROM posts_train)) / (1 + count(*))) AS idf
    FROM {terms_table} WHERE origin = 'train' GROUP BY term"""


def _vocabulary_sql(counts_table: str, max_terms: int, max_docs_pct: int) -> str:
    return f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total, doc_count, idf
    FROM (SELECT * FROM {counts_table}
          WHERE doc_count >= 2
            AND 100 * doc_count <= {max_docs_pct} * (SELECT count(*) FROM posts_train)
          ORDER BY total DESC, term LIMIT {max_terms})"""


def _weights(terms_table: str, vocabulary_table: str) -> str:
    return f"""
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY origin, id)) AS weight
    FROM (SELECT origin, id, term, term_index, tf, (1 + ln(tf)) * idf AS raw
          FROM {terms_table} JOIN {vocabulary_table} USING (term))"""


WITH_TERMS = f"""
WITH posts AS (
    SELECT *, regexp_extract_all({_lower_sql(_KEYWORD)}, '[^{_SPACE}]+') AS keywords
    FROM (SELECT 'train' AS origin, * FROM posts_train
          UNION ALL BY NAME SELECT 'score' AS origin, * FROM posts_score)),
docs AS (
    SELECT origin, id,
           if(len(keywords) = 0, 'nokeyword', 'kw_' || array_to_string(keywords, ' kw_'))
               AS keyword_tokens,
           keyword_tokens || ' ' || {_MARKED_TEXT} AS document, target
    FROM posts),
tokens AS (
    SELECT origin, id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(document, '[{_WORD}]{{2,}}') AS found FROM docs)),
word_terms AS (
    SELECT origin, id, term, n_words, count(*)::INT AS tf
    FROM (SELECT origin, id, token AS term, 1 AS n_words FROM tokens
          UNION ALL
          SELECT origin, id,
                 token || ' ' || lead(token) OVER (PARTITION BY origin, id ORDER BY place), 2
          FROM tokens)
    WHERE term IS NOT NULL GROUP BY ALL),
padded_words AS (
    SELECT origin, id, ' ' || unnest(regexp_extract_all(document, '[^{_SPACE}]+')) || ' ' AS word
    FROM docs),
char_terms AS (
    SELECT origin, id, substr(word, place, n) AS term, count(*)::INT AS tf
    FROM (SELECT *, unnest(range(1, length(word) - n + 2)) AS place
          FROM (SELECT *, unnest([3, 4, 5]) AS n FROM padded_words))
    GROUP BY ALL),
word_counts AS ({_counts("word_terms")}),
char_counts AS ({_counts("char_terms")}),
word_vocabulary AS ({_vocabulary_sql("word_counts", 10_000, 70)}),
char_vocabulary AS ({_vocabulary_sql("char_counts", 8_000, 95)}),
word_weights AS ({_weights("word_terms", "word_vocabulary")}),
char_weights AS ({_weights("char_terms", "char_vocabulary")})
"""

POST_CLEAN_BASIC = (
    f"SELECT id, {_KEYWORD} || ' ' || {_PLAIN_TEXT} AS document FROM posts_train"
)

POST_CLEAN_TEXT = f"SELECT id, {_MARKED_TEXT} AS clean_text FROM posts_train"

POST_DOCUMENTS = f"{WITH_TERMS} SELECT * FROM docs"

POST_WORD_NGRAMS = f"""{WITH_TERMS}
SELECT id, term, n_words, tf FROM word_terms WHERE origin = 'train'"""

POST_CHAR_NGRAMS = f"{WITH_TERMS} SELECT term, total, doc_count FROM char_counts"

POST_WORD_VOCABULARY = f"{WITH_TERMS} SELECT * FROM word_vocabulary"

POST_CHAR_VOCABULARY = f"{WITH_TERMS} SELECT * FROM char_vocabulary"

POST_WORD_TFIDF = f"""{WITH_TERMS}
SELECT id, term, tf, weight FROM word_weights WHERE origin = 'train'"""

POST_CHAR_TFIDF = f"""{WITH_TERMS}
SELECT id, term, tf, weight FROM char_weights WHERE origin = 'train'"""

POST_FEATURE_MATRIX = f"""{WITH_TERMS}
SELECT id, term_index AS feature_index, 'word' AS block, weight
FROM word_weights WHERE origin = 'score'
UNION ALL
SELECT id, (term_index + (SELECT count(*) FROM word_vocabulary))::INT, 'char', weight
FROM char_weights WHERE origin = 'score'"""

POST_CLASS_WEIGHTS = """
SELECT id, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
           AS weight
FROM posts_train"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_WITH_THRESHOLDS = f"""
WITH predicted AS (SELECT DISTINCT * FROM post_backtests WHERE NOT isnan(probability)),
pairs AS (SELECT model, probability, target FROM predicted JOIN posts_train USING (id)),
confusion AS (
    SELECT model, threshold_pct::INT AS threshold_pct,
           count(*) FILTER (probability >= threshold_pct / 100 AND target = 1) AS tp,
           count(*) FILTER (probability >= threshold_pct / 100 AND target = 0) AS fp,
           count(*) FILTER (probability < threshold_pct / 100 AND target = 1) AS fn,
           count(*) FILTER (probability < threshold_pct / 100 AND target = 0) AS tn
    FROM (SELECT model, unnest(range(10, 100)) AS threshold_pct
          FROM (SELECT DISTINCT model FROM post_backtests))
    LEFT JOIN pairs USING (model)
    GROUP BY ALL),
sweep AS (
    SELECT *, {_safe_divide_sql("tp", "tp + fp")} AS "precision", {_safe_divide_sql("tp", "tp + fn")} AS recall,
           {_safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM confusion),
best AS (
    SELECT model, metric, if(score > 0, threshold_pct / 100, 0) AS threshold, score
    FROM (SELECT model, threshold_pct, unnest(['f1', 'recall', 'precision']) AS metric,
                 unnest([f1, recall, "precision"]) AS score FROM sweep)
    QUALIFY row_number() OVER (PARTITION BY model, metric ORDER BY score DESC, threshold_pct) = 1),
tuned AS (SELECT model, threshold FROM best WHERE metric = 'f1'),
judged AS (
    SELECT model, threshold, target, (probability >= threshold)::INT AS guess
    FROM tuned LEFT JOIN pairs USING (model)),
class_counts AS (
    SELECT model, threshold, label, count(*) FILTER (target = label) AS support,
           count(*) FILTER (guess = label) AS guessed,
           count(*) FILTER (guess = label AND target = label) AS hits
    FROM (SELECT *, unnest([0, 1]) AS label FROM judged) GROUP BY ALL),
classes AS (
    SELECT *, {_safe_divide_sql("hits", "guessed")} AS "precision", {_safe_divide_sql("hits", "support")} AS recall,
           {_safe_divide_sql("2 * hits", "guessed + support")} AS f1
    FROM class_counts)
"""

POST_THRESHOLD_SWEEP = f"{_WITH_THRESHOLDS} SELECT * FROM sweep"

POST_BEST_THRESHOLD = f"{_WITH_THRESHOLDS} SELECT * FROM best"

_METRIC_COLUMNS = ('"precision"', "recall", "f1")

POST_BINARY_METRICS = f"""{_WITH_THRESHOLDS}
SELECT model, threshold, sum(support)::BIGINT AS n_rows,
       {_safe_divide_sql("sum(hits)", "sum(support)")} AS accuracy,
       {", ".join(f"max({metric}) FILTER (label = 1) AS {metric}" for metric in _METRIC_COLUMNS)}
FROM classes GROUP BY ALL"""

POST_CLASS_REPORT = f"""{_WITH_THRESHOLDS}
SELECT model, label::VARCHAR AS scope, {", ".join(_METRIC_COLUMNS)}, support FROM classes
UNION ALL
SELECT model, 'macro', {", ".join(f"avg({metric})" for metric in _METRIC_COLUMNS)}, sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted',
       {", ".join(_safe_divide_sql(f"sum({metric} * support)", "sum(support)") for metric in _METRIC_COLUMNS)},
       sum(support)::BIGINT
FROM classes GROUP BY model"""

POST_LABEL_EXPORT = f"""{_WITH_THRESHOLDS}
SELECT model, id, (probability >= threshold)::INT AS target FROM predicted JOIN tuned USING (model)
"""
