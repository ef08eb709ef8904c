"""Find the most frequent terms in a corpus with too many distinct terms to count exactly.

A count-min sketch (Cormode and Muthukrishnan, 2005) is built as an aggregation over a fixed
number of counters. The sketch never underestimates a term's count, so it can prune the long tail
without dropping a frequent term. A second pass counts the remaining candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.core.tables import materialize
from foldcast.operators.tfidf import (
    DOCUMENT,
    VocabularyConfig,
    select_top_terms,
    aggregate_term_counts,
    explode_term_occurrences,
)

# A term is a candidate if it accounts for at least 1 / RESOLUTION of all occurrences. At most
# RESOLUTION counters per hash function can reach that threshold, which bounds the broadcast size.
RESOLUTION = 1_000_000
_NUM_HASHES = 2


def _sketch_counter_index(hash_index: int) -> Column:
    """Return the term's counter index for one hash function.

    The sketch width is four times the maximum number of heavy-hitter counters, so collisions
    among rare terms seldom cause a false positive.
    """
    width = 4 * RESOLUTION
    return F.expr(f"pmod(xxhash64({hash_index}, term), {width}) + {hash_index * width}")


def find_frequent_terms(documents: DataFrame, config: VocabularyConfig) -> DataFrame:
    """Prune rare terms, then apply :func:`~foldcast.operators.tfidf.select_top_terms`.

    Counts and eligibility are exact. Only terms with a relative frequency below ``1 / RESOLUTION``
    can be missed, so the vocabulary is exact if its cutoff is above that threshold.
    """
    terms = config.analyzer(DOCUMENT)
    counters = F.array(
        *(_sketch_counter_index(hash_index) for hash_index in range(_NUM_HASHES))
    )
    occurrences_df = documents.select(F.explode(terms).alias("term"))
    increments_df = occurrences_df.select(F.explode(counters).alias("counter"))
    sketch_df = materialize(increments_df.groupBy("counter").count(), "term-sketch")

    n_occurrences = (sketch_df.agg(F.sum("count")).first()[0] or 0) // _NUM_HASHES
    min_count = max(-(-n_occurrences // RESOLUTION), config.min_docs)
    heavy_hitters_df = F.broadcast(
        sketch_df.where(F.col("count") >= min_count).select("counter")
    )

    candidates_df = explode_term_occurrences(documents, terms)
    for hash_index in range(_NUM_HASHES):
        candidates_df = candidates_df.join(
            heavy_hitters_df,
            _sketch_counter_index(hash_index) == F.col("counter"),
            "left_semi",
        )
    return select_top_terms(
        aggregate_term_counts(candidates_df), documents.count(), config
    )
