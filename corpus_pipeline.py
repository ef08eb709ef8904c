"""From raw documents to packed training windows, in five stages.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes a SparkSession, the previous stage's output, and the input table directory, from
which it reads its labels or benchmark. Stage output is written to Parquet and read back as the
next stage's input, so an executor failure recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from foldcast.core.storage import (
    join_path,
    is_write_complete,
    glob_paths,
    create_scratch_folder,
)
from foldcast.core.tables import write_new_table
from foldcast.llm import queries
from foldcast.llm.decontamination import Benchmark
from foldcast.llm.minhash_dedup import SimilarityConfig, drop_near_duplicates
from foldcast.llm.support.tasks import repartition_small_texts
from foldcast.session import build_session
from foldcast.sources.inputs import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier scores below the threshold.

    Null and blank texts are dropped. Duplicate rows are all kept or all dropped, a score equal to
    the threshold is kept, and all columns pass through unchanged.
    """
    score = queries.fit_quality(spark, sf_dir).score(spark)
    return repartition_small_texts(docs).where(score >= queries.GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity classifier.

    Null text is scored as an empty string. Duplicate rows are all kept or all dropped, a score
    equal to the threshold is dropped, and all columns pass through unchanged.
    """
    score = queries.fit_toxicity(spark, sf_dir).score(spark)
    return repartition_small_texts(docs).where(score < queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping each cluster's lowest id.

    Rows sharing an id are reduced to one. Rows with a null id or no words are all kept.
    All columns pass through unchanged.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain at least half of any benchmark item, in any order.

    Null and empty texts are kept, duplicate rows are all kept or all dropped, and all columns
    pass through unchanged.
    """
    return Benchmark.index(read_table(spark, sf_dir, "benchmark")).drop_from(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document segments packed into 2048-token windows that each match the source mix.

    Every row is packed, including nulls and duplicates. Null text yields only the EOS token.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments (empty for empty input).

    Each stage writes to ``<number>_<name>/attempt-<n>`` under ``output_dir``, which defaults to a
    scratch folder. Output is never overwritten: existing output raises ``FileExistsError`` unless
    ``resume`` is set, in which case the run continues from the first incomplete stage.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        prefix = join_path(output_dir, f"{stage_number}_{name}", "attempt-")
        n_attempts = len(glob_paths(spark, f"{prefix}*"))
        if n_attempts and not resume:
            raise FileExistsError(
                f"{output_dir} holds an earlier run; resume it or name another"
            )
        if is_write_complete(spark, f"{prefix}{n_attempts}"):
            docs = spark.read.parquet(f"{prefix}{n_attempts}")
        else:
            docs = write_new_table(
                stage(spark, docs, sf_dir), f"{prefix}{n_attempts + 1}"
            )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="reuse the stages that are complete"
    )
    args = parser.parse_args()
    run(build_session("foldcast-corpus"), args.tables, args.output, args.resume)


if __name__ == "__main__":
    main()
