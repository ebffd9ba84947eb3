"""Build a training mix from a raw corpus: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a session, the previous stage's output, and the directory containing the `documents`, `labels` and
`benchmark` tables. All document columns are passed through. See each stage's operator for how it handles null, empty
and duplicate rows; every stage returns an empty result for an empty corpus.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import drop_contaminated
from rollcall.llm.jaccard_join import drop_near_duplicates
from rollcall.llm.line_dedup import remove_repeated_lines
from rollcall.llm.mixing import mix_sources
from rollcall.llm.quality import drop_low_quality, fit_quality_rules
from rollcall.llm.queries import STANDARD_LEAK_RULE, STANDARD_MIXTURE, read_table
from rollcall.llm.segment_index import Similarity
from rollcall.workspace import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents in `sf_dir` and drop the documents that fail them."""
    rules = fit_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, rules)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, keeping the first occurrence, and drop documents that end up empty."""
    return remove_repeated_lines(docs, window=3, length_column="n_chars")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(n_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), STANDARD_LEAK_RULE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights: one row per copy, numbered by `copy_no`."""
    return mix_sources(docs, STANDARD_MIXTURE)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents` in `sf_dir`. Each stage's output is materialized to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mix."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the mix")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
