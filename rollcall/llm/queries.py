"""Predefined queries that run each corpus operator with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.corpus import in_fold, lower_ascii
from rollcall.llm.decontamination import LeakRule, report_leaks
from rollcall.llm.exact_dedup import find_exact_duplicate_groups
from rollcall.llm.html_extraction import extract_main_text
from rollcall.llm.jaccard_join import find_jaccard_components
from rollcall.llm.line_dedup import report_repeated_lines
from rollcall.llm.lm_scoring import score_texts
from rollcall.llm.mixing import Mixture, plan_mix, round_robin_weights
from rollcall.llm.quality import fit_quality_rules, score_quality
from rollcall.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, find_secrets
from rollcall.llm.segment_index import Similarity
from rollcall.llm.token_counts import count_tokens

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
STANDARD_MIXTURE = Mixture(round_robin_weights([1, 2, 3]), share=1.0, max_repeats=3)
STANDARD_LEAK_RULE = LeakRule(passage_chars=100)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    groups = find_exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), normalize=lower_ascii, keep="largest"
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    components = find_jaccard_components(
        read_table(spark, data_dir, "documents"), Similarity(n_words=3, threshold=0.9)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts per kind and a checksum of known-pattern spans.

    A known-pattern span covers the full match, so an assignment's span runs from its name to the end of its value.
    """

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models trained on four fifths of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out=in_fold(1, 5))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each document by removing three-line windows that occurred earlier in the corpus."""
    return report_repeated_lines(read_table(spark, data_dir, "documents"), window=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, in full or as a passage, allowing 1 edit per 10 characters."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return report_leaks(docs, benchmark, STANDARD_LEAK_RULE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using rules trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(1, 3)
    rules = fit_quality_rules(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, rules).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with round-robin source weights 1, 2, 3 and at most 3 repeats."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), STANDARD_MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page as a single line."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, separator=" ").withColumn(
        "n_chars", F.length("text").cast("long")
    )
