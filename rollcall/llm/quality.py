"""Document quality classifier: a sparse rule ensemble over text statistics, trained on labelled documents.

Both the statistics and the rules are column expressions, so scoring needs no Python UDFs and no shuffle.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    WORD_PATTERN,
    bind,
    qualify_columns,
    unique_column_name,
    text_or_empty,
)
from rollcall.llm.rule_ensemble import RuleEnsemble, RuleLearner
from rollcall.operators.parsing import with_column_no_pushdown

# Distinct ratios are measured within spans of this many words or lines. Over a whole text they would fall with length.
_SPAN_LENGTH = 200


def text_statistics(text: Column, feature_names: Collection[str] = ()) -> Column:
    """Compute language-agnostic statistics over the full `text`, as a struct of doubles.

    `feature_names` selects the statistics to include (all by default). Ratios with a zero denominator are 0.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def distinct_ratio(items: Column) -> Column:
        hashes = F.transform(
            items, lambda item, index: F.xxhash64(item, F.floor(index / _SPAN_LENGTH))
        )
        return safe_divide(F.size(F.array_distinct(hashes)), F.size(items))

    def compute_statistics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        n_chars = tokenized["n_chars"]
        n_words, n_lines = F.size(words), F.size(lines)
        bigrams = F.zip_with(
            words,
            F.slice(words, 2, n_words),
            lambda word, next_word: F.xxhash64(word, next_word),
        )
        statistics = {
            "n_words": n_words.cast("double"),
            "chars_per_word": safe_divide(n_chars, n_words),
            "words_per_line": safe_divide(n_words, n_lines),
            "capital_share": safe_divide(count_matches(r"\p{Lu}"), n_chars),
            "digit_share": safe_divide(count_matches("[0-9]"), n_chars),
            "symbol_share": safe_divide(
                count_matches(r"""[^\p{L}\s.,\p{N}\p{M};:'"()-]"""), n_chars
            ),
            "stops_per_word": safe_divide(count_matches("[.,]"), n_words),
            "short_word_share": safe_divide(
                F.size(F.filter(words, lambda word: F.length(word).between(2, 3))),
                n_words,
            ),
            "distinct_word_share": distinct_ratio(words),
            "distinct_pair_share": bind(bigrams, distinct_ratio),
            "distinct_line_share": distinct_ratio(lines),
            "closed_line_share": safe_divide(
                F.size(F.filter(lines, lambda line: line.endswith("."))), n_lines
            ),
        }
        return F.struct(
            *(
                value.alias(name)
                for name, value in statistics.items()
                if name in (feature_names or statistics)
            )
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.length(text).alias("n_chars"),
    )
    return bind(tokenized, compute_statistics)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    learner: RuleLearner = RuleLearner(),
) -> RuleEnsemble:
    """Train a quality classifier on `labels` (`doc_id` and a `quality` of 0 for low or 1 for high).

    At most `max_rows` labelled documents are used, sampled by a hash of their id. Null labels and labels with unknown
    or null ids are ignored. A duplicate id counts once, as low quality if its labels conflict. With no labels every
    text scores 0.5, and if all labels have the same class, every text is assigned that class.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(text_statistics(text_or_empty())).alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names[2:]}
    return learner.fit(features, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame, rules: RuleEnsemble, output_column: str = "score"
) -> DataFrame:
    """Add or replace `output_column` with the probability that each text is high quality.

    The score depends only on the text, which is never truncated. Null and empty texts get all-zero statistics.
    Rows are scored independently, so null ids and duplicate rows pass through, and an empty corpus stays empty.
    """
    statistics_column = unique_column_name(docs, f"{output_column.lower()}_statistics")
    with_statistics = with_column_no_pushdown(
        docs, statistics_column, text_statistics(text_or_empty(), rules.features)
    )
    return with_statistics.withColumn(
        output_column, rules.probability(F.col(statistics_column))
    ).drop(statistics_column)


def drop_low_quality(
    docs: DataFrame, rules: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` that score at least `min_score` in `score_quality`, preserving all columns."""
    score_column = unique_column_name(docs, "score")
    return (
        score_quality(docs, rules, score_column)
        .filter(F.col(score_column) >= min_score)
        .select(*qualify_columns(docs))
    )
