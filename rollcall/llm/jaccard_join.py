"""Exact Jaccard similarity self-join on word shingles, returning connected components rather than all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.block_verification import verify_blocks
from rollcall.llm.corpus import (
    DOCUMENT_KEY,
    drop_flagged_duplicates,
    join_annotations,
    join_narrow_table,
    select_keyed_texts,
)
from rollcall.llm.segment_index import (
    Similarity,
    build_candidate_blocks,
    prefilter_candidates,
    summarize_sets,
)
from rollcall.operators.components import connected_components
from rollcall.workspace import materialize


def find_jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False,
    part_shingles: int = 250_000,
) -> DataFrame:
    """Return each row's document key, `n_shingles` and `component_id`, the smallest id in its connected component.

    Words are compared after ASCII lowercasing. Documents with identical shingle sets are first reduced to one
    representative. The index in `rollcall.llm.segment_index` then generates candidates with no false negatives, and
    these are verified against their words. Each task processes at most roughly twice `part_shingles` shingles; this
    setting does not affect the result.

    `count_links` adds `n_links`, the number of other documents each one matches. This requires comparing all pairs in a
    group of near duplicates, whereas components alone need about one comparison per member of a dense group.

    Texts without words, including nulls, match nothing, and long texts are not truncated. The similarity threshold is
    inclusive. Rows that share an id are treated as one document, represented by the text with the smallest hash, and
    all get its component. Rows with a null id match nothing and get a null component. Other columns are ignored, and
    an empty corpus gives an empty result.
    """
    texts = select_keyed_texts(docs)
    summaries = materialize(summarize_sets(texts, similarity))
    prefiltered = materialize(prefilter_candidates(texts, summaries, similarity))

    first_doc = F.min(F.struct(*DOCUMENT_KEY, "n_shingles")).alias("first")
    distinct_sets = prefiltered.groupBy("set_hash").agg(
        first_doc, F.count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets.select("set_hash", "first.*", "copies"))
    representatives = materialize(
        select_keyed_texts(join_annotations(docs, distinct_sets, "left_semi"))
        .drop("text_hash")
        .distinct()
    )

    candidates = materialize(
        build_candidate_blocks(representatives, similarity).join(
            distinct_sets.drop("set_hash", "text_hash"), "doc_id"
        )
    )
    verified = verify_blocks(
        candidates, representatives, similarity, count_links, part_shingles
    )
    components = connected_components(verified.select("a", "b")).withColumnRenamed(
        "node", "doc_id"
    )
    results = distinct_sets.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    output_columns = [
        *DOCUMENT_KEY,
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
    ]
    if count_links:
        link_counts = verified.groupBy("doc_id").agg(
            F.sum("n_links").alias("n_partners")
        )
        results = results.join(link_counts, "doc_id", "left")
        output_columns.append(
            (F.zeroifnull("n_partners") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            )
        )

    results_by_set = materialize(results.drop(*DOCUMENT_KEY, "n_shingles"))
    results_by_id = join_narrow_table(
        prefiltered.select("doc_id", "set_hash"),
        results_by_set,
        ["set_hash"],
        spread_by=["doc_id"],
    )
    return (
        summaries.drop("set_hash")
        .join(results_by_id, "doc_id", "left")
        .select(*output_columns)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows of `docs` whose id is null or the smallest in their component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    return drop_flagged_duplicates(
        docs,
        find_jaccard_components(docs, similarity),
        ~F.col("component_id").eqNullSafe(F.col("doc_id")),
    )
