"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    drop_flagged_duplicates,
    join_annotations,
    join_narrow_table,
    text_or_empty,
)
from rollcall.workspace import materialize

TextFunction = Callable[[Column], Column]

_HASH_BYTES = 16


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicate_groups(
    docs: DataFrame,
    *,
    normalize: TextFunction = lambda text: text,
    keep: Literal["smallest", "largest"] = "smallest",
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return each row's key, the `keep_id` and `group_size` of its duplicate group, a `kept` flag, and its `digest`.

    Texts are duplicates if they are byte-identical after `normalize`. They are grouped by the first 128 bits of
    `digest`. Only texts that share a hash are reread and compared, and each task shuffles one copy of each, so even a
    text that makes up a third of the corpus causes no skew. Distinct texts with colliding hashes get separate groups.

    Null and empty texts form one group, and texts of any length are compared in full. Repeated rows each count toward
    `group_size` and get identical results. A null ID is kept only if its group has no non-null ID. Other columns are
    ignored, and an empty corpus returns an empty result.
    """
    content = normalize(text_or_empty())
    keep_id_agg = {"smallest": F.min, "largest": F.max}[keep]("doc_id").alias("keep_id")
    content_hash = F.substring("digest", 1, _HASH_BYTES)

    hashed = materialize(
        docs.select(*document_key(), digest(content).alias("digest"))
    ).withColumn("hash", content_hash)
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = join_narrow_table(
        hashed, duplicate_hashes, ["hash"], spread_by=DOCUMENT_KEY, how="inner"
    )
    candidates = materialize(candidates.select(*DOCUMENT_KEY, "hash").distinct())

    texts = docs.select("doc_id", "text")
    candidate_texts = join_annotations(texts, candidates, "inner")
    contents = candidate_texts.select(
        texts["doc_id"], "text_hash", "hash", content.alias("content")
    )
    content_groups = contents.groupBy("hash", "content").agg(
        keep_id_agg, F.count("*").alias("group_size")
    )
    hash_groups = materialize(
        content_groups.groupBy("hash").agg(
            F.min("keep_id").alias("keep_id"),
            F.min("group_size").alias("group_size"),
            (F.count("*") > 1).alias("collided"),
        )
    )

    grouped = join_narrow_table(
        hashed, hash_groups, ["hash"], spread_by=DOCUMENT_KEY
    ).fillna({"collided": False})
    collisions = hash_groups.filter("collided").select("hash")
    if not collisions.isEmpty():
        colliding = join_narrow_table(
            contents, collisions, ["hash"], spread_by=DOCUMENT_KEY, how="inner"
        )
        resolved = colliding.join(content_groups, ["hash", "content"]).withColumn(
            "digest", digest(F.col("content"))
        )
        grouped = grouped.filter(~F.col("collided")).unionByName(
            resolved, allowMissingColumns=True
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return grouped.select(
        *DOCUMENT_KEY,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs` using `find_exact_duplicate_groups`, preserving all columns. Repeated rows are kept once."""
    return drop_flagged_duplicates(
        docs, find_exact_duplicate_groups(docs, **options), ~F.col("kept")
    )
