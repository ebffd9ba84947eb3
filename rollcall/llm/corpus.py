"""Column expressions and joins shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.groups import skew_aware_join
from rollcall.workspace import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Identifies a document even if IDs are null or duplicated. Rows with the same key are duplicates and are treated alike.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Narrow tables are counted and broadcast up to this many rows (about 100 MB). Larger ones are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty(column))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. ASCII-only text uses Spark's much faster `lower`."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark doesn't eliminate common subexpressions inside higher-order array functions.
    """
    return F.transform(F.array(value), func)[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def document_key() -> list[Column]:
    """The columns of `DOCUMENT_KEY`, computed from a corpus."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text, using the types that Python tasks expect."""
    keyed_texts = docs.select(*document_key(), sanitize_utf8().alias("text"))
    return keyed_texts.withColumn("doc_id", F.col("doc_id").cast("long"))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str, weight: Column | None = None
) -> DataFrame:
    """Join a corpus, or just its keys, to a narrow, materialized `annotations` table on `DOCUMENT_KEY`.

    A small table is broadcast to avoid shuffling the texts; each annotation counts as `weight` rows (default 1) toward
    the broadcast threshold. A larger table uses a shuffle hash join to avoid sorting the texts.
    """
    n_rows = (
        annotations.agg(F.count("*") if weight is None else F.sum(weight)).first()[0]
        or 0
    )
    text_hash = (
        F.xxhash64(docs["text"]) if "text" in docs.columns else docs["text_hash"]
    )
    condition = docs["doc_id"].eqNullSafe(annotations["doc_id"]) & (
        text_hash == annotations["text_hash"]
    )
    return docs.join(
        annotations.hint(
            "broadcast" if n_rows <= MAX_BROADCAST_ROWS else "shuffle_hash"
        ),
        condition,
        how,
    )


def drop_flagged_duplicates(
    docs: DataFrame, dedup_results: DataFrame, is_duplicate: Column
) -> DataFrame:
    """Drop documents whose key is flagged by `is_duplicate` in `dedup_results`, and deduplicate repeated rows."""
    flags = materialize(
        dedup_results.groupBy(*DOCUMENT_KEY)
        .agg(F.bool_or(is_duplicate).alias("is_copy"), F.count("*").alias("n_rows"))
        .filter(F.col("is_copy") | (F.col("n_rows") > 1))
    )
    unique_docs = join_annotations(docs, flags, "left_anti")
    repeated_keys = flags.filter(~F.col("is_copy"))
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_annotations(docs, repeated_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def join_narrow_table(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a narrow, materialized `table` that has one row per key.

    Uses a broadcast join if the table is small, and a salted join otherwise.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), list(keys), how)
    return skew_aware_join(df, table, keys, spread_by=spread_by, how=how)


def qualify_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Return the columns of `docs`, with `overrides` applied, as references that stay unambiguous after a join."""
    return [
        overrides.get(name, docs["`" + name.replace("`", "``") + "`"]).alias(name)
        for name in docs.columns
    ]


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with any column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
