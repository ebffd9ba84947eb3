from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.llm import corpus as shared
from rollcall.llm import queries, statements
from rollcall.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    sha256,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, run_duckdb_query

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    (1, "Ab"),
    (2, "aB"),
    (3, "Éb"),
    (4, "éb"),
    (5, "éB"),
    (6, None),
    (7, ""),
    (8, "ab "),
    (9, LONG_TEXT),
    (10, LONG_TEXT),
]
ROWS += [
    (11, LONG_TEXT + "!"),
    (12, "twice"),
    (12, "twice"),
    (None, "ab"),
    (None, "no id"),
]


def expected_groups(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def colliding(text):
    return sha256((F.length(text) % 2).cast("string"))


@pytest.mark.parametrize(
    ("keep", "choose", "digest"),
    [("smallest", min, sha256), ("largest", max, colliding)],
)
def test_groups_by_byte_equality_despite_hash_collisions(spark, keep, choose, digest):
    groups = find_exact_duplicate_groups(
        make_corpus(spark, ROWS), normalize=shared.lower_ascii, keep=keep, digest=digest
    )
    assert_same_rows(groups.drop("text_hash", "digest"), expected_groups(ROWS, choose))


def test_skewed_group_without_broadcast_joins(spark, without_broadcasts, monkeypatch):
    monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", 0)
    rows = [(n, "hot" if n % 2 else f"text {n // 6}") for n in range(16_000)] + [
        (None, "hot")
    ]
    groups = find_exact_duplicate_groups(make_corpus(spark, rows))
    assert_same_rows(groups.drop("text_hash", "digest"), expected_groups(rows, min))


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = make_corpus(
        spark, [(2, "a"), (1, "a"), (1, "a"), (3, "A"), (4, None), (5, ""), (None, "b")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "a"), (3, "A"), (4, None), (None, "b")],
    )


def test_empty_corpus(spark):
    assert find_exact_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, datasets):
    data_dir = datasets["sample"]
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_duckdb_query(statements.EXACT_DUPLICATES, data_dir),
    )
