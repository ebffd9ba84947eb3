import random

from pyspark.sql import functions as F

from rollcall.llm import corpus as shared
from rollcall.llm import queries
from rollcall.llm.line_dedup import remove_repeated_lines, report_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, read_table_rows


def expected_texts(rows, window=3):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (i, line.encode().strip())
            for i, line in enumerate(lines)
            if line.encode().strip()
        ]
        for start in range(len(non_blank_lines) - window + 1):
            indices, contents = zip(*non_blank_lines[start : start + window])
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        deduped_text = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
            if removed_indices
            else text
        )
        results[doc_id, text] = (doc_id, deduped_text, len(lines), len(removed_indices))
    return [results[row] for row in rows]


def make_edge_case_rows():
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", "é", " a\r", "", " \t"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(80)]
    long_text = generate_text(1, 60_000, words_per_line=3)
    return rows + [
        (100, None),
        (101, long_text),
        (101, long_text),
        (102, f"new\n{long_text}\nend"),
        (None, long_text),
        (-5, "a\nb\nc"),
    ]


def test_removes_repeated_windows_after_first_occurrence(spark):
    rows = make_edge_case_rows()
    assert_same_rows(
        report_repeated_lines(make_corpus(spark, rows)).drop("ranges"),
        expected_texts(rows),
    )


def test_skewed_window_without_broadcast_joins(spark, without_broadcasts, monkeypatch):
    monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", 0)
    rows = [(n, f"own {n}\nHome\nAbout\nown again {n}") for n in range(6_000)]
    assert_same_rows(
        report_repeated_lines(make_corpus(spark, rows), window=2).drop("ranges"),
        expected_texts(rows, 2),
    )


def test_overlapping_windows_merge_into_ranges(spark):
    docs = make_corpus(spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd")])
    ranges = report_repeated_lines(docs).filter("doc_id = 2").first().ranges
    assert list(map(tuple, ranges)) == [(1, 6), (7, 10)]


def test_dedup_preserves_schema_and_drops_only_emptied_documents(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "né\na\nb\nc"), (4, ""), (5, None)]
    docs = make_corpus(spark, rows).withColumn("n_chars", F.lit(99).cast("long"))
    deduped_df = remove_repeated_lines(docs, length_column="n_chars")
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (1, "a\nb\nc", 99, 7),
        (3, "né", 2, 7),
        (4, "", 99, 7),
        (5, None, 99, 7),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_chars", "ranges"), expected)


def test_empty_corpus(spark):
    assert report_repeated_lines(make_corpus(spark, [])).isEmpty()


def test_query(spark, datasets):
    rows = read_table_rows(datasets["sample"], "documents", "doc_id", "text")
    assert_same_rows(
        queries.repeated_lines(spark, datasets["sample"]).drop("ranges"),
        expected_texts(rows),
    )
