"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.randomness import (
    TOKEN_ENCODINGS,
    benjamini_hochberg,
    run_randomness_tests,
)
from rollcall.llm.secret_scan import find_secrets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_corpus,
    get_physical_plan,
    generate_text,
    read_table_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_FORMATS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def expected_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(encoding, length, seed):
    return "".join(
        random.Random(f"{encoding}{seed}").choices(
            "".join(TOKEN_ENCODINGS[encoding]), k=length
        )
    )


def detect_spans(spark, texts):
    spans_by_doc = dict(
        collect_rows(find_secrets(make_corpus(spark, enumerate(texts))))
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_known_format_spans_use_code_point_offsets(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "\n",
    ]
    parts += ["AKIA", "Q7" * 7, "0a1b" * 2, "x"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=secret: abcdefghijklmnop",
        "😀 password=0123456789abcdef00\n" * 20_000,
    ]
    for text, spans in zip(texts, detect_spans(spark, texts)):
        assert [span for span in spans if span[0] != "random"] == expected_spans(text)


def test_statistics_of_random_tokens_are_standard_normal(spark):
    tokens = [
        (n, random_token(encoding, 80, n), encoding)
        for encoding in ("hex", "base36", "base62")
        for n in range(500)
    ]
    stats_df = make_corpus(spark, tokens).select(
        "source", run_randomness_tests(F.col("text")).alias("tests")
    )
    rows = stats_df.select("source", "tests.*").collect()
    assert sum(row.source == row.encoding for row in rows) >= 0.99 * len(rows)
    for stat_name in ("uniformity", "runs", "serial"):
        assert statistics.mean(row[stat_name] for row in rows) == pytest.approx(
            0, abs=0.1
        )
        assert statistics.stdev(row[stat_name] for row in rows) == pytest.approx(
            1, abs=0.1
        )


def test_random_token_recall_increases_with_length(spark):
    cases = [
        (length, encoding, n)
        for length in (20, 40)
        for encoding in TOKEN_ENCODINGS
        if encoding != "hex"
        for n in range(25)
    ]
    detected = detect_spans(
        spark,
        [
            f"é key {random_token(encoding, length, n)} end"
            for length, encoding, n in cases
        ],
    )
    hits = [
        length
        for (length, _, _), spans in zip(cases, detected)
        if ("random", 6, 6 + length) in spans
    ]
    assert 0.75 * 200 <= hits.count(20) < hits.count(40)
    assert hits.count(40) >= 0.97 * 200


def test_detects_short_random_keys_but_not_identifiers(spark):
    lengths = range(16, 20)
    cases = [
        (length, encoding, n)
        for length in lengths
        for encoding in ("base32", "upper_hex")
        for n in range(50)
    ]
    identifiers = [
        "getUserSettings2",
        "release-2024-notes",
        "Internationalize",
        "/usr/lib/python3",
        "MAX_RETRY_COUNT_2",
    ]
    detected = detect_spans(
        spark,
        [
            f"é key {random_token(encoding, length, n)} end"
            for length, encoding, n in cases
        ]
        + identifiers,
    )
    hits = [
        length
        for (length, _, _), spans in zip(cases, detected)
        if ("random", 6, 6 + length) in spans
    ]
    assert all(hits.count(length) >= 60 for length in lengths)
    assert detected[len(cases) :] == [[]] * len(identifiers)


def test_long_non_random_tokens_are_not_flagged(spark):
    tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONSETTINGS",
        "getUserAccountSettingsById2",
        "a-long-slug-of-an-article-from-2024",
        "/usr/local/lib/python3/site-packages",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "A1" * 30,
        "x9" * 100_000,
        generate_text(0, 500),
    ]
    assert detect_spans(spark, tokens) == [[]] * len(tokens)


def test_benjamini_hochberg_uses_step_up_procedure(spark):
    def discoveries(*p_values):
        return benjamini_hochberg(
            F.array(*(F.struct(F.lit(p).cast("double").alias("p")) for p in p_values)),
            0.05,
        )["p"]

    row = (
        spark.range(1)
        .select(
            discoveries(0.9, 0.03, None, 0.02),
            discoveries(0.04),
            discoveries(0.04, 0.9),
        )
        .first()
    )
    assert list(row) == [[0.02, 0.03], [0.04], []]


def test_null_ids_duplicate_rows_and_empty_input(spark):
    secrets_df = find_secrets(
        make_corpus(spark, [(None, "f" * 16), (1, "f" * 16), (1, "f" * 16)])
    )
    assert_same_rows(
        secrets_df.select("doc_id", F.size("spans")), [(None, 1), (1, 1), (1, 1)]
    )
    assert find_secrets(make_corpus(spark, [])).isEmpty()


def test_query_runs_without_python_udfs_or_shuffle(spark, datasets):
    def expected_row(doc_id, text):
        spans = expected_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_FORMATS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    result = queries.secret_spans(spark, datasets["sample"])
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    assert_same_rows(
        result,
        [
            expected_row(*row)
            for row in read_table_rows(
                datasets["sample"], "documents", "doc_id", "text"
            )
        ],
    )


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    # These keys are fake test values.
    key = random_token("base62", 40, 0)
    cases = [
        ("😀 password=0123456789abcdef", (1, 0, 1), "assign:2:27,hex:11:27", ""),
        ('"API_Key" : "AKIAQ7Q7Q7Q7Q7Q7Q7"', (1, 1, 0), "assign:1:31,access:13:31", ""),
        ("0123456789abcdeapikey=twelve_chars", (1, 0, 1), "hex:0:16,assign:15:34", ""),
        ("password = elevenchars", (0, 0, 0), "", ""),
        (f"token: {key} or {key}", (1, 0, 0), "assign:0:47", ",random:51:91"),
        (None, (0, 0, 0), "", ""),
    ]
    make_corpus(spark, enumerate(text for text, *_ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(known_spans.encode()).hexdigest(),
            known_spans + random_spans,
            random_spans.count("random"),
        )
        for doc_id, (_, counts, known_spans, random_spans) in enumerate(cases)
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)
