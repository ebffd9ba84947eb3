import math
from collections import Counter
from fractions import Fraction

import pytest

from rollcall.llm import corpus as shared
from rollcall.llm import queries
from rollcall.llm.mixing import Mixture, mix_sources, named_weights, plan_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import ascii_words, make_corpus, generate_text, read_table_rows

ROWS = [
    (n, generate_text(n, 10 + n % 30), ("big", "big", "Zed", "é", None)[n % 5])
    for n in range(1_500)
]
ROWS += [
    (2_000, "tiny source", "c"),
    (2_001, None, "wordless"),
    (2_002, "", "big"),
    (2_003, generate_text(1, 50_000), "long"),
]
ROWS += [
    (None, "no id", "big"),
    (2_004, "said twice", "big"),
    (2_004, "said twice", "big"),
]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(ascii_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        size_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def check_plan(plan_df, rows, tolerance):
    sizes, targets = expected_targets(rows)
    expected = [
        (n, source, len(ascii_words(text)), sizes[source], float(targets[source]))
        for n, text, source in rows
    ]
    actual = collect_rows(
        plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")
    )
    assert_same_rows([row[:5] for row in actual], expected)
    sampled_sizes = Counter()
    for _, source, size, _, _, copies in actual:
        sampling_rate = Fraction(targets[source], sizes[source] or 1)
        assert math.floor(sampling_rate) <= copies <= math.ceil(sampling_rate)
        sampled_sizes[source] += size * copies
    assert sampled_sizes == pytest.approx(
        {source: float(target) for source, target in targets.items()}, rel=tolerance
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    rows = [row for row in ROWS if row[2] != "long"]
    check_plan(
        plan_mix(make_corpus(spark, rows), queries.STANDARD_MIXTURE),
        rows,
        tolerance=0.02,
    )


def test_copies_match_plan_regardless_of_row_order_and_partitioning(
    spark, without_broadcasts, monkeypatch
):
    docs = make_corpus(spark, ROWS)
    planned_copies = collect_rows(
        plan_mix(docs, queries.STANDARD_MIXTURE).select("doc_id", "copies")
    )
    monkeypatch.setattr(shared, "MAX_BROADCAST_ROWS", 0)
    mixed_df = mix_sources(
        make_corpus(spark, reversed(ROWS)).repartition(5), queries.STANDARD_MIXTURE
    )
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    expected = [
        (doc_id, i + 1, 7) for doc_id, copies in planned_copies for i in range(copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "copy_no", "draw"), expected)


def test_single_draw_rounds_sampling_rate_stochastically(spark):
    docs = make_corpus(
        spark,
        [(n, "word", "ab"[n % 2]) for n in range(8_000)] + [(-1, "word", "unnamed")],
    )
    plan_df = plan_mix(docs, Mixture(named_weights({"a": 3, "b": 17}), draws=1))
    mean_copies = dict(plan_df.groupBy("source").avg("copies").collect())
    assert mean_copies == pytest.approx({"a": 0.3, "b": 1.7, "unnamed": 0}, abs=0.025)


def test_empty_corpus(spark):
    assert plan_mix(make_corpus(spark, []), queries.STANDARD_MIXTURE).isEmpty()


def test_query(spark, datasets):
    plan_df = queries.source_mix(spark, datasets["sample"])
    check_plan(
        plan_df,
        read_table_rows(datasets["sample"], "documents", "doc_id", "text", "source"),
        tolerance=0.03,
    )
    assert plan_df.filter("taken <> size * copies").isEmpty()
