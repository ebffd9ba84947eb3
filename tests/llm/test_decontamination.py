import random

import pytest

import corpus_pipeline
from rollcall.llm import decontamination, queries
from rollcall.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    report_leaks,
)
from rollcall.llm.edit_matching import EditMatcher
from rollcall.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_corpus,
    get_physical_plan,
    generate_text,
    read_table_rows,
)


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        prev_column, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_char != text_char),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def apply_random_edits(text, n_edits, rng, alphabet):
    """Corrupt the text with up to `n_edits` random insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_matcher_agrees_with_dynamic_programming(error_rate):
    rng = random.Random(error_rate)
    alphabet = "abá😀"
    patterns = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 9, 20, 32, 33, 64, 65, 130)
    ]
    max_edits = [int(len(pattern) * error_rate) for pattern in patterns]
    texts = ["", patterns[-1][:60], patterns[-1][60:]]
    for pattern, limit in list(zip(patterns, max_edits)) * 8:
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 9]))) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(
                pattern, rng.randint(limit, 2 * limit + 1), rng, alphabet
            )
            + suffix
        )
    expected = {
        (text_idx, pattern_idx): distance
        for text_idx, text in enumerate(texts)
        for pattern_idx, pattern in enumerate(patterns)
        if (distance := reference_edit_distance(pattern, text))
        <= max_edits[pattern_idx]
    }
    assert EditMatcher(patterns, max_edits).search(texts) == expected


FIRST = generate_text(1, 40)
SECOND = generate_text(2, 25)
ITEMS = [
    (1, FIRST),
    (1, FIRST),
    (2, SECOND),
    (None, generate_text(3, 20)),
    (3, None),
    (4, " "),
    (5, "ka lo"),
]
ROWS = [
    (1, f"{generate_text(4, 200_000)} {FIRST.upper().replace(' ', '  ')}"),
    (2, f"{SECOND[:50]}##{SECOND[52:]}\n{FIRST}"),
]
ROWS += [(3, FIRST[:150]), (4, None), (5, ""), (6, "ka lo"), (7, SECOND), (7, SECOND)]
ROWS += [(None, generate_text(3, 20)), (None, "x")]


@pytest.mark.parametrize("block_chars", [200, 1_000_000])
def test_report_is_independent_of_block_size(spark, block_chars):
    report = report_leaks(
        make_corpus(spark, ROWS),
        make_benchmark(spark, ITEMS),
        LeakRule(block_chars=block_chars),
    )
    leaks = [
        (1, [(1, 0)]),
        (2, [(1, 0), (2, 2)]),
        (7, [(2, 0)]),
        (7, [(2, 0)]),
        (None, [(None, 0)]),
    ]
    expected = [(n, True, matches) for n, matches in leaks] + [
        (n, False, []) for n in (3, 4, 5, 6, None)
    ]
    assert_same_rows(
        [(n, flag, list(map(tuple, matches))) for n, flag, matches in report.collect()],
        expected,
    )


@pytest.mark.parametrize("block_chars", [200, 1_000_000])
def test_drop_contaminated_preserves_clean_rows_and_schema(spark, block_chars):
    docs = make_corpus(spark, ROWS)
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, ITEMS), LeakRule(block_chars=block_chars)
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), [*ROWS[2:6], ROWS[-1]])


def test_single_block_plan_has_one_scan_and_no_join_or_shuffle(spark):
    plan = get_physical_plan(
        drop_contaminated(
            materialize(make_corpus(spark, ROWS[1:])), make_benchmark(spark, ITEMS)
        )
    )
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Join" not in plan and "Exchange" not in plan


def test_each_text_is_searched_once_per_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "materialize", lambda df: df)
    assert (
        get_physical_plan(
            find_leaks(make_corpus(spark, ROWS[1:]), make_benchmark(spark, ITEMS))
        ).count("ArrowEvalPython")
        == 1
    )


def test_passage_matching_detects_sufficiently_long_excerpts(spark):
    item = generate_text(5, 200, words_per_line=200)
    excerpts = [
        (start, f"#{item[start : start + 150]}#")
        for start in range(0, len(item) - 149, 7)
    ]
    rows = [
        *excerpts,
        (-1, item),
        (-2, item[-100:-50] + "##" + item[-48:]),
        (-3, item[300:380]),
        (-4, generate_text(6, 200)),
    ]
    report = report_leaks(
        make_corpus(spark, rows),
        make_benchmark(spark, [(9, item)]),
        LeakRule(passage_chars=100),
    )
    expected = [(start, [(9, 0)]) for start, _ in excerpts] + [
        (-1, [(9, 0)]),
        (-2, [(9, 2)]),
        (-3, []),
        (-4, []),
    ]
    assert_same_rows(
        [(n, list(map(tuple, matches))) for n, _, matches in report.collect()], expected
    )
    with pytest.raises(ValueError):
        LeakRule(passage_chars=5)


def test_query_and_pipeline_detect_partially_quoted_items(spark, tmp_path):
    item = generate_text(7, 59, words_per_line=59)
    data_dir = str(tmp_path)
    quotes = [" ".join(item.split()[start : start + 50]) for start in (0, 4, 9)] + [
        item[33:183]
    ]
    contaminated = [
        (n, f"{generate_text(10 + n, 80)} {quote} {generate_text(20 + n, 80)}")
        for n, quote in enumerate(quotes)
    ]
    clean = [(10, generate_text(30, 500)), (11, f"{generate_text(31, 80)} {item[:40]}")]
    docs = make_corpus(spark, contaminated + clean).select("doc_id", "text")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_benchmark(spark, [(9, item)]).write.parquet(f"{data_dir}/benchmark.parquet")

    report = queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated")
    assert_same_rows(
        report, [(n, True) for n, _ in contaminated] + [(n, False) for n, _ in clean]
    )
    assert_same_rows(corpus_pipeline.decontaminate(spark, docs, data_dir), clean)


def test_empty_tables(spark):
    assert drop_contaminated(
        make_corpus(spark, ROWS), make_benchmark(spark, [])
    ).count() == len(ROWS)
    assert drop_contaminated(
        make_corpus(spark, ROWS), make_benchmark(spark, [(1, None)])
    ).count() == len(ROWS)
    assert report_leaks(make_corpus(spark, []), make_benchmark(spark, ITEMS)).isEmpty()


def test_query_finds_all_exact_matches_and_respects_max_edit_distance(spark, datasets):
    docs, items = (
        {
            key: " ".join(text.lower().split())
            for key, text in read_table_rows(datasets["sample"], table, key, "text")
        }
        for table, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    report = collect_rows(queries.benchmark_leaks(spark, datasets["sample"]))
    distances = {
        (doc_id, leak["item_id"]): leak["distance"]
        for doc_id, _, leaks in report
        for leak in leaks
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    assert len(report) == len(docs)
    assert exact_matches and exact_matches == {
        pair for pair, distance in distances.items() if distance == 0
    }
    for doc_id, item_id in distances.keys() - exact_matches:
        assert (
            distances[doc_id, item_id]
            == reference_edit_distance(items[item_id], docs[doc_id])
            <= len(items[item_id]) / 10
        )
