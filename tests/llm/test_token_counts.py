import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollcall.llm import queries
from rollcall.llm.token_counts import TokenCounter, count_tokens
from rollcall.llm.transducer import Transducer
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, read_table_rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = FOLDER / queries.TOKENIZER_FILE


def reference_token_counts(texts):
    encodings = Tokenizer.from_file(str(TOKENIZER_PATH)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def assert_counts_match(texts, **counter_kwargs):
    counts = (
        TokenCounter(TOKENIZER_PATH.read_text("utf-8"), **counter_kwargs)
        .count(texts)
        .tolist()
    )
    assert [
        text[:200]
        for text, actual, expected in zip(texts, counts, reference_token_counts(texts))
        if actual != expected
    ] == []


def test_scan_is_exact_for_non_synchronizing_transducer():
    chunks = np.random.default_rng(0).integers(0, 10, (300, 11))
    transducer = Transducer(
        lambda state, symbol: divmod(state + symbol, 7)[::-1],
        start=0,
        max_transitions=20,
    )
    assert (
        transducer.emitted_per_chunk(chunks, lanes=64).cumsum().tolist()
        == (chunks.sum(1).cumsum() // 7).tolist()
    )


def test_contractions_special_tokens_and_composed_characters():
    rng = random.Random(0)
    parts = [
        *"''''sStrevlmd  \n\t!.1²ΣİßǅЖ漢😀\u0301\u0338\xa0\x85\x1c\0\u200b <>",
        "the",
        "ing",
        "</w>",
        "하",
    ]
    parts += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    assert_counts_match(
        ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(3_000)]
    )


def test_characters_across_unicode_scripts():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 997),
    ]
    sampled = [cp for cp in code_points if cp < 0x3400 or cp % 5 == 0]
    assert_counts_match(
        [
            " ".join(f"a{chr(cp)}!" for cp in sampled[n : n + 20])
            for n in range(0, len(sampled), 20)
        ]
    )


def test_concatenated_vocabulary_tokens():
    rng = random.Random(1)
    vocabulary = Tokenizer.from_file(str(TOKENIZER_PATH)).get_vocab()
    subwords = sorted(
        token.removesuffix("</w>") for token in vocabulary if token.isascii()
    )
    assert_counts_match(["".join(rng.choices(subwords, k=6)) for _ in range(3_000)])


def test_multi_chunk_pretokens_with_transition_table_reset():
    texts = [
        "b" + "a" * 50_001,
        "ha" * 20_000,
        "x" + "!" * 30_000,
        generate_text(0, 200_000).replace(" ", ""),
    ]
    assert_counts_match(texts, max_transitions=100)


def test_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, "it's né"),
        (4, "it's né"),
        (5, generate_text(0, 100_000)),
    ]
    counts = reference_token_counts([text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), n)
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert_same_rows(
        count_tokens(make_corpus(spark, rows), str(TOKENIZER_PATH)), expected
    )
    assert count_tokens(make_corpus(spark, []), str(TOKENIZER_PATH)).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(make_corpus(spark, []), str(FOLDER / "byte_bpe_50k.json"))


def test_query(spark, datasets):
    ids, texts = zip(
        *read_table_rows(datasets["sample"], "documents", "doc_id", "text")
    )
    counts = reference_token_counts(texts)
    expected = [
        (n, len(text.encode()), count, count > 2_048)
        for n, text, count in zip(ids, texts, counts)
    ]
    assert_same_rows(queries.token_counts(spark, datasets["sample"]), expected)
