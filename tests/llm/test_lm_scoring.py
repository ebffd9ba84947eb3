import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.lm_scoring import score_texts
from rollcall.llm.ppm import N_SYMBOLS, score_ngrams
from tests.comparing import assert_same_rows
from tests.llm.corpora import ascii_words, make_corpus, generate_text, read_table_rows


def count_byte_ngrams(text, order):
    data = (
        b"\xff" * order
        + "".join(f"{word} " for word in ascii_words(text)).encode()
        + b"\xfe"
    )
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def expected_scores(rows, is_held_out, order):
    """Yield reference scores from textbook PPM with byte exclusion and from the unigram baseline."""
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    word_counts = Counter(
        token for text in train_texts for token in [*ascii_words(text), None]
    )
    ngram_counts = Counter()
    for text in train_texts:
        ngram_counts.update(count_byte_ngrams(text, order))
    next_byte_counts = defaultdict(Counter)
    for (context, byte), n in ngram_counts.items():
        for start in range(order + 1):
            next_byte_counts[context[start:]][byte] += n

    @cache
    def log10_prob(context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in next_byte_counts[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return math.log10(
                    escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
                )
            escape_prob *= (
                len(counts) / (sum(counts.values()) + len(counts)) if counts else 1
            )
            excluded.update(counts)
        return math.log10(escape_prob / (255 - len(excluded)))

    total = word_counts.total()
    for doc_id, text in rows:
        tokens = [*ascii_words(text), None]
        baseline = sum(
            math.log10(
                (word_counts[token] + 0.5) / (total + 0.5 * (len(word_counts) + 1))
            )
            for token in tokens
        )
        score = sum(
            n * log10_prob(*ngram)
            for ngram, n in count_byte_ngrams(text, order).items()
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in word_counts for token in tokens
        ), total, baseline, score


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(6, 2_000), (0, 0)])
def test_scores_match_reference_with_small_broadcast_limits(
    spark, order, broadcast_bytes
):
    rows = [(n, generate_text(n, 40)) for n in range(30)] + [
        (30, "Zq 😀 \0 ÉÉ"),
        (33, None),
        (34, ""),
        (35, " \t a\xa0b\r\n"),
    ]
    rows += [
        (37, generate_text(1, 30_000)),
        (38, "twice"),
        (38, "twice"),
        (None, "no id"),
    ]
    scored_df = score_texts(
        make_corpus(spark, rows),
        F.col("doc_id") % 3 == 0,
        order=order,
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        scored_df,
        expected_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
        ),
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    train_counts = Counter(b"abracadabra abba"[i : i + 3] for i in range(14))
    ngrams = {
        context + bytes([byte])
        for context in (b"ab", b"ra", b"za", b"zz")
        for byte in range(N_SYMBOLS)
    }
    rows = [
        (int.from_bytes(ngram, "big"), 1, train_counts[ngram])
        for ngram in ngrams | set(train_counts)
    ]
    scores = dict(
        score_ngrams(spark.createDataFrame(rows, ["unit", "n_all", "n_train"]), 2)
        .drop("n_all")
        .collect()
    )
    totals = Counter()
    for ngram in ngrams:
        totals[ngram[:2]] += 10 ** scores[int.from_bytes(ngram, "big")]
    assert list(totals.values()) == pytest.approx([1] * 4)


def test_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(make_corpus(spark, [(1, "ab")]), F.lit(True))
    assert_same_rows(untrained_scores, [(1, True, 2, 0, 0, 0.0, -4 * math.log10(255))])
    assert score_texts(make_corpus(spark, []), F.lit(False)).isEmpty()


def test_query(spark, datasets):
    rows = read_table_rows(datasets["sample"], "documents", "doc_id", "text")
    expected = expected_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1, order=4
    )
    assert_same_rows(queries.language_model_scores(spark, datasets["sample"]), expected)
