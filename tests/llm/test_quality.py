import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.quality import drop_low_quality, fit_quality_rules, score_quality
from rollcall.llm.rule_ensemble import RuleLearner
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_corpus, generate_text, read_table_rows


def make_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_rules_learn_feature_interaction_and_satisfy_lasso_kkt_conditions(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4_000) for name in ("a", "b", "c", "d")}
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7) | (features["c"] > 0.9)
    labels = (true_labels ^ (rng.random(4_000) < 0.05)).astype(int)
    learner = RuleLearner(penalty=0.003, noise=0)
    rules = learner.fit(
        {name: values[:3_000] for name, values in features.items()}, labels[:3_000]
    )
    assert 2 <= len(rules.weights) <= 30
    assert len(str(rules).splitlines()) == 1 + len(rules.weights)

    features_df = spark.createDataFrame(pa.table(features))
    scores = np.array(
        collect_rows(features_df.select(rules.probability(F.struct(*features))))
    ).ravel()
    assert np.mean((scores >= 0.5)[3_000:] == true_labels[3_000:]) >= 0.98
    residuals = (labels - scores)[:3_000]
    assert residuals.mean() == pytest.approx(0, abs=1e-4)
    for rule, weight in rules.weights.items():
        rule_mask = np.all([condition.holds(features) for condition in rule], axis=0)[
            :3_000
        ]
        assert np.mean(residuals * rule_mask) == pytest.approx(
            np.sign(weight) * learner.penalty, rel=0.1
        )


def test_filter_handles_edge_case_rows(spark):
    train_rows = [
        (n, make_junk_text(n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    rules = fit_quality_rules(
        make_corpus(spark, train_rows + train_rows[:5]),
        make_labels(spark, labels),
        max_rows=150,
    )

    good_rows = [
        (1, generate_text(1_000, 80)),
        (1, generate_text(1_000, 80)),
        (None, generate_text(1_001, 50)),
        (2, generate_text(1_002, 100_000)),
    ]
    docs = make_corpus(
        spark, [*good_rows, (3, make_junk_text(1_003)), (None, make_junk_text(1_004))]
    )
    filtered_df = drop_low_quality(docs, rules)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text", "score"), [(*row, 7) for row in good_rows]
    )

    blank_scores = [
        row.score
        for row in score_quality(
            make_corpus(spark, [(1, None), (2, "")]), rules
        ).collect()
    ]
    assert 0 <= blank_scores[0] == blank_scores[1] <= 1
    assert drop_low_quality(make_corpus(spark, []), rules).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (1, 1)], 1 / 3)],
)
def test_too_few_labels_give_a_constant_score(spark, labels, score):
    docs = make_corpus(spark, [(1, "a"), (2, None)])
    scored_df = score_quality(docs, fit_quality_rules(docs, make_labels(spark, labels)))
    assert_same_rows(scored_df.select("score"), [(score,), (score,)])


def test_query_is_accurate_on_held_out_labels(spark, datasets):
    rows = {
        row.doc_id: row
        for row in queries.quality_scores(spark, datasets["sample"]).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    labels = read_table_rows(datasets["sample"], "labels", "doc_id", "quality")
    assert (
        np.mean(
            [rows[n].predicted == quality for n, quality in labels if rows[n].held_out]
        )
        >= 0.95
    )
