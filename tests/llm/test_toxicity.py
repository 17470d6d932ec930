"""Test the ordinal model on known parameters and held-out labels. The "insults" are synthetic."""

from collections import Counter

import numpy as np
import pytest

from holdfast.llm.tables import read_corpus_table
from holdfast.llm.toxicity import (
    SeverityModel,
    SeverityTrainingConfig,
    fit_severity_model,
    fit_severity_model_from_flags,
    score_severity,
)
from holdfast.runtime import create_small_df
from tests.llm.corpus import create_docs_df, generate_text, with_conflicting_columns

MODEL = SeverityModel(
    ("zog", "vrap-"), (3.0, 5.0), grades=(0, 1, 3), thresholds=(3.0, 5.0)
)

# Words that appear only in toxic texts, according to the labels of the larger sample dataset.
SAMPLE_INSULTS_PATTERN = (
    r"(?iU)\b((clown|disgusting|idiot|loser|moron|pathetic|scum|stupid|trash|worthless)"
    r"|achkeit(en|er)|achlich(ein|er|pf|sch|tz|zu|ü)|boco(as|ción|es|os)"
    r"|bomente(ado|ar|bo|ci|co|es|ga|ja|ll|mente|rr|ta|ó)"
    r"|réeux(ai|an|elle|le|oi|on|pa|re|tre|é|ê)|réê(ou|è))\b"
)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, grade int")


def test_fit_recovers_shared_weights_and_ordered_thresholds(spark):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, (6000, 2)) * (rng.random((6000, 2)) < 0.15)
    latent = np.log1p(counts) @ [3, 5] + rng.logistic(size=len(counts))
    texts = [
        "plain words " + "zog " * n_mild + "vex " * n_severe
        for n_mild, n_severe in counts
    ]
    grades = [*enumerate(np.digitize(latent, [3, 5, 8])), (None, 2), (0, None), (-1, 7)]
    model = fit_severity_model(
        create_docs_df(spark, enumerate(texts)), create_labels_df(spark, grades * 2)
    )
    assert model.grades == (0, 1, 2, 3)
    weights_by_word = Counter()
    for marker, weight in zip(model.markers, model.weights, strict=True):
        weights_by_word[marker.removesuffix("-")] += weight
    assert weights_by_word == pytest.approx({"zog": 3, "vex": 5}, rel=0.07)
    assert model.thresholds == pytest.approx((3, 5, 8), rel=0.07)


def test_scores_match_formula_on_edge_case_rows(spark):
    margins = {
        None: 0,
        "": 0,
        "zogs and vra": 0,
        "ZOG, zog!": 3 * np.log(3),
        generate_text(1, 400_000) + " «Vrapping»/vrap": 5 * np.log(3),
    }
    docs = with_conflicting_columns(
        create_docs_df(spark, [(None, text) for text in margins] * 2), "grade", "found"
    )
    result = score_severity(docs, MODEL).collect()
    assert len(result) == 10
    for row in result:
        prob_above = 1 / (1 + np.exp(np.array(MODEL.thresholds) - margins[row.text]))
        assert (row.expected_severity, row.toxic_probability) == pytest.approx(
            (prob_above @ [1, 2], prob_above[0])
        )
        assert (row.grade, row.toxic, row.found) == (
            (prob_above > 0.5) @ [1, 2],
            prob_above[0] > 0.5,
            "mine",
        )


@pytest.mark.parametrize(
    ("grades", "severity"), [([], 0), ([(1, 2)], 2), ([(1, 0), (2, 1)], 0.5)]
)
def test_predicts_mean_grade_with_too_few_labels(spark, grades, severity):
    docs = create_docs_df(spark, [(1, "zog"), (2, None)])
    scored = score_severity(
        docs, fit_severity_model(docs, create_labels_df(spark, grades))
    )
    assert [row.expected_severity for row in scored.collect()] == pytest.approx(
        [severity] * 2
    )
    assert score_severity(create_docs_df(spark, []), MODEL).collect() == []


def test_predicts_held_out_flags_from_bounded_training_sample(spark, data_root):
    docs, flags = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_severity_model_from_flags(
        docs, flags.where("doc_id % 4 > 0"), training=SeverityTrainingConfig(2500)
    )
    held_out_labels = flags.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS flagged"
    )
    rows = (
        score_severity(docs.join(held_out_labels, "doc_id"), model)
        .drop("text")
        .toPandas()
    )
    assert model.grades == (0, 1, 2, 3)
    assert (
        rows.toxic[rows.flagged].mean() > 0.95
        and rows.toxic[~rows.flagged].mean() < 0.005
    )


def test_learns_weights_for_many_rare_insults(spark):
    insults = [f"{n:04}zog" for n in range(1200)]
    texts = [f"plain {insult} {insult}" for insult in insults] * 3 + ["plain"] * 6000
    grades = [(n, int("zog" in text)) for n, text in enumerate(texts)]
    model = fit_severity_model(
        create_docs_df(spark, enumerate(texts)), create_labels_df(spark, grades)
    )
    scored = score_severity(
        create_docs_df(spark, enumerate([*texts[:1200], "plain"])), model
    )
    *insult_probs, plain_prob = (
        row.toxic_probability for row in sorted(scored.collect())
    )
    assert min(insult_probs) > max(plain_prob, 0.5)


def test_detects_unlabelled_insults_in_every_language(spark, sample_dir):
    docs, flags = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    unlabelled = docs.join(flags, "doc_id", "left_anti")
    scored = score_severity(unlabelled, fit_severity_model_from_flags(docs, flags))
    rows = (
        scored.withColumn("insulting", scored.text.rlike(SAMPLE_INSULTS_PATTERN))
        .drop("text")
        .toPandas()
    )
    recall = rows[rows.insulting].groupby("lang").toxic.mean()
    assert len(recall) == 4 and recall.min() > 0.5
    assert rows.toxic[~rows.insulting].mean() < 0.005
