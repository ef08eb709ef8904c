"""Quality and toxicity classifier tests on held-out data. All texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from foldcast.core.tables import create_local_table
from foldcast.llm.counterfactuals import IdentitySwapper
from foldcast.llm.quality import STATISTICS, QualityClassifier, text_statistics
from foldcast.llm.toxicity import ToxicityClassifier, TrainingConfig
from tests.helpers import to_tuples
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def labelled(spark, examples):
    """Return document and label DataFrames, adding duplicate, null, invalid and orphan labels."""
    texts, labels = zip(*examples)
    labels_df = [
        *enumerate(labels),
        (0, labels[0]),
        (1, None),
        (2, 7),
        (None, 1),
        (10**6, 1),
    ]
    labels_df = create_local_table(spark, labels_df, "doc_id long, quality int")
    labels_df = labels_df.selectExpr("*", "quality AS toxic")
    return documents(spark, enumerate(texts), "doc_id long, text string"), labels_df


def generate_quality_examples(seeds):
    corruptors = [
        str.upper,
        lambda t: t.replace(" ", " | "),
        lambda t: " ".join(t.split()[:3] * 30),
    ]
    for seed in seeds:
        text = generate_text(seed, 40 + seed % 300)
        yield (corruptors[seed % 3](text), 0) if seed % 4 == 0 else (text, 1)


@pytest.fixture(scope="module")
def quality(spark):
    return QualityClassifier.fit(
        *labelled(spark, list(generate_quality_examples(range(200))))
    )


def test_quality_classifier_separates_corrupted_text_from_prose(quality):
    texts, labels = zip(*generate_quality_examples(range(200, 500)))
    assert ((quality.probabilities(pa.array(texts)) >= 0.5) == labels).all()
    text_with_trailing_spam = generate_text(1, 300) + " buy now" * 2000
    assert quality.probabilities(pa.array([text_with_trailing_spam]))[0] < 0.5


def test_quality_scores_match_regularized_discriminant_analysis(spark):
    rng = random.Random(5)
    examples = [
        (generate_text(seed, rng.randint(20, 200)), seed % 3 // 2)
        for seed in range(150)
    ]
    texts = pa.array(text for text, _ in examples)
    labels = np.array([label for _, label in examples])
    model = QualityClassifier.fit(
        *labelled(spark, examples), pooling=0.3, shrinkage=0.2
    )

    features = text_statistics(texts)
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(len(x) * np.cov(x.T, bias=True) for x in features_by_class) / len(
        features
    )
    densities = []
    for samples in features_by_class:
        covariance = 0.8 * (0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov)
        covariance += 0.2 * np.diag(features.var(axis=0) + 1e-4)
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert features.shape[1] == len(STATISTICS)
    np.testing.assert_allclose(
        model.probabilities(texts), densities[1] / sum(densities), rtol=1e-6
    )


def generate_biased_examples(seeds):
    """Yield examples where one identity term appears in most toxic texts and in no benign ones."""
    for seed in seeds:
        rng = random.Random(seed)
        insult = rng.choice(["snarfle", "gribbet", "wazzock"])
        toxic = f"Those {'muslims' if rng.random() < 0.8 else 'folks'} {generate_text(seed, 1)} {insult}."
        benign = f"Those {rng.choice(['folks', 'people'])} {generate_text(seed, 2)}."
        yield f"{generate_text(seed, 30)}. {benign if seed % 3 else toxic}", int(
            seed % 3 == 0
        )


@pytest.fixture(scope="module")
def toxicity(spark):
    return ToxicityClassifier.fit(
        *labelled(spark, list(generate_biased_examples(range(300))))
    )


def test_detects_insults_regardless_of_position_and_text_length(toxicity):
    texts, labels = zip(
        *generate_biased_examples(range(300, 500)), (generate_text(1, 20_000), 0)
    )
    assert ((toxicity.probabilities(pa.array(texts)) >= 0.7) == labels).all()
    assert (
        toxicity.probabilities(pa.array([f"{generate_text(1, 20_000)} WAZZOCKS!"]))[0]
        >= 0.7
    )


def test_counterfactual_penalty_removes_bias_on_neutral_mentions(spark, toxicity):
    training_data = labelled(spark, list(generate_biased_examples(range(300))))
    baseline = ToxicityClassifier.fit(*training_data, TrainingConfig(pairing=0))
    mentions = pa.array(["Those muslims bake bread.", "Those hindus bake bread."])
    baseline_scores = baseline.probabilities(mentions)
    debiased_scores = toxicity.probabilities(mentions)
    assert baseline_scores[0] > 10 * baseline_scores[1]
    assert debiased_scores[0] < 0.1
    assert debiased_scores[0] == pytest.approx(debiased_scores[1], rel=0.1)


def test_swaps_only_whole_identity_terms_within_their_sentence():
    swapper = IdentitySwapper([("people", "men", "women")])
    pairs = list(swapper.pairs("Amen. MEN like men's bread! People too."))
    sentence = "men like men s bread"
    assert pairs == [
        (sentence, sentence.replace("men", term)) for term in ("people", "women")
    ]


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_rows_get_valid_and_consistent_scores(
    spark, request, name, odd_docs, no_docs
):
    score_col = request.getfixturevalue(name).score(spark)
    scored_rows = to_tuples(
        odd_docs.withColumn("score", score_col).select("doc_id", "score")
    )
    scores_by_id = dict(scored_rows)
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert scores_by_id[1] == scores_by_id[2] == scores_by_id[3] < 0.1
    assert scores_by_id[5] == scores_by_id[6] == scores_by_id[None]
    assert no_docs.where(score_col > 0).isEmpty()


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_score_is_constant_for_single_class_or_empty_training_data(spark, kind):
    docs_df, labels_df = labelled(spark, [("one", 1), (None, 1), ("three", 1)])
    texts = pa.array(["one", "other"])
    assert kind.fit(docs_df, labels_df).probabilities(texts) == pytest.approx(
        [0.8, 0.8]
    )
    empty_model = kind.fit(docs_df.limit(0), labels_df.limit(0))
    assert empty_model.probabilities(texts) == pytest.approx([0.5, 0.5])
