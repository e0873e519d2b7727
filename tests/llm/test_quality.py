"""Tests for the quality classifier. The small corpora, including low-quality text, are synthetic."""

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import QualityModel, fit_quality, score_quality, knn_scores
from tests.llm.support import make_documents_df, generate_text
from tests.support import get_executed_plan, values


def generate_low_quality_text(seed, num_words=200):
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    docs_df = make_documents_df(
        spark,
        [
            generate_low_quality_text(n) if n % 4 == 0 else generate_text(n)
            for n in range(80)
        ],
        clashing=True,
    )
    return docs_df, labels(spark, [(n, int(n % 4 > 0)) for n in range(80)])


def test_knn_scores_match_brute_force():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = QualityModel([], np.empty(0), vectors[50:], rng.integers(2, size=250))
    for vector, score in zip(vectors, knn_scores(vectors[:50], model, 7)):
        similarities, neighbour_labels = zip(
            *sorted(zip(model.examples @ vector, model.labels))[-7:]
        )
        assert score == pytest.approx(
            np.average(neighbour_labels, weights=similarities)
        )


def test_knn_includes_all_tied_neighbours():
    model = QualityModel([], np.empty(0), np.ones((4, 1)), np.array([1, 0, 0, 0]))
    assert knn_scores(np.ones((1, 1)), model, 1) == [0.25]


def test_edge_case_rows_are_scored_on_full_text(spark, training):
    mostly_low_quality = (
        f"{generate_text(200, 30)} {generate_low_quality_text(201, 300_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(99)),
        (3, generate_text(99)),
        (4, mostly_low_quality),
        (None, generate_low_quality_text(98)),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    model = fit_quality(*training)
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == docs_df.columns
    assert [score for _, score in values(scored_df, "doc_id", "score")] == [
        0.75,
        0.75,
        1,
        1,
        0,
        0,
    ]
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_training_sample_is_capped_and_ignores_order_duplicates_and_invalid_labels(
    spark, training
):
    docs_df, labels_df = training
    model = fit_quality(docs_df, labels_df, max_examples=30)
    invalid_labels_df = labels(
        spark, [(None, 1), (3, None), (4, 7), *((n, 0) for n in range(100, 200))]
    )
    refit_model = fit_quality(
        docs_df.union(docs_df).repartition(5),
        invalid_labels_df.union(labels_df),
        max_examples=30,
    )
    assert len(model.examples) == 30 and model.terms == refit_model.terms
    assert np.array_equal(model.examples, refit_model.examples)


def test_falls_back_to_prior_without_labels_or_vocabulary(spark):
    docs_df = make_documents_df(spark, ["", "words"])
    untrained_model = fit_quality(docs_df, labels(spark, []))
    assert values(score_quality(docs_df, untrained_model), "score") == [(0.5,)] * 2
    empty_vocab_model = fit_quality(docs_df, labels(spark, [(0, 1)]))
    assert values(score_quality(docs_df, empty_vocab_model), "score") == [(1.0,)] * 2


def test_held_out_sample_documents_are_classified_accurately(
    spark, corpus_dir, corpus_texts
):
    scored_df = queries.quality_scores(spark, corpus_dir)
    assert scored_df.count() == len(
        corpus_texts
    ) and "Exchange" not in get_executed_plan(scored_df)
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    held_out_df = scored_df.where("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.1
