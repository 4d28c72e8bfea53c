"""The quality classifier is accurate on held-out documents, matches exact k-NN, and scores on text alone."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dinemart.llm.quality import SHARPNESS, NEUTRAL_SCORE, QualityModel, term_weights
from dinemart.llm.queries import fit_quality_model, quality_scores, read_corpus
from tests.comparing import assert_same_rows
from tests.llm.texts import make_df, make_edge_case_documents, make_prose

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return make_prose(seed, 80).upper().replace(" ", "?! ")


def test_classifier_is_accurate_on_held_out_documents(spark, medium):
    labelled_df = (
        quality_scores(spark, medium)
        .filter("held_out")
        .join(read_corpus(spark, medium, "labels"), "doc_id")
    )
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_blockwise_scores_match_brute_force_knn_for_any_batch_size(spark, medium):
    model = fit_quality_model(spark, medium)
    texts = read_corpus(spark, medium).toArrow()["text"].combine_chunks()
    scores = model.scores(texts)
    for vector, score in zip(term_weights(texts) @ model.projection, scores):
        cosines = (model.vectors * vector).sum(axis=1) / np.linalg.norm(vector)
        is_neighbour = cosines >= sorted(cosines)[-model.neighbours]
        expected = np.average(
            model.labels[is_neighbour], weights=cosines[is_neighbour] ** SHARPNESS
        )
        assert score == pytest.approx(expected, abs=1e-5)
    assert [model.scores(texts[n : n + 1])[0] for n in range(200)] == scores[
        :200
    ].tolist()


def test_edge_case_rows_and_labels_produce_valid_scores(spark, documents):
    examples = [
        (100 + n, make_corrupted_text(n) if n % 2 else make_prose(n, 80))
        for n in range(80)
    ]
    labels = [(100 + n, 1 - n % 2) for n in range(80)] + [
        (100, 1),
        (102, None),
        (104, 7),
        (None, 1),
        (0, 1),
        (999, 0),
    ]
    docs_df = documents(
        make_edge_case_documents() + examples + [(500, make_corrupted_text(500))]
    )
    model = QualityModel.fit(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=60
    )
    assert 55 <= len(model.labels) <= 60
    rows = model.score(docs_df).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == docs_df.count() and all(
        0 <= row.score == scores[row.text] <= 1 for row in rows
    )
    assert [
        scores[text]
        for text in (None, "", " \t\n", make_corrupted_text(500), make_prose(0, 30_000))
    ] == [0, 0, 0, 0, 1]
    assert_same_rows(
        model.keep_good(docs_df),
        [row for row in docs_df.collect() if scores[row.text] >= 0.3],
    )


def test_empty_training_set_falls_back_to_neutral_score(spark, documents):
    model = QualityModel.fit(documents([]), make_df(spark, [], LABELS_SCHEMA))
    scored_df = model.score(documents([(1, "word"), (2, None)]))
    assert_same_rows(scored_df.select("doc_id", "score"), [(1, NEUTRAL_SCORE), (2, 0)])
    assert model.score(documents([])).isEmpty()
