"""Tests for language identification, evaluated on held-out texts."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from farestage.llm import jobs, language_id
from farestage.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from farestage.llm.language_id import (
    filter_by_language,
    count_ngrams,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдеab"}
TRAINING_ROWS = [
    (n, random_text(n, 30, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 40)
]


def make_labelled_df(spark, rows):
    return documents(spark, rows, lang=pa.string())


def identify(spark, model, texts) -> list[tuple]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify(col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (None, "123", "dd"),
        (7, "unlabelled", None),
        *TRAINING_ROWS[:3] * 50,
    ]
    return train_language_model(make_labelled_df(spark, TRAINING_ROWS + edge_case_rows))


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.95
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.15)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang in TRAINING_ROWS
    ]
    make_labelled_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = sorted(jobs.document_languages(spark, str(tmp_path)).collect())
    assert [row.lang_pred for row in predictions] == [
        lang for *_, lang in TRAINING_ROWS
    ]


def test_handles_edge_cases_and_scores_long_text_beyond_prefix(spark, model):
    mixed_text = f"{random_text(1, 30, ALPHABETS['aa'])} {random_text(2, 200_000, ALPHABETS['cc'])}"
    *edge_case_predictions, mixed_prediction = identify(
        spark, model, [*EDGE_CASE_TEXTS, mixed_text]
    )
    assert model.languages == ("aa", "bb", "cc") and mixed_prediction[0] == "cc"
    for text, (language, score) in zip(
        EDGE_CASE_TEXTS, edge_case_predictions, strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and 0.33 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_drops_rows_outside_target_languages(spark, model):
    texts = [
        *(random_text(500, 40, letters) for letters in ALPHABETS.values()),
        "漢字漢字",
        "42",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1, 2]
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["bb"]).collect()
    ] == [1]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert identify(spark, empty_model, ["word"]) == [("und", 0)] and not identify(
        spark, empty_model, []
    )
    filtered_df = filter_by_language(
        documents(spark, enumerate(["word", "42"])), empty_model
    )
    assert [row.text for row in filtered_df.collect()] == ["word"]


def test_sampling_keeps_rare_language_regardless_of_partitioning(spark):
    docs = make_labelled_df(
        spark, [*TRAINING_ROWS, (999, random_text(1, 60, "wxyz"), "rare")]
    )
    model_a, model_b = (
        train_language_model(docs.repartition(n), sample_per_language=10)
        for n in (1, 5)
    )
    assert model_a.weights == pytest.approx(model_b.weights)
    assert identify(spark, model_a, [random_text(2, 60, "wxyz")])[0][0] == "rare"


def test_ngram_counts_match_reference_with_and_without_chunking(monkeypatch):
    text = "Abab, ÉÉ 漢字 abc"
    normalized = " abab  éé 漢字 abc "
    ngrams = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    buckets, counts = count_ngrams(text.encode())
    assert sorted(counts) == sorted(ngrams.values())
    monkeypatch.setattr(language_id, "_SLAB_CHARACTERS", 4)
    assert np.array_equal(count_ngrams(text.encode()), (buckets, counts))


def test_l1_penalty_keeps_uninformative_features_at_zero():
    optimizer = FtrlOptimizer(l1=0.3)
    state = optimizer.start(features=3, classes=2)
    for label in [0, 1] * 50:
        optimizer.learn(state, np.array([label, 2]), np.array([1, 0.2]), label)
    assert np.sign(optimizer.weights(state)).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
