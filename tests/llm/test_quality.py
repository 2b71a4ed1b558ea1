"""Tests for the byte-level CNN and the quality classifier built on it."""

import zlib

import numpy as np
import pytest

from macroseries.llm.byte_cnn import STRIDE, KERNEL_SIZE, ByteNetwork, Chunks
from macroseries.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_classifier,
    sample_training_data,
)
from macroseries.llm.queries import quality_scores
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def make_document_text(seed, is_good, length=40):
    return (" " if is_good else "!! ").join(generate_words(seed, length))


def test_chunks_cover_every_kernel_window_of_each_text():
    lengths = (0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 3 * STRIDE + 2)
    texts = [bytes(range(n, n + length)) for n, length in enumerate(lengths)]
    chunks = Chunks.of(texts)
    for text_index, text in enumerate(texts):
        text_chunks = [
            chunk.tobytes() for chunk in chunks.data[chunks.owner == text_index]
        ]
        assert b"".join(chunk[:STRIDE] for chunk in text_chunks).rstrip(b"\xff") == text
        assert all(
            text[i : i + KERNEL_SIZE] in text_chunks[i // STRIDE]
            for i in range(len(text))
        )
        assert chunks.share[chunks.owner == text_index].sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in ByteNetwork.untrained(0.5, rng)]
    network = ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = [b"", b"ab" * 200, make_document_text(1, True).encode()]
    targets = np.array([0, 0, 1])

    def loss(model):
        return -np.log(np.abs(1 - targets - model.probabilities(texts))).mean()

    for name, grad in network.gradient(texts, targets)._asdict().items():
        weights, step = getattr(network, name), rng.normal(0, 1e-7, grad.shape)
        plus, minus = (
            network._replace(**{name: weights + delta}) for delta in (step, -step)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        )


def test_scores_unseen_and_edge_case_rows_on_full_text(spark):
    train_df = documents(spark, [(n, make_document_text(n, n % 2)) for n in range(60)])
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    network = train_classifier(train_df, labels_df, TrainingConfig(steps=60))

    bad_tail_text = make_document_text("start", True, 300) + make_document_text(
        "rest", False, 200_000
    )
    rows = [
        (1, make_document_text("new", True)),
        (2, make_document_text("new", False)),
        (3, bad_tail_text),
    ]
    rows += [(4, None), (5, ""), (None, make_document_text("new", True)), rows[0]]
    docs = documents(spark, rows).withColumnRenamed("source", "score")
    scores = dict(collect_sorted_rows(score_quality(docs, network), "doc_id", "score"))
    assert scores[1] == pytest.approx(scores[None]) and scores[1] > 0.9
    assert max(scores[2], scores[3]) < 0.1 and 0 <= scores[4] == pytest.approx(
        scores[5]
    )

    filtered_df = drop_low_quality(docs.filter("length(text) > 0"), network)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (1, None),
        (1, None),
        (None, None),
    ]
    assert_clashing_columns_preserved(filtered_df)


def test_training_sample_respects_limits_and_excludes_invalid_labels(spark, tmp_path):
    rows = [(n, f"text{n:06}") for n in range(50)] + [
        (50, "x" * 101),
        (0, "text000000"),
    ]
    invalid_labels = [(1, 0), (2, None), (3, 7), (None, 1), (99, 1)]
    labels_df = labels(
        spark, [(n, 1) for n in range(51) if n not in (2, 3)] + invalid_labels
    )

    def sample_texts(**limits):
        config = TrainingConfig(max_text_bytes=100, **limits)
        sampled = sample_training_data(
            documents(spark, rows), labels_df, config, str(tmp_path)
        )
        return [text for (text,) in collect_sorted_rows(sampled, "text")]

    assert sample_texts() == [
        f"text{n:06}".encode() for n in range(50) if n not in (1, 2, 3)
    ]
    assert (
        len(sample_texts(max_rows=8)) in (7, 8) and len(sample_texts(max_bytes=59)) == 5
    )


def test_scores_default_to_prior_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    network = train_classifier(docs, labels(spark, []))
    assert collect_sorted_rows(score_quality(docs, network), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert score_quality(documents(spark, []), network).collect() == []


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample_dir, tmp_path
):
    scored_rows = collect_sorted_rows(quality_scores(spark, sample_dir))
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    is_correct = [
        true_labels[n] == pred
        for n, held_out, _, pred in scored_rows
        if held_out and n in true_labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.95

    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rescored_rows = collect_sorted_rows(quality_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows]
    )
