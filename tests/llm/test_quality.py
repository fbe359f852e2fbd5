import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    numbered,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from tierhouse.llm.corpus import read_table
from tierhouse.llm.quality import fit_quality_model, quality_score
from tierhouse.llm.queries import document_quality

# Every other text is corrupted on purpose.
TEXTS = [
    random_text(40, seed) if seed % 2 else random_text(40, seed).replace(" ", "$$$ ")
    for seed in range(40)
]


def create_labels_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def scores(documents_df, network):
    return collect_sorted_rows(documents_df.select("doc_id", quality_score(network)))


@pytest.fixture(scope="module")
def network(spark):
    return fit_quality_model(
        numbered(spark, TEXTS),
        create_labels_df(spark, [(n, n % 2) for n in range(40)]),
        steps=60,
    )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 256])
def test_every_four_byte_window_is_contained_in_a_chunk(length):
    text = bytes(range(length))
    chunks, offsets = chunk_texts(pa.array([b"before", text, b"after"]))
    text_chunks = [
        bytes(byte for byte in chunk.tolist() if byte < 256)
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + 4] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork()
    network.weights = {
        name: rng.normal(0, 0.2, values.shape)
        for name, values in network.weights.items()
    }
    texts = pa.array([*TEXTS[:3], ""])
    labels = np.array([0, 1, 0, 1])

    def compute_loss(name, values):
        network.weights[name] = values
        return -np.log(abs(1 - labels - network.probabilities(texts))).mean()

    for name, gradient in network.gradients(*chunk_texts(texts), labels).items():
        values, perturbation = network.weights[name], rng.normal(
            0, 1e-7, gradient.shape
        )
        loss_delta = compute_loss(name, values + perturbation) - compute_loss(
            name, values
        )
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_edge_case_and_duplicate_rows_get_valid_probabilities(spark, network):
    rows = scores(
        table(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")]), network
    )
    score_by_id = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score in rows
    )
    assert score_by_id[0] == score_by_id[1] and score_by_id[4] == score_by_id[None]
    assert scores(table(spark, []), network) == []


def test_long_text_is_scored_without_truncation(spark, network):
    prefix = random_text(2000, 99)
    rows = scores(
        numbered(spark, [prefix + TEXTS[0] * 6000, prefix + TEXTS[1] * 9000]), network
    )
    assert rows[0][1] < 0.5 < rows[1][1]


def test_training_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, network
):
    documents_df = table(
        spark, [*enumerate([*TEXTS, "a", "b", "c"]), (1, TEXTS[1]), (None, "d")]
    ).repartition(5)
    invalid_labels = [(40, None), (41, 7), (42, 0), (42, 1), (None, 1), (999, 0)]
    retrained_network = fit_quality_model(
        documents_df,
        create_labels_df(spark, [(n, n % 2) for n in [*range(40), 3]] + invalid_labels),
        steps=60,
    )
    assert all(
        np.array_equal(values, retrained_network.weights[name])
        for name, values in network.weights.items()
    )


def test_scores_default_to_one_half_without_labels(spark):
    documents_df = numbered(spark, ["a", None])
    assert scores(
        documents_df, fit_quality_model(documents_df, create_labels_df(spark, []))
    ) == [(0, 0.5), (1, 0.5)]


def test_held_out_recall_is_high_for_both_classes(spark):
    data_dir = get_test_data_path("sf0.01")
    rows = (
        document_quality(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.9
        )
