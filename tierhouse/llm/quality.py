"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts and uses raw bytes as its only input. Scoring covers
every byte of every text and requires no shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, lit, xxhash64

from tierhouse.llm.arrays import iter_batch_slices
from tierhouse.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from tierhouse.llm.corpus import text_or_empty

QUALITY_THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the third of the documents held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_chunks: int = 24,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on `labels`, which has `doc_id` and `quality`. Deterministic for a given input and `seed`.

    Up to `max_examples` labelled documents are sampled by a hash of their id, and up to `max_chunks` evenly spaced
    chunks are taken from each. Only this sample is collected to the driver (at most 18 MB by default). Labels other
    than 0 and 1, labels with no matching document, and ids with conflicting labels are ignored; duplicate rows count
    once. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").try_cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample_key = xxhash64("doc_id", lit(seed))
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    labelled_texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )

    @arrow_udf("binary")
    def sample_chunks_udf(batch: pa.Array) -> pa.Array:
        return pa.array(_sample_chunks_evenly(batch, max_chunks), pa.binary())

    # The second limit keeps the sample bounded even if one id has multiple texts.
    sample = labelled_texts.select(
        sample_key.alias("draw"), "label", sample_chunks_udf("text").alias("chunks")
    ).distinct()
    examples = sample.orderBy("draw", "chunks").limit(max_examples).collect()
    network = ByteNetwork(seed)
    if examples:
        chunks = [
            np.frombuffer(example.chunks, np.int16).reshape(-1, CHUNK_BYTES)
            for example in examples
        ]
        network.fit(chunks, np.array([example.label for example in examples]), steps)
    return network


def quality_score(network: ByteNetwork) -> Column:
    """Return the probability that a row's `text` is high quality, rounded to six decimal places.

    Texts are never truncated, and null is scored as the empty string. The score depends on no other column.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    network.probabilities(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            ).round(6)
        )

    return score_udf(text_or_empty())


def _sample_chunks_evenly(texts: pa.Array, max_chunks: int) -> Iterator[bytes]:
    for batch_slice in iter_batch_slices(texts):
        chunks, offsets = chunk_texts(texts[batch_slice])
        for start, end in pairwise(offsets):
            yield chunks[
                np.linspace(start, end - 1, min(max_chunks, end - start))
                .round()
                .astype(int)
            ].tobytes()
