import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, numbered, random_text, table
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm.corpus import read_table, get_tokenizer_path
from tierhouse.llm.pieces import PieceModel, decode, encode
from tierhouse.llm.queries import PIECE_MODEL_FILE, document_pieces

FRAGMENTS = [" ", "  ", "the", "ing", "\n", "\r", ";", "▁", "漢"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_MODEL_FILE)))


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.sampled_from([0, 0.3, 1]))
def test_round_trips_with_any_dropout_and_matches_sentencepiece_without_dropout(
    model, library, texts, dropout
):
    dropout_keys = np.arange(len(texts), dtype=np.uint64)
    assert (
        model.decode(model.encode(pa.array(texts), dropout_keys, dropout)).to_pylist()
        == texts
    )
    texts_without_marker = [text.replace("▁", "") for text in texts]
    assert model.encode(
        pa.array(texts_without_marker), dropout_keys, 0
    ).to_pylist() == library.encode(texts_without_marker)


def test_corpus_encoding_matches_sentencepiece_without_dropout(spark, library):
    data_dir = get_test_data_path("sf0.001")
    expected = {
        row.doc_id: library.encode(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    assert {
        row.doc_id: row.piece_ids
        for row in document_pieces(spark, data_dir, dropout=0).collect()
    } == expected


def test_edge_case_long_and_duplicate_rows_round_trip(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "▁a▁ ▁", "ab" * 50_000, random_text(300_000, 1)]),
        (4, "one"),
        (None, "no id"),
    ]
    encoded_df = encode(table(spark, rows), model, dropout=0.2)
    decoded_df = encoded_df.select("doc_id", decode("piece_ids", model), "lossless")
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        (doc_id, text or "", True) for doc_id, text in rows
    )
    assert encode(table(spark, []), model).collect() == []


def test_encoding_depends_on_seed_and_id_but_not_partitioning(spark, model):
    documents_df = numbered(
        spark, ["Internationalisation considerations notwithstanding. " * 20] * 6
    )
    baseline = collect_sorted_rows(encode(documents_df, model, seed=1))
    assert len({piece_ids for _, piece_ids, _ in baseline}) == 6
    assert (
        collect_sorted_rows(encode(documents_df.repartition(1), model, seed=1))
        == baseline
    )
    assert not set(collect_sorted_rows(encode(documents_df, model, seed=2))) & set(
        baseline
    )


def test_merges_are_skipped_at_dropout_rate(model):
    # Each word requires exactly one merge.
    (piece_ids,) = model.encode(
        pa.array([" ".join("a" * 20_000)]), np.array([7], np.uint64), 0.1
    ).to_pylist()
    assert len(piece_ids) - 20_000 == pytest.approx(2000, rel=0.1)


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    incomplete_utf8_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *library.encode("a"), library.eos_id()],
        [incomplete_utf8_id],
        [None, -1, 10**6],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "number int, ids array<int>"
    )
    texts = [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("number", decode("ids", model))
        )
    ]
    assert texts[:4] == [None, "", "a", "�"] and texts[4].split() == ["⁇"] * 3
