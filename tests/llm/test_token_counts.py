import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import collect_sorted_rows, get_test_data_path
from tierhouse.llm.corpus import read_table, get_tokenizer_path
from tierhouse.llm.queries import BYTE_VOCABULARY_FILE, document_token_counts
from tierhouse.llm.token_counts import ByteVocabulary, count_tokens

FRAGMENTS = [
    *" \n\t'stmd1! \x1c\x85",
    "  ",
    "'",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(get_tokenizer_path(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_VOCABULARY_FILE)))


def reference_token_counts(tokenizer, rows):
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_token_counts_match_reference_tokenizer(vocabulary, library, texts):
    assert vocabulary.count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(dict(zip(tokens, range(259))), [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "detour.json"))
    vocabulary = ByteVocabulary(tmp_path / "detour.json")
    assert {b"ab", b"bc", b"abc"} - set(vocabulary.whole_tokens.to_pylist()) == {b"abc"}
    assert (
        vocabulary.count(pa.array(["abc", "ab"])).tolist()
        == [len(tokenizer.encode("abc")), 1]
        == [2, 1]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_count_tokens_handles_edge_case_long_and_duplicate_rows(
    spark, vocabulary, library
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "ab" * 50_000, " " * 9999, random_text(300_000, 1)]
        ),
        (4, "one"),
        (None, "no id"),
    ]
    assert collect_sorted_rows(
        count_tokens(table(spark, rows), vocabulary)
    ) == collect_sorted_rows(reference_token_counts(library, rows))
    assert count_tokens(table(spark, []), vocabulary).collect() == []


def test_corpus_token_counts_match_reference_tokenizer(spark, library):
    folder = get_test_data_path("sf0.001")
    expected = reference_token_counts(
        library,
        read_table(spark, folder, "documents").select("doc_id", "text").collect(),
    )
    assert collect_sorted_rows(
        document_token_counts(spark, folder)
    ) == collect_sorted_rows((*row, row[2] > 1024) for row in expected)
