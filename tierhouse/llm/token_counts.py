"""Exact token counts for byte-level BPE, skipping the merge step for most words.

When a vocabulary is loaded, the BPE merges are applied once to each of its entries. Entries that encode to a single
token are cached, and a pre-token that matches one counts as 1. Vocabulary membership alone is not enough, since the
merges can produce a different segmentation. The remaining pre-tokens are deduplicated and merged once per batch slice.
No shuffle is required.
"""

import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tierhouse.llm.arrays import (
    to_binary_array,
    decode_code_points,
    iter_batch_slices,
    segment_sums,
    to_utf8_buffer,
)
from tierhouse.llm.corpus import text_or_empty
from tierhouse.llm.merging import ABSORBED_SYMBOL, MergeRules

# Contraction suffixes (after the apostrophe) that byte-level BPE treats as separate pre-tokens.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example of each pre-tokenizer character class: whitespace, letter, number and other.
_CHAR_CLASS_EXAMPLES = "\ta1!"
_WHITE_SPACE, _UNSEEN = 0, -1


class ByteVocabulary:
    """A byte-level BPE tokenizer loaded from the JSON format of the tokenizers library."""

    def __init__(self, path: str | Path):
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = tokenizer["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        ]
        self._rules = MergeRules(
            [
                (vocab[a], vocab[b], vocab[a + b], rank)
                for rank, (a, b) in enumerate(merges)
            ]
        )
        self._byte_tokens = np.array([vocab[char] for char in alphabet], np.int32)
        added_tokens = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_pattern = "|".join(map(re.escape, added_tokens))
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.int8)

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        entries = pa.array(
            [
                token.translate(char_to_byte).encode("latin-1")
                for token in vocab
                if token not in added_tokens
            ]
        )
        self.whole_tokens = entries.filter(self._merged_counts(entries) == 1).cast(
            pa.large_binary()
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._added_pattern:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._added_pattern)
        return (
            segment_sums(
                self._count_ordinary(segments.flatten()) + 1,
                segments.offsets.to_numpy(),
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = to_utf8_buffer(texts)
        code_points, char_offsets = decode_code_points(data)
        is_boundary = self._pre_token_cuts(
            code_points, np.searchsorted(char_offsets, text_offsets)
        )
        boundaries = np.append(char_offsets[is_boundary], len(data))
        pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
        counts = np.ones(len(pre_tokens.dictionary), np.int64)
        needs_merge = ~pc.is_in(pre_tokens.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts[needs_merge] = self._merged_counts(
            pre_tokens.dictionary.filter(needs_merge)
        )
        return segment_sums(
            counts[pre_tokens.indices.to_numpy()],
            np.searchsorted(boundaries, text_offsets),
        )

    def _merged_counts(self, strings: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(strings)
        return segment_sums(
            self._rules.apply(self._byte_tokens[data], offsets) != ABSORBED_SYMBOL,
            offsets,
        )

    def _pre_token_cuts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token.

        A pre-token is a contraction or a run of one character class. The last whitespace character before a word is
        split from its run, and becomes part of the word if it is a space.
        """
        classes = self._classes_of(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_starts] = True
        is_whitespace = classes == _WHITE_SPACE
        precedes_word = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= precedes_word

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(char)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_boundary[:-1]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return character classes, looking up uncached ones in the tokenizers library to match its Unicode version."""
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNSEEN]
        ):
            split_counts = [
                len(pre_tokenizer.pre_tokenize_str(example + chr(code_point)))
                for example in _CHAR_CLASS_EXAMPLES
            ]
            self._classes[code_point] = split_counts.index(1)
        return self._classes.take(code_points)


def count_tokens(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` for each row, matching the tokenizers library.

    No special tokens are added, and one that appears literally in a text counts as 1. Null and empty texts count as 0,
    long texts are not truncated, and duplicate rows and rows with null ids are preserved.
    """

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    vocabulary.count(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )
        )

    return documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count(make_valid_utf8(text_or_empty())).alias("n_tokens"),
    )


def _byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next unused one from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level_bpe(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in tokenizer["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
