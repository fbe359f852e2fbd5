import random

import numpy as np
import pytest

from tierhouse.llm.arrays import splitmix64, lengths_to_offsets
from tierhouse.llm.merging import ABSORBED_SYMBOL, FIELD_BITS, MergeRules


def naive_bpe_merge(sequence, rules, dropout_key, dropout):
    """Apply BPE merges by rescanning all adjacent pairs after each merge. Used as the reference implementation."""
    symbols = list(enumerate(sequence))
    while True:
        candidates = [
            (rule[1], index, position, rule[0])
            for index, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (rule := rules.get((left, right)))
            and splitmix64(dropout_key + (position << FIELD_BITS) + rule[0])
            >= dropout * 2**64
        ]
        if not candidates:
            return [symbol for _, symbol in symbols]
        _, index, position, merged_symbol = min(candidates)
        symbols[index : index + 2] = [(position, merged_symbol)]


@pytest.mark.parametrize("dropout", [0, 0.25, 1])
def test_short_and_long_sequences_match_naive_bpe(dropout):
    rng = random.Random(5)
    rules = {}
    for merged_symbol in range(3, 60):
        pair = tuple(rng.randrange(min(merged_symbol, 9)) for _ in range(2))
        rules.setdefault(pair, (merged_symbol, rng.randrange(12)))
    sequences = [
        rng.choices(range(3), k=length)
        for length in [*range(40), 64, 65, 256, 257, 600]
    ]
    dropout_keys = [rng.getrandbits(64) for _ in sequences]

    result = MergeRules([(*pair, *rule) for pair, rule in rules.items()]).apply(
        np.concatenate(sequences),
        lengths_to_offsets([len(sequence) for sequence in sequences]),
        dropout,
        np.array(dropout_keys, np.uint64),
    )
    expected = [
        symbol
        for sequence, key in zip(sequences, dropout_keys)
        for symbol in naive_bpe_merge(sequence, rules, key, dropout)
    ]
    assert result[result != ABSORBED_SYMBOL].tolist() == expected
