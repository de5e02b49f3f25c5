import random

import numpy as np
import pyarrow as pa

from gridops.llm.suffix_array import NO_WORD, SuffixArray
from gridops.llm.words import split_words


def get_maximal_intervals(intervals):
    return {
        (a, b)
        for a, b in intervals
        if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in intervals)
    }


def test_suffix_pruning_preserves_maximal_matches():
    rng = random.Random(3)
    for _ in range(150):
        words = split_words(
            pa.array(
                [" ".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(3)]
            )
        )
        suffix_array, window = SuffixArray(words), rng.randint(1, 3)
        query = [*rng.choices([*words.ids.tolist(), NO_WORD], k=14), NO_WORD]
        actual = {
            (position, position + length)
            for length, _, lows, highs in suffix_array.search(np.array(query), window)
            for low, high in zip(lows, highs)
            for position in suffix_array.order[low:high].tolist()
        }
        query_ngrams, symbols = {
            tuple(query[a:b]) for b in range(len(query)) for a in range(b)
        }, suffix_array.symbols.tolist()
        expected = {
            (a, b)
            for b in range(len(symbols))
            for a in range(b)
            if tuple(symbols[a:b]) in query_ngrams
        }
        assert (
            get_maximal_intervals(expected)
            | {(a, b) for a, b in expected if b - a <= window}
            <= actual
            <= expected
        )


def test_long_match_is_extended_only_from_its_first_word():
    words = split_words(pa.array([" ".join(f"w{index}" for index in range(2000))]))
    steps = SuffixArray(words).search(np.append(words.ids, NO_WORD), 10)
    suffixes_by_length = {length: suffixes.tolist() for length, suffixes, _, _ in steps}
    assert len(suffixes_by_length[10]) == 1991 and suffixes_by_length[
        11
    ] == suffixes_by_length[2000] == [0]
