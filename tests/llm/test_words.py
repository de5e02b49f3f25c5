import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridops.llm.batches import as_bytes, chunk_slices
from gridops.llm.caches import BoundedCache, PackedCache
from gridops.llm.words import WordTable, split_words

fast_settings = settings(max_examples=100, deadline=None, database=None)


@fast_settings
@given(st.lists(st.none() | st.text("aBé\u00a0 \n\x00")))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    flat_words = as_bytes(words.vocabulary.take(words.ids))
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    assert [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected


@fast_settings
@given(st.lists(st.binary(max_size=2), unique=True), st.lists(st.binary(max_size=2)))
def test_word_table_finds_only_known_words(vocabulary, queries):
    table = WordTable(pa.array(vocabulary, pa.large_binary()))
    indices = table.find(pa.array(vocabulary + queries, pa.large_binary()))
    assert indices.tolist() == [
        vocabulary.index(word) if word in vocabulary else -1
        for word in vocabulary + queries
    ]


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_slices([2, 2, 9, 0, 4, 1], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_bounded_cache_respects_capacity_and_retains_early_keys():
    cache = BoundedCache(lambda keys: list(map(len, keys)), capacity=10)
    keys = ["x" * length for length in range(100)]
    assert cache.get_all(keys) == [cache[key] for key in keys] == list(range(100))
    assert len(cache) <= 10 and "x" in cache and keys[-1] not in cache


def test_packed_cache_is_consistent_before_and_after_reaching_capacity():
    cache = PackedCache(lambda keys: [key * 2 for key in keys], capacity=60)
    for start in range(0, 200, 7):
        keys = [
            str(number).encode() for number in reversed(range(start // 2, start + 9))
        ]
        assert cache.get_all(pa.array(keys, pa.large_binary())).to_pylist() == [
            key * 2 for key in keys
        ]
