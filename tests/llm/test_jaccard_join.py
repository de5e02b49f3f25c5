import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from gridops.llm.jaccard_join import JaccardJoin
from gridops.llm.queries import near_duplicate_components
from gridops.llm.shingles import SKETCH_SLOTS, Similarity
from gridops.llm.signature_tree import bitmap_of, iter_candidate_pairs
from tests.llm.corpus import (
    frame,
    make_documents,
    generate_text,
    specified,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows, collect_tuples


def generate_near_duplicates(seed, num_words, count):
    """Generate texts by replacing, deleting or inserting words in earlier ones, so similarities straddle the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).split()]
    while len(texts) < count:
        text = list(rng.choice(texts))
        position = rng.randrange(len(text))
        text[position : position + rng.randint(0, 1)] = generate_text(
            rng.getrandbits(32), rng.randint(0, 2)
        ).split()
        texts.append(text)
    return [" ".join(text) for text in texts]


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))}


NEAR_DUPLICATE_DOCS = make_documents(
    [
        text
        for num_words in (8, 35, 50, 67, 130)
        for text in generate_near_duplicates(num_words, num_words, 50)
    ]
)


def test_signature_trees_keep_all_similar_pairs_and_prune_most_others():
    rng = np.random.default_rng(1)
    base_sets = [
        rng.integers(0, 2**63, size).astype(np.uint64) for size in (3, 17, 35, 70, 140)
    ]
    sets = [
        base[rng.random(len(base)) < rng.uniform(0.6, 1) + (len(base) < 5)]
        for base in base_sets * 30
    ]
    sizes = np.array(list(map(len, sets)))
    tiles = rng.integers(0, 2, len(sets))
    labels = rng.integers(0, 40, len(sets))
    batches = iter_candidate_pairs(
        list(map(bitmap_of, sets)), sizes, sizes, tiles, labels, Fraction(4, 5)
    )
    candidates = [
        tuple(sorted(pair))
        for a, b, _ in batches
        for pair in zip(a.tolist(), b.tolist())
    ]
    eligible = {
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if tiles[a] == tiles[b] and labels[a] != labels[b]
    }
    similar = {
        (a, b)
        for a, b in eligible
        if 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a], *sets[b]})
    }
    assert similar <= set(candidates) <= eligible
    assert len(set(candidates)) == len(candidates) < 1.5 * len(similar)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_prefixes_of_similar_sets_meet_min_overlap_when_shared_tokens_sort_last(
    threshold,
):
    similarity = Similarity(1, threshold)
    for size, left_fraction in itertools.product(
        [1, 2, 5, 31, 40, 64, 65, 330], [0, 0.5]
    ):
        num_unshared = int(size / threshold) - size
        words = [f"w{i}" for i in range(3 * size)]
        texts = [
            words[: size + int(num_unshared * left_fraction)],
            words[:size]
            + words[::-1][: num_unshared - int(num_unshared * left_fraction)],
        ]
        frequency_sketch = np.zeros(SKETCH_SLOTS, np.uint8)
        frequency_sketch[
            similarity.sets(pa.array([" ".join(words[:size])]))[0] % SKETCH_SLOTS
        ] = 9
        summaries = similarity.summaries(
            pa.array(map(" ".join, texts)), frequency_sketch
        )
        assert (
            len(set.intersection(*map(set, summaries["prefix"].to_pylist())))
            >= max(summaries["needed"])
            >= 1
        )


def test_components_match_spec(spark, corpus):
    assert_same_rows(
        near_duplicate_components(spark, corpus),
        specified(corpus, "near_duplicate_components"),
    )


def test_splitting_large_buckets_into_tiles_preserves_all_links(spark, tmp_path):
    join = JaccardJoin(
        frame(spark, NEAR_DUPLICATE_DOCS), shingle_words=4, threshold=0.85, tile_size=3
    )
    expected = specified(
        write_tables(tmp_path, documents=NEAR_DUPLICATE_DOCS),
        "near_duplicate_components",
    )
    assert_same_rows(join.components(), expected)

    members = collect_tuples(join.membership(), "doc_id", "set_id")
    sets = {
        set_id: shingles(NEAR_DUPLICATE_DOCS[doc_id]["text"])
        for doc_id, set_id in members
    }
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    ]
    assert collect_tuples(join.links()) == [
        pair for pair in pairs if 100 * pair[2] >= 85 * pair[3]
    ]


def test_documents_sharing_a_template_are_not_replicated_to_every_tile(
    spark, monkeypatch
):
    template = generate_text(1, 100)
    tiled_row_counts = []
    original_sweep = JaccardJoin._sweep
    texts = [
        f"{template} "
        + " ".join(f"own{doc_index}x{word_index}" for word_index in range(14))
        for doc_index in range(400)
    ]

    def counting_sweep(join, tiled, only_best):
        tiled_row_counts.append(tiled.count())
        return original_sweep(join, tiled, only_best)

    monkeypatch.setattr(JaccardJoin, "_sweep", counting_sweep)
    assert (
        JaccardJoin(frame(spark, make_documents([*texts, template])), tile_size=4)
        .links()
        .count()
        == 400
    )
    assert tiled_row_counts[0] <= 3 * 400


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    retained = [
        (1, text_a + " tail"),
        (1, text_b),
        (None, text_c),
        (5, ""),
        (5, ""),
        (6, None),
        (7, text_a[:600] + text_c[:600]),
    ]
    duplicates = [
        (2, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (1, text_b),
        (None, text_c),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in retained + duplicates]
    docs, expected = (
        with_conflicting_columns(frame(spark, subset), "set_id")
        for subset in (rows, rows[: len(retained)])
    )
    assert_same_rows(JaccardJoin(docs).one_per_component(), collect_rows(expected))


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(frame(spark, []), threshold=0)
