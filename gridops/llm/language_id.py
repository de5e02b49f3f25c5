"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, after lowercasing and padding
each word with spaces. A text is assigned the language whose profile has the smallest out-of-place distance.

Each n-gram is encoded as an integer with 16 bits per letter, first letter most significant. Sorting a text's
trigrams therefore also sorts their bigram and unigram prefixes, so one sort is enough to count all three.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridops.llm.batches import (
    with_arrow_columns,
    as_strings,
    map_batches,
    concat_ranges,
    run_starts,
    broadcast_with_code,
    text_chunks,
)

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_PROFILE_CELLS = 2**25

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS, _LETTER_MASK = 16, 2**16 - 1
_GRAM_BITS = 3 * _LETTER_BITS
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Rank matrix of `languages` (rows) by sorted `grams` (columns). Missing n-grams have rank -`size`."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    letters: np.ndarray

    def identify(self, texts: pa.Array) -> dict:
        text_indices, grams, ranks = _top_ngrams(
            *_count_ngrams(texts, np.arange(len(texts)), self.letters), self.size
        )
        gram_indices = np.searchsorted(self.grams, grams)
        gram_indices[np.append(self.grams, -1)[gram_indices] != grams] = len(self.grams)
        # The last row is an empty sentinel profile with the maximum distance. It only wins if there is no other profile.
        distances = np.array(
            [
                np.bincount(
                    text_indices,
                    np.minimum(abs(row[gram_indices] - ranks), self.size),
                    len(texts),
                )
                for row in self.ranks
            ]
        )
        nearest = np.where(
            distances[-1] > 0, distances.argmin(axis=0), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(nearest),
            "score": (distances[-1] - distances.min(axis=0))
            / np.maximum(distances[-1], 1),
        }


def train_profiles(docs: DataFrame, *, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Build an n-gram profile per `lang` from all its texts. Rows with a null `lang` or no letters are ignored.

    Raises ValueError if there are so many languages that the profiles are too large to broadcast.
    """
    letters = _letter_table()
    broadcast_letters = broadcast_with_code(docs.sparkSession, letters)

    def count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in chain.from_iterable(
            text_chunks(batch, _CHUNK_BYTES) for batch in batches
        ):
            labels = chunk["lang"].dictionary_encode()
            label_indices, grams, counts = _count_ngrams(
                chunk["text"], labels.indices.to_numpy(), broadcast_letters.value
            )
            yield {
                "lang": labels.dictionary.take(label_indices),
                "gram": grams,
                "count": counts,
            }

    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = map_batches(
        labelled, count_batch_ngrams, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    shorter_first = [
        F.col("gram") % 2**bits > 0 for bits in (_LETTER_BITS, 2 * _LETTER_BITS)
    ]
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), *shorter_first, "gram")
    )
    ranked = totals.select("lang", "gram", rank.alias("rank")).filter(
        F.col("rank") <= size
    )
    max_rows = MAX_PROFILE_CELLS // 16
    entries = ranked.limit(max_rows + 1).toArrow()
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    grams, gram_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    if len(entries) > max_rows or len(languages) * len(grams) > MAX_PROFILE_CELLS:
        raise ValueError(
            f"the profiles of {len(languages)} or more languages are too large to broadcast"
        )
    ranks = np.full(
        (len(languages) + 1, len(grams) + 1), -size, np.min_scalar_type(-size)
    )
    ranks[language_indices, gram_indices] = entries["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), grams, ranks, size, letters)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the closest language to the full `text`, and `score` (1 for identical profiles, 0 for disjoint).

    Null texts and texts without letters get "und" with score 0, as do all texts if `profiles` has no
    languages. Ties are broken alphabetically. A very long text is processed unsplit in its own chunk
    and needs about 40 times its size in memory.
    """
    broadcast_profiles = broadcast_with_code(docs.sparkSession, profiles)
    schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs,
        lambda texts: broadcast_profiles.value.identify(texts),
        schema,
        chunk_bytes=_CHUNK_BYTES,
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, min_score: float = 0.2
) -> DataFrame:
    """Return the rows of `docs` that contain a letter and score at least `min_score`, without adding columns.

    If `profiles` has no languages, texts cannot be scored and every row that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified = with_language(
        docs.select(F.struct("*").alias("row"), "text"), profiles
    )
    return identified.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def _letter_table() -> np.ndarray:
    """Map code points to lowercase letters, or to a space. Letters beyond 16 bits share the unused surrogate range."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.uint16)
    code_points = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    lowercase = np.array(
        [ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()]
    )
    table[code_points] = np.where(
        lowercase <= _LETTER_MASK, lowercase, 0xD800 + lowercase % 0x800
    )
    return table


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (group id, n-gram, count) arrays, aggregated over the texts that share a value in `group_ids`."""
    strings = as_strings(texts)
    symbols = letters[
        np.frombuffer(f" {' '.join(strings)}  ".encode("utf-32-le"), "<u4")
    ]
    fields = np.empty((len(symbols) - 2, 4), "<u2")
    fields[:, 3] = np.repeat(
        group_ids.astype(np.uint16), [len(string) + 1 for string in strings]
    )
    fields[:, 2], fields[:, 1] = symbols[:-2], symbols[1:-1]
    fields[:, 0] = np.where(
        symbols[1:-1] == _SPACE_CODE_POINT, _SPACE_CODE_POINT, symbols[2:]
    )
    keys = np.sort(fields.view("<i8").ravel())

    counts_by_length = []
    first_indices = np.arange(len(keys))
    for length in (3, 2, 1):
        unused_bits = _GRAM_BITS - length * _LETTER_BITS
        distinct = run_starts(keys >> unused_bits)
        keys, first_indices = (
            keys[distinct] >> unused_bits << unused_bits,
            first_indices[distinct],
        )
        # N-grams end at a word's trailing space, and a single space is not a valid n-gram.
        last, second_last = (
            (keys >> unused_bits + shift) & _LETTER_MASK for shift in (0, _LETTER_BITS)
        )
        is_valid = (last != _SPACE_CODE_POINT) | (
            (second_last != _SPACE_CODE_POINT) & (length > 1)
        )
        counts_by_length.append(
            (keys[is_valid], np.diff(first_indices, append=len(fields))[is_valid])
        )
    keys, counts = map(np.concatenate, zip(*reversed(counts_by_length)))
    return keys >> _GRAM_BITS, keys & (2**_GRAM_BITS - 1), counts


def _top_ngrams(
    group_ids: np.ndarray, grams: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return (group id, n-gram, rank) for each group's top `size` n-grams, breaking ties by length, then value."""
    max_count = counts.max(initial=0)
    order = np.sort(
        (group_ids * (max_count + 1) + max_count - counts) * len(counts)
        + np.arange(len(counts))
    ) % max(len(counts), 1)
    group_sizes = np.bincount(group_ids)
    top_sizes = np.minimum(group_sizes, size)
    top_indices = order[concat_ranges(np.cumsum(group_sizes) - group_sizes, top_sizes)]
    return (
        group_ids[top_indices],
        grams[top_indices],
        concat_ranges(np.zeros_like(top_sizes), top_sizes),
    )
