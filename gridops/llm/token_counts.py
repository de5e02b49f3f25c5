"""Map-side token counting with a two-tier lookup and no shuffle.

The first tier is a broadcast table of token counts for frequent pre-tokens. Misses fall through to a
cache in each Python worker, and only cache misses reach the tokenizer.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridops.llm.batches import with_arrow_columns, as_bytes, broadcast_with_code
from gridops.llm.caches import CACHE_ENTRIES, MAX_KEY_LENGTH, BoundedCache
from gridops.llm.frequent_words import frequent_words
from gridops.llm.tokenizing import Tokenizer
from gridops.llm.words import WordTable


class TwoTierCounter:
    """Counts tokens using a lookup table of distinct `frequent` pre-tokens, falling back to a bounded cache."""

    def __init__(
        self, tokenizer: Tokenizer, frequent: pa.Array, cache_entries: int
    ) -> None:
        self.tokenizer = tokenizer
        self.frequent = WordTable(frequent)
        self.frequent_lengths = np.array(
            tokenizer.lengths(as_bytes(self.frequent.words)), np.uint16
        )
        self.cache = BoundedCache(tokenizer.lengths, cache_entries)

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = self.tokenizer.pre_tokens(texts)
        table_indices = self.frequent.find(pre_tokens.vocabulary)
        hit = table_indices >= 0
        lengths = np.empty(len(table_indices), np.int64)
        lengths[hit] = self.frequent_lengths[table_indices[hit]]
        lengths[~hit] = self.cache.get_all(as_bytes(pre_tokens.vocabulary.filter(~hit)))
        return pre_tokens.sums(lengths)


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    table_entries: int = 50_000,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add an `n_tokens` column with the number of token ids the tokenizer library produces for the full `text`.

    No special tokens are added; any that appear in a text are counted as the library encodes them. Null and
    empty texts have zero tokens. An initial pass over all texts finds the frequent pre-tokens for the broadcast
    table. The table and cache sizes affect only performance, never the counts. A very long text is processed
    on its own without being split, and needs about 15 times its size in memory.
    """
    tokenizer = Tokenizer(tokenizer_path)
    frequent = frequent_words(
        docs, tokenizer.pre_tokens, entries=table_entries, longest=MAX_KEY_LENGTH
    )
    counter = broadcast_with_code(
        docs.sparkSession, TwoTierCounter(tokenizer, frequent, cache_entries)
    )
    return with_arrow_columns(
        docs, lambda texts: {"n_tokens": counter.value.count(texts)}, "n_tokens long"
    )
