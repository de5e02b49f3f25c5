"""Fast corpus encoding with a pretrained tokenizer, avoiding most of the library's overhead per unseen word.

Most unseen pre-tokens are plain words, possibly with capitals or trailing punctuation, and the library spends most of
its time preprocessing them. If probe inputs show that a tokenizer only lowercases them and splits off the punctuation,
those steps are vectorized over the batch and the words go directly to its model. Other input uses the full pipeline.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from gridops.llm.batches import as_bytes, flatten, unflatten
from gridops.llm.caches import MAX_KEY_LENGTH
from gridops.llm.tokenizing import ID_TYPE, Tokenizer

CACHE_ENTRIES = 2**20

_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = rf"^(?P<word>[A-Za-z]+)(?P<marks>[{_PUNCTUATION}]*)$"
_PROBE_WORDS = (
    "a",
    "I",
    "s",
    "the",
    "The",
    "NASA",
    "McCoy",
    "xqzjv",
    "Abcdefghijklmnopqrstuvwxyz" * 5,
)
_WORDS_PER_CALL = 256


class WordEncoder:
    """Produces the same token ids as `Tokenizer`, followed by `end_id`. Caches the first `CACHE_ENTRIES` short words."""

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer(tokenizer_path)
        self._end_id = end_id
        self._model = _load_model_only_tokenizer(tokenizer_path)
        self._known = _entries(_to_binary_array([]), _to_binary_array([]))
        probes = [
            f"{word}{suffix}".encode()
            for word in _PROBE_WORDS
            for suffix in ("", *_PUNCTUATION, "...", "?!")
        ]
        if as_bytes(self._ids_of(_to_binary_array(probes))) != self._tokenizer.encode(
            probes
        ):
            self._model, self._known = None, self._known[:0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text, including its end id, and a flat array of all token ids."""
        pre_tokens = self._tokenizer.pre_tokens(texts)
        packed, byte_offsets = flatten(
            self._ids_of(pre_tokens.vocabulary).take(pre_tokens.ids)
        )
        offsets = byte_offsets[pre_tokens.offsets] // ID_TYPE.itemsize
        return np.diff(offsets) + 1, np.insert(
            packed.view(ID_TYPE), offsets[1:], self._end_id
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._model is None:
            return self._remembered(pieces)
        (words, punctuation), (empty,) = pc.extract_regex(
            pieces, _PLAIN_WORD_PATTERN
        ).flatten(), _to_binary_array([b""])
        lowercased = pc.ascii_lower(words.view(pa.large_string())).view(
            pa.large_binary()
        )
        parts = pa.concat_arrays(
            [pc.coalesce(lowercased, pieces), punctuation.fill_null(empty)]
        ).dictionary_encode()
        ids = self._remembered(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(
            ids[: len(pieces)], ids[len(pieces) :], empty
        )

    def _remembered(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of the distinct `pieces`, encoding only the cache misses."""
        hits = self._known.filter(pc.is_in(self._known["piece"], pieces))
        misses = pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        is_word = pc.and_(
            pc.match_substring_regex(misses, "^[a-z]+$"), self._model is not None
        )
        words = misses.filter(is_word)
        fallback_pieces = misses.filter(pc.invert(is_word))
        fallback_ids = _to_binary_array(
            self._tokenizer.encode(as_bytes(fallback_pieces))
        )
        new_entries = pa.concat_batches(
            [
                _entries(words, self._by_model(words)),
                _entries(fallback_pieces, fallback_ids),
            ]
        )
        if remaining_capacity := CACHE_ENTRIES - len(self._known):
            cacheable = new_entries.filter(
                pc.less_equal(pc.binary_length(new_entries["piece"]), MAX_KEY_LENGTH)
            )
            self._known = pa.concat_batches(
                [self._known, cacheable[:remaining_capacity]]
            )
        all_entries = pa.concat_batches([hits, new_entries])
        return all_entries["ids"].take(pc.index_in(pieces, all_entries["piece"]))

    def _by_model(self, words: pa.Array) -> pa.Array:
        texts = words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoded = [_to_binary_array([])]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            chunk = texts[start : start + _WORDS_PER_CALL]
            encoding = self._model.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            encoded.append(
                unflatten(np.array(encoding.ids, ID_TYPE), ID_TYPE.itemsize * offsets)
            )
        return pa.concat_arrays(encoded)


def _load_model_only_tokenizer(path: str) -> tokenizers.Tokenizer | None:
    """Load the tokenizer without its preprocessing steps. Return None if an added token could occur in a plain word."""
    if path.endswith(".model"):
        return None
    tokenizer = tokenizers.Tokenizer.from_file(path)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_wordlike_token = any(
        re.fullmatch(f"[A-Za-z{_PUNCTUATION}]+", token) for token in added_tokens
    )
    return None if has_wordlike_token else tokenizers.Tokenizer(tokenizer.model)


def _to_binary_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


def _entries(pieces: pa.Array, ids: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"piece": pieces, "ids": ids})
