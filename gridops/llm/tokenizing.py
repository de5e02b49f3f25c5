"""Apply pretrained tokenizers to pre-tokens: text segments whose boundaries no token crosses.

A corpus has far fewer distinct pre-tokens than occurrences, so encoding each once saves most of the work.
"""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from gridops.llm.batches import as_bytes, flatten, unflatten
from gridops.llm.words import Words, byte_membership_mask, split_words

ID_TYPE = np.dtype("<u4")

_PIECES_PER_CALL = 256
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# A variety of separators and words, combined into a probe text to detect a tokenizer's token boundaries.
_PROBE_GAPS = (
    " ",
    "  ",
    "\n",
    " \n ",
    "\r\n\r\n",
    "\t",
    "\v\f",
    "\u00a0 \u00a0",
    " \u0301",
)
_PROBE_WORDS = (
    "of",
    "the",
    "New",
    "it's",
    "2024",
    "end.",
    "(x)",
    "ÉTÉ",
    "ΟΔΟΣ",
    "中文",
    "<|endoftext|>",
    "</s>",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_on_white_space(texts: pa.Array) -> Words:
    return split_words(texts, lower=False)


def _split_keeping_leading_space(texts: pa.Array) -> Words:
    data, offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_membership_mask(data[:-1], _VISIBLE_ASCII) & (
        data[1:] == ord(" ")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(unflatten(data, boundaries), np.searchsorted(boundaries, offsets))


def _no_split(texts: pa.Array) -> Words:
    return Words.of(unflatten(*flatten(texts)), np.arange(len(texts) + 1))


class Tokenizer:
    """Wraps a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    Special tokens are not added, and padding and truncation are disabled. `pre_tokens` splits texts on
    whitespace, either dropping it or attaching it to the next word, whichever reproduces the library's
    output on a probe text. If neither does, texts are not split.
    """

    def __init__(self, path: str) -> None:
        if Path(path).suffix == ".model":
            self._library = sentencepiece.SentencePieceProcessor(model_file=path)
        else:
            self._library = tokenizers.Tokenizer.from_file(path)
            self._library.no_padding()
            self._library.no_truncation()
        self.pre_tokens = next(
            filter(
                self._keeps_tokens,
                (_split_on_white_space, _split_keeping_leading_space),
            ),
            _no_split,
        )

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece independently and return its token ids packed as `ID_TYPE`."""
        texts = [piece.decode(errors="replace") for piece in pieces]
        if not isinstance(self._library, tokenizers.Tokenizer):
            return [
                np.array(self._library.encode(text), ID_TYPE).tobytes()
                for text in texts
            ]
        encoded = []
        for batch_start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[batch_start : batch_start + _PIECES_PER_CALL]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = ID_TYPE.itemsize * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            encoded += [packed[start:end] for start, end in pairwise(offsets.tolist())]
        return encoded

    def lengths(self, pieces: list[bytes]) -> list[int]:
        return [len(ids) // ID_TYPE.itemsize for ids in self.encode(pieces)]

    def _keeps_tokens(self, split_fn: Callable[[pa.Array], Words]) -> bool:
        probe = "".join(
            separator + word for separator in _PROBE_GAPS for word in _PROBE_WORDS
        )
        words = split_fn(pa.array([probe]))
        return [
            b"".join(self.encode(as_bytes(words.vocabulary.take(words.ids))))
        ] == self.encode([probe.encode()])
