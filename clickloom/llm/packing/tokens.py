"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm.common.batches import to_list_array, lookup_indices, text_ranges
from clickloom.llm.common.words import Words

CACHE_BYTES = 16 << 20
_WORD_BYTES_PER_CALL = 2000
_WORD_SEPARATOR = "^"
_PROBE_TEXT = " It's  a\tProbe: 12 3,\n\nor café .\r\n! ! Σ x\v\fy "


class TextEncoder:
    """Encodes texts without special tokens, truncation or padding.

    Many tokenizers encode whitespace-delimited words independently. For those, each distinct word is
    encoded once and cached, which is several times faster. When the cache exceeds `memo_bytes`, words
    with no cache hit since the last eviction are evicted. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = CACHE_BYTES):
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._met_again = np.zeros(0, bool)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._divider_ids = self._ids_of(_WORD_SEPARATOR)
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._from_words(probe)[0], self._encode_texts(probe).values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.by_word:
            return self._from_words(texts)
        ids = self._encode_texts(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, fold_case=False)
        dict_encoded = words.strings().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds]

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Look up the token ids of each distinct word, encoding and caching any misses."""
        input_indices = lookup_indices(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, *self._encode_words(new_words)])
        hit_mask = np.append(
            self._met_again | (input_indices >= 0), np.zeros(len(new_words), bool)
        )
        self._remember(pa.concat_arrays([self._known_words, new_words]), ids, hit_mask)
        return ids.take(cache_indices)

    def _remember(
        self, words: pa.Array, ids: pa.ListArray, hit_mask: np.ndarray
    ) -> None:
        if words.nbytes + ids.nbytes > self._memo_bytes:
            words = words.filter(hit_mask)
            ids = ids.filter(hit_mask)
            hit_mask = np.zeros(len(words), bool)
        self._known_words, self._known_ids, self._met_again = words, ids, hit_mask

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words in batches, joining each batch with separators for a single tokenizer call.

        Falls back to one call per word if the separators cannot be distinguished from the words' tokens.
        """
        for start, stop in text_ranges(words, _WORD_BYTES_PER_CALL):
            (joined,) = _decode_texts(
                pc.binary_join(
                    to_list_array([start, stop], words), f" {_WORD_SEPARATOR} "
                )
            )
            ids = np.array(self._ids_of(joined), np.uint32)
            separator_indices = np.flatnonzero(np.isin(ids, self._divider_ids))
            if (
                len(self._divider_ids) == 1
                and len(separator_indices) == stop - start - 1
            ):
                ends = np.append(separator_indices, len(ids)) - np.arange(stop - start)
                yield to_list_array(
                    np.append(0, ends), np.delete(ids, separator_indices)
                )
            else:
                yield self._encode_texts(words[start:stop])

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            list(map(self._ids_of, _decode_texts(texts))), self._known_ids.type
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
