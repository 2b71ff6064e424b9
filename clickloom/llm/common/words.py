"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.common.batches import mix64, sizes_to_offsets

# Separator sets. All are ASCII, so byte-level splitting never breaks a multi-byte character.
ASCII_WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SEPARATOR, _LETTER, _MARK = range(3)
_LOWER_CASE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


class Words:
    """The words of a batch of texts, stored in one contiguous buffer. Null texts have no words.

    A word is a run of bytes not in `separators`; each byte in `marks` is a separate word.
    `fold_case` lowercases A-Z only.

    Word `i` is `letters[offsets[i]:offsets[i + 1]]`, and text `t` spans the word indices from `bounds[t]`
    to `bounds[t + 1]` (exclusive).
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = ASCII_WHITESPACE,
        marks: bytes = b"",
        fold_case: bool = True,
    ):
        separators = separators.translate(None, marks)
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", separators[:1]
        )
        text_offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        data = (
            terminated.buffers()[2][: text_offsets[-1]].to_pybytes()
            if len(terminated)
            else b""
        )

        class_table = np.full(256, _LETTER, np.uint8)
        class_table[list(separators)], class_table[list(marks)] = _SEPARATOR, _MARK
        byte_classes = np.frombuffer(
            (separators[:1] + data).translate(class_table.tobytes()), np.uint8
        )
        prev_classes = byte_classes[:-1]
        byte_classes = byte_classes[1:]
        boundaries = np.flatnonzero(
            (byte_classes != prev_classes) | (byte_classes == _MARK)
        )
        start_indices = np.flatnonzero(byte_classes[boundaries] != _SEPARATOR)
        starts = boundaries[start_indices]

        self.letters = data.translate(_LOWER_CASE if fold_case else None, separators)
        self.lengths = boundaries[start_indices + 1] - starts
        self.offsets = sizes_to_offsets(self.lengths)
        self.bounds = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        return pa.StringArray.from_buffers(
            len(self), offsets, pa.py_buffer(self.letters)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        windows = np.ndarray(
            len(self.letters) + 1, "<u8", self.letters + bytes(8), strides=(1,)
        )
        starts, lengths = self.offsets[:-1], self.lengths
        hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.letters[starts[word_idx] : self.offsets[word_idx + 1]]
            )
        return mix64(hashes + lengths.view(np.uint64))
