"""Splitting texts into words that a tokenizer can encode one by one.

A tokenizer with a regular-expression splitter never merges characters across
certain places: before white space that follows other characters, and between
a letter and a full stop or comma. Cutting texts there gives pieces ("words",
with the white space before them) whose ids, put together, are exactly the ids
of the whole text. As words repeat, each is encoded once per batch at most.

All work is on Arrow buffers and numpy arrays; no Python loop runs over the
words of a text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 8 << 20
# For work that takes some numbers of 64 bits for each byte.
BYTE_SLICE = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches in slices of about ``size`` bytes of text; null texts are empty. A longer text is a slice of its own."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")), "").cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first).cast(pa.string())
            first = last
    # Python workers stay for later tasks, and what they keep is missing there.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (and the last one ends)."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], (bounds - bounds[0]).astype(np.int64)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a word begins: at white space after a visible character, and at '.' or ',' after an ASCII letter.

    A character of several bytes counts as visible unless it may be one of Unicode's own spaces; then
    no cut is made, which only makes the word longer.
    """
    space = data <= 32
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = data[at - 1] >= 128
    if wide.any():
        end = at[wide]
        two, three, four = (data[np.maximum(end - n, 0)] for n in (2, 3, 4))
        visible = ((two >= 0xC3) & (two <= 0xDF)) | ((two < 0xC0) & (three >= 0xE4)) | ((two < 0xC0) & (three < 0xC0) & (four >= 0xF0))
        at = np.concatenate([at[~wide], end[visible]])
    stop = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    before = data[np.maximum(stop - 1, 0)] | 32
    return np.concatenate([at, stop[(before >= ord("a")) & (before <= ord("z"))]])


def split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, as codes of distinct words, and the number of the first word of each text."""
    data, bounds = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    if len(data):
        begins[_cuts(data)] = True
    begins[bounds] = True
    at = np.flatnonzero(begins)
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
    return words.dictionary_encode(), np.searchsorted(at, bounds)


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer stored at ``path``, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer, words: list[str], at_once: int = 4096) -> list[bytes]:
    """The ids of each word as 32-bit integers. What else the tokenizer returns is kept for few words at once."""
    return [array("i", x.ids).tobytes() for i in range(0, len(words), at_once)
            for x in tokenizer.encode_batch(words[i:i + at_once], add_special_tokens=False)]


class TextEncoder:
    """Encodes texts word by word and remembers words that are likely to come again.

    ``remembered`` bounds the words kept; beyond it the memory starts anew, which changes no result.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        self.tokenizer, self.remembered, self.known = load_tokenizer(path), remembered, {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (and the last one's end)."""
        words, first = split_words(texts)
        distinct = words.dictionary.to_pylist()
        ids = [self.known.get(w) for w in distinct]
        new = [i for i, x in enumerate(ids) if x is None]
        often = np.bincount(words.indices.to_numpy(), minlength=len(distinct)) > 1
        if len(self.known) + len(new) > self.remembered:
            self.known = {}
        for i, x in zip(new, encode_words(self.tokenizer, [distinct[i] for i in new])):
            ids[i] = x
            if often[i]:
                self.known[distinct[i]] = x
        return spread_ids(ids, words.indices, first)


def spread_ids(ids: list[bytes], codes: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts the ids of distinct words back by position: all ids in text order, and the bounds of each text."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    table = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
    placed = table.take(codes)
    bounds = placed.offsets.to_numpy()[first] if len(placed) else np.zeros(len(first), np.int64)
    return placed.flatten().to_numpy(), bounds.astype(np.int64)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, kept from task to task."""
    return TextEncoder(path)
