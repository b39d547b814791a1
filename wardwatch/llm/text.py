"""Words of document texts as flat NumPy arrays, for operators that measure whole texts.

Texts reach Python as Arrow batches and are measured in chunks of about two
megabytes, so a worker's memory does not depend on the batch size.  A word is a
run of bytes without ASCII white space unless an operator says otherwise, and it
is hashed once per task: later occurrences are dictionary look-ups.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_BYTES = 2 << 20
VOCABULARY_WORDS = 400_000  # a task forgets its words beyond this many distinct ones
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def code_points(word: bytes) -> int:
    return len(word.decode("utf-8", "replace"))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Vocabulary(dict):
    """Numbers the distinct words a task meets and measures each of them once.

    Measures are given as ``name=(array type code, function of a word)``.
    """

    def __init__(self, **measures: tuple[str, Callable[[bytes], float]]):
        super().__init__()
        self.measures = measures
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.values_by_name = {name: array(code) for name, (code, _) in self.measures.items()}

    def __missing__(self, word: bytes) -> int:
        for name, (_, measure) in self.measures.items():
            self.values_by_name[name].append(measure(word))
        number = self[word] = len(self)
        return number

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Word counts per text, the text of every word, and every word's measures."""
        if len(self) > VOCABULARY_WORDS:
            self.forget()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(texts)), counts)
        return counts, owner, {name: np.array(v)[numbers] for name, v in self.values_by_name.items()}


def window_hashes(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of ``length`` consecutive words, and the positions where such a window starts.

    Windows never span two texts.
    """
    if len(hashes) < length:
        return hashes[:0], np.zeros(0, np.int64)
    last = len(hashes) - length + 1
    rolled = np.zeros(last, np.uint64)
    for i in range(length):
        rolled = rolled * MULTIPLIER + hashes[i:i + last]
        rolled ^= rolled >> np.uint64(32)
    starts = np.flatnonzero(owner[:last] == owner[length - 1:])
    return rolled[starts], starts


def repeated_windows(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per word: is it inside a window that its text holds twice, and inside a later copy of one?"""
    rolled, starts = window_hashes(hashes, owner, length)
    keys = mixed(rolled + owner[starts].astype(np.uint64) * MULTIPLIER)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(hashes) + 1, bool)
    later[starts[order[1:][same]]] = True
    either = later.copy()
    either[starts[order[:-1][same]]] = True
    return covered(either, length)[:-1], covered(later, length)[:-1]


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Positions inside a window of ``length`` that starts at a marked position."""
    inside = starts.copy()
    for i in range(1, length):
        inside[i:] |= starts[:-i]
    return inside


def totals(owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(owner, weights=weights, minlength=texts)


def text_chunks(texts: pa.Array, *more: pa.Array) -> Iterator[list[list]]:
    """The batch's texts as bytes, a null as an empty text, and the rows of ``more``, in chunks of about CHUNK_BYTES."""
    read = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    cuts = (np.flatnonzero(np.diff(read // CHUNK_BYTES)) + 1).tolist()
    for start, stop in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        if stop > start:
            yield [[text or b"" for text in texts[start:stop].to_pylist()], *(x[start:stop].to_pylist() for x in more)]


def measure_texts(text: Column, schema: str, reader: Callable[[], Callable[..., list]], *more: Column) -> Column:
    """A struct column of ``schema`` measured on whole texts.

    ``reader()`` runs once per task and gives the function that turns a list of
    texts, and a list of values for each column of ``more``, into one array per field.
    """
    fields = to_arrow_schema(T.StructType.fromDDL(schema))

    def measured(read: Callable[..., list], columns: tuple[pa.Array, ...]) -> pa.Array:
        parts = [pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in zip(read(*chunk), fields, strict=True)],
            fields=list(fields)) for chunk in text_chunks(*columns)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(fields)))

    def measure_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = reader()
        for texts in batches:
            yield measured(read, (texts,))

    def measure_more(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        read = reader()
        for columns in batches:
            yield measured(read, columns)

    return F.arrow_udf(measure_more if more else measure_one, schema)(text.cast("binary"), *more)
