"""Executor-side text processing: size-bounded chunks of Arrow batches, exposed as contiguous bytes or tokens."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.common.arrays import offsets

CHUNK_BYTES = 512 * 1024

WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()
# UTF-8 patterns for Latin-1 symbols, general punctuation and CJK punctuation. One space per byte preserves offsets.
WIDE_PUNCTUATION = {
    rb"\xc2[\x80-\xbf]": b"  ",
    rb"\xe2\x80[\x80-\xbf]": b"   ",
    rb"\xe3\x80[\x80-\xbf]": b"   ",
}


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from multiple texts, concatenated.

    Word ``i`` is ``spellings[ids[i]]``, at byte range ``starts[i]:ends[i]``.
    """

    ids: np.ndarray
    spellings: list
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word."""
        return hash_strings(self.spellings)[self.ids]


@dataclass(frozen=True)
class Texts:
    """Multiple UTF-8 texts in one contiguous buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> Texts:
        """Concatenate the given texts, preserving order."""
        texts = list(texts)
        return cls(b"".join(texts), offsets(np.fromiter(map(len, texts), np.int64)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in spans(self.bounds))

    def symbols(self) -> np.ndarray:
        """Return the buffer as a uint8 array."""
        return np.frombuffer(self.data, np.uint8)

    def split(self, separators: bytes = WHITESPACE) -> Words:
        """Tokenise on the separator bytes, lowercasing ASCII letters."""
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1

        buffers = [
            pa.py_buffer(offsets(ends - starts)),
            pa.py_buffer(self.data.lower().translate(None, separators)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *buffers]
        ).dictionary_encode()
        vocabulary = values(encoded.dictionary)
        return Words(
            encoded.indices.to_numpy(),
            vocabulary,
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )

    def plain_words(self) -> Words:
        """Tokenise on whitespace and punctuation into case-folded Unicode strings."""
        data = self.data
        for pattern, replacement in WIDE_PUNCTUATION.items():
            data = re.sub(pattern, replacement, data)
        words = Texts(data, self.bounds).split(WHITESPACE + PUNCTUATION)
        return replace(
            words,
            spellings=b" ".join(words.spellings)
            .decode(errors="replace")
            .casefold()
            .split(" "),
        )


def utf8(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def make_text_udf(
    chunk_fn: Callable[[Texts], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``chunk_fn`` as an Arrow UDF over a text column, treating null as empty.

    ``chunk_fn`` receives a size-bounded chunk of whole texts and must return one value per text.
    """

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(Texts.of(values(batch[rows]))) for rows in chunk_slices(batch)]
        )

    # Mark as nondeterministic so the optimiser cannot copy the UDF into a filter and evaluate it twice.
    udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    return lambda text: udf(utf8(text))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices, each holding at most ``chunk_bytes`` plus one text."""
    starts = offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in spans(np.concatenate([[0], split_indices, [len(texts)]]))
    )


def hash_strings(strings: Iterable[bytes | str]) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    return np.fromiter(map(xxh64_intdigest, strings), np.uint64)


def values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a flat Arrow column without nulls to a list. Several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def spans(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive offsets as ``(start, end)`` pairs."""
    return zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)


def owners(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def single_text_window_mask(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return a mask, indexed by start position, of the windows of ``size`` symbols that lie within a single text."""
    lengths = np.diff(bounds)
    n_valid = np.maximum(lengths - size + 1, 0)
    mask = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_valid, lengths - n_valid]).ravel(),
    )
    return mask[: max(len(mask) - size + 1, 0)]
