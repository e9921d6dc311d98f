"""Vectorized text operations on flat arrays, avoiding Python loops over characters or words.

*Offsets* follow the Arrow convention: item `i` spans `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths), dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    return from_byte_buffer(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def to_code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the flattened code points and per-text offsets."""
    padded = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    code_points = np.frombuffer(
        str(to_byte_buffer(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(padded))


def decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map code points through a lookup table built by calling `func` once per distinct character."""
    table = np.zeros(int(code_points.max(initial=0)) + 1, dtype)
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return table.take(code_points)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def split_at_offsets(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode the code points between consecutive offsets into a string array."""
    multibyte_indices = np.flatnonzero(code_points > 0x7F)
    extra_bytes = lengths_to_offsets(
        np.searchsorted([0x7F, 0x7FF, 0xFFFF], code_points[multibyte_indices])
    )
    byte_offsets = offsets + extra_bytes[np.searchsorted(multibyte_indices, offsets)]
    return from_byte_buffer(
        decode_code_points(code_points).encode(), byte_offsets
    ).view(pa.large_string())


def extract_nonzero_words(
    code_points: np.ndarray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the runs of nonzero code points as strings, along with their start and end indices."""
    is_nonzero = code_points != 0
    starts, ends = find_runs(is_nonzero)
    return (
        split_at_offsets(code_points[is_nonzero], lengths_to_offsets(ends - starts)),
        starts,
        ends,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words and the index of each word's source text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(parts).filter(is_nonempty).to_numpy(),
    )


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and the dictionary index of each input value."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text. This loops in Python, so it is intended for deduplicated words."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(texts),
    )
