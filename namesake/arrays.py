"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_ROWS_PER_CHUNK = 4096


def to_matrix(lists: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_vectors(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as uint8 if all values are counts up to 255, else little-endian float32.

    Count vectors with at most 256 dimensions and a sum below their dimension use a shorter sparse
    encoding: each index is repeated by its count. The byte length identifies the encoding.

    Spark copies a binary value in one operation, but an `array<float>` element by element.
    """
    floats = np.ascontiguousarray(matrix, dtype="<f4")
    counts = floats.clip(0, 255).astype(np.uint8)
    is_counts = (counts == floats).all(axis=1)
    dimension = floats.shape[1]
    is_sparse = is_counts & (counts.sum(axis=1) < dimension) & (dimension <= 256)
    dense = pc.if_else(is_counts, _pack_dense_rows(counts), _pack_dense_rows(floats))
    return pc.if_else(
        is_sparse, _pack_sparse_counts(counts * is_sparse[:, None]), dense
    )


def unpack_vectors(
    packed: ArrowColumn, dimension: int, dtype: type = np.float32
) -> np.ndarray:
    """Deserialize the output of `pack_vectors`, in chunks to limit temporary memory use."""
    matrix = np.empty((len(packed), dimension), dtype=dtype)
    for start in range(0, len(packed), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        matrix[chunk] = _unpacked(packed[chunk], dimension)
    return matrix


def _unpacked(packed: ArrowColumn, dimension: int) -> np.ndarray:
    values = packed.to_numpy(zero_copy_only=False)
    lengths = np.asarray(pc.binary_length(packed))
    matrix = np.zeros((len(values), dimension), dtype=np.float32)
    for mask, dtype in ((lengths == dimension, np.uint8), (lengths > dimension, "<f4")):
        matrix[mask] = np.frombuffer(b"".join(values[mask]), dtype).reshape(
            -1, dimension
        )
    sparse_rows = np.flatnonzero(lengths < dimension)
    flat_indices = np.repeat(sparse_rows * dimension, lengths[sparse_rows])
    flat_indices += np.frombuffer(b"".join(values[sparse_rows]), np.uint8)
    np.add.at(matrix.ravel(), flat_indices, np.float32(1))
    return matrix


def _pack_sparse_counts(counts: np.ndarray) -> pa.BinaryArray:
    nonzero = np.flatnonzero(counts > 0)
    indices = np.repeat(
        (nonzero % counts.shape[1]).astype(np.uint8), counts.ravel()[nonzero]
    )
    offsets = np.append(0, counts.sum(axis=1, dtype=np.int64).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(indices)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _pack_dense_rows(matrix: np.ndarray) -> pa.BinaryArray:
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows stay zero."""
    rows = matrix.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    rows /= np.where(norms > 0, norms, 1)[:, None]
    return rows


def char_ngrams(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and integer encoding of every n-gram of code points (`n` <= 3)."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    count = max(len(code_points) - n + 1, 0)
    ngrams = np.zeros(count, dtype=np.int64)
    for offset in range(n):
        ngrams = ngrams << 21 | code_points[offset : offset + count]
    in_same_text = text_indices[:count] == text_indices[n - 1 :]
    return text_indices[:count][in_same_text], ngrams[in_same_text]


def decode_ngram(ngram: int, n: int) -> str:
    """Decode an integer-encoded n-gram from `char_ngrams` to a string."""
    return "".join(
        chr(ngram >> 21 * position & 0x1FFFFF) for position in reversed(range(n))
    )
