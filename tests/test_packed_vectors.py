"""Test the serialized size of vectors in shuffles and files."""

import numpy as np
import pyarrow as pa
import pytest

from namesake.arrays import pack_vectors, unpack_vectors
from namesake.models.embedders import trigram_counts


@pytest.mark.parametrize(
    "dimension, sizes",
    [(256, [0, 9, 255, 256, 1024]), (300, [300, 300, 300, 300, 1200])],
)
def test_short_text_packs_to_one_byte_per_trigram(dimension, sizes):
    counts = trigram_counts(
        [None, "acme acme", "a" * 255, "a" * 256, "a" * 400], dimension
    )
    packed = pack_vectors(counts)
    assert [len(vector) for vector in packed.to_pylist()] == sizes
    assert np.array_equal(unpack_vectors(packed, dimension), counts)


def test_densely_encoded_counts_can_be_unpacked():
    counts = trigram_counts(["acme"], 256)
    dense_vectors = pa.array([counts.astype(np.uint8).tobytes()])
    assert np.array_equal(unpack_vectors(dense_vectors, 256), counts)
