"""Check that matrix kernel results are bitwise identical across vector formats and batch sizes."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from rillet.functions import kernels

WIDTH, CLASSES = 4, 3
COUNTS = st.sampled_from([0.0, -0.0]) | st.floats(0, 1e12)
WEIGHTS = st.sampled_from([0.0, -np.inf]) | st.floats(-50, 0)
VECTORS = st.lists(COUNTS, min_size=WIDTH, max_size=WIDTH)


def compute_sequential_weighted_sums(vector, weights):
    sums = np.zeros(CLASSES)
    for value, feature_weights in zip(vector, weights):
        if value != 0:
            sums += value * feature_weights
    return sums


@settings(deadline=None)
@given(
    st.lists(st.none() | VECTORS, max_size=6),
    arrays(float, (WIDTH, CLASSES), elements=WEIGHTS),
)
def test_batch_matmul_matches_sequential_loop_bitwise(vectors, weights):
    nonzero_indices = np.nonzero(weights)
    coo_matrix = (*nonzero_indices, weights[nonzero_indices])
    for batch in (vectors[:1], vectors, vectors * WIDTH):
        dense = pa.array(batch, pa.list_(pa.float64()))
        indices = pa.array([range(WIDTH)] * len(batch), pa.list_(pa.int32()))
        sparse = pa.StructArray.from_arrays(
            [indices, dense], ["indices", "vals"], mask=dense.is_null()
        )
        expected = [
            compute_sequential_weighted_sums(vector, weights)
            for vector in batch
            if vector is not None
        ]
        for arrow_vectors in (dense, sparse):
            actual = kernels.batch_matmul(
                arrow_vectors, coo_matrix, CLASSES, np.asarray
            )
            assert actual.shape == (len(expected), CLASSES)
            assert actual.tobytes() == np.array(expected).tobytes()
