"""Randomised truncated SVD (Halko, Martinsson and Tropp, 2011) of a row-distributed sparse matrix."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import to_list_array

_OVERSAMPLING = 8
_ROWS_PER_BATCH = 2048


def project(terms: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum the basis vectors for each row of term IDs. The padding ID -1 selects the last vector, which is zero."""
    total = np.zeros((len(terms), basis.shape[1]), np.float32)
    for column in terms.T:
        total += basis[column]
    return total


def compute_term_vectors(
    blocks: DataFrame,
    unpack_block: Callable,
    weights: np.ndarray,
    dimensions: int,
    power_iterations: int = 1,
) -> np.ndarray:
    """Return the top right singular vectors, scaled so that ``project`` maps a row of terms into the latent space.

    ``unpack_block`` converts a row of ``blocks``, passed as a dict, into rows of term IDs and a scale factor for each.
    Terms are weighted by ``weights``. Each task multiplies its partial Gram matrix by a thin basis, and the results are
    summed per term, so only one terms-by-dimensions array is collected to the driver.
    """

    def scale_basis(basis: np.ndarray) -> np.ndarray:
        return np.vstack([basis * weights[:, None], np.zeros(basis.shape[1])]).astype(
            np.float32
        )

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        scaled_basis = scale_basis(basis)
        basis_shape = basis.shape

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis_shape)
            for block in (
                batch.slice(row, 1).to_pylist()[0]
                for batch in batches
                for row in range(len(batch))
            ):
                all_terms, factors = unpack_block(block)
                for start in range(0, len(all_terms), _ROWS_PER_BATCH):
                    terms = all_terms[start : start + _ROWS_PER_BATCH]
                    latent = (
                        project(terms, scaled_basis)
                        * factors[start : start + _ROWS_PER_BATCH, None] ** 2
                    )
                    row, position = np.nonzero(terms >= 0)
                    term_ids, inverse = np.unique(
                        terms[row, position], return_inverse=True
                    )
                    sums = [
                        np.bincount(inverse, column[row], len(term_ids))
                        for column in np.ascontiguousarray(latent.T)
                    ]
                    total[term_ids] += np.array(sums).T
            term_ids = np.flatnonzero(total.any(axis=1))
            sums = to_list_array(
                total[term_ids].astype(np.float32).ravel(),
                np.arange(len(term_ids) + 1) * total.shape[1],
            )
            yield pa.RecordBatch.from_pydict({"term": term_ids, "sums": sums})

        vector_sum = F.expr(
            "array(" + ", ".join(f"sum(sums[{n}])" for n in range(basis_shape[1])) + ")"
        ).alias("sums")
        table = (
            blocks.mapInArrow(multiply_partition, "term long, sums array<float>")
            .groupBy("term")
            .agg(vector_sum)
            .toArrow()
        )
        product = np.zeros(basis_shape)
        flat_sums = table["sums"].combine_chunks().flatten().to_numpy()
        product[table["term"].to_numpy()] = flat_sums.reshape(-1, basis_shape[1])
        return product * weights[:, None]

    basis = np.random.default_rng(0).standard_normal(
        (len(weights), min(dimensions + _OVERSAMPLING, len(weights)))
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(multiply_by_gram(basis))[0]
    _, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    return scale_basis(basis @ eigenvectors[:, ::-1][:, :dimensions])
