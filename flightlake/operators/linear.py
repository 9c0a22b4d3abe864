"""Solve linear systems with a DataFrame-backed matrix and a small vector of unknowns.

As in MLlib's solvers, the data stays distributed and each iteration is one Spark aggregation;
only the vector is transferred between the driver and the executors.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.sources.workspace import create_local_df


class VariableIndex:
    """Map up to ``bound`` distinct strings in the single-column ``keys`` to vector indices."""

    def __init__(self, keys: DataFrame, bound: int):
        distinct_keys = sorted(
            key for (key,) in keys.distinct().limit(bound + 1).collect()
        )
        if len(distinct_keys) > bound:
            raise ValueError(
                f"{keys.columns[0]} has more than {bound} different values"
            )
        self._spark = keys.sparkSession
        self._positions = {key: position for position, key in enumerate(distinct_keys)}

    def __len__(self) -> int:
        return len(self._positions)

    def attach(
        self, df: DataFrame, key_col: str, output_col: str, vector: np.ndarray
    ) -> DataFrame:
        """Join the elements of ``vector`` to ``df`` on ``key_col`` as ``output_col``."""
        rows = list(zip(self._positions, vector.tolist(), strict=True))
        vector_df = create_local_df(
            self._spark, rows, f"{key_col} string, {output_col} double"
        )
        return df.join(F.broadcast(vector_df), key_col)

    def sums(self, df: DataFrame, key_col: str, value: Column) -> np.ndarray:
        """Sum ``value`` by ``key_col`` and collect the results into a vector."""
        vector = np.zeros(len(self))
        for key, total in df.groupBy(key_col).agg(F.sum(value)).collect():
            vector[self._positions[key]] = total
        return vector


def solve(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    tolerance: float = 1e-12,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for x, to a relative residual of ``tolerance``.

    Uses GMRES (Saad and Schultz, 1986), which needs several times fewer matrix-vector products
    (Spark jobs) than fixed-point iteration and is exact after one iteration per unknown.
    """
    rhs_norm = np.linalg.norm(rhs)
    if rhs_norm == 0:
        return np.zeros_like(rhs)
    basis = (rhs / rhs_norm)[np.newaxis]
    hessenberg = np.zeros((1, 0))
    while True:
        direction = matvec(basis[-1])
        coeffs = np.zeros(len(basis))
        # Run Gram-Schmidt twice to correct the floating-point error left by the first pass.
        for _ in range(2):
            projection = basis @ direction
            direction = direction - projection @ basis
            coeffs = coeffs + projection
        direction_norm = np.linalg.norm(direction)
        hessenberg = np.pad(hessenberg, ((0, 1), (0, 1)))
        hessenberg[:, -1] = [*coeffs, direction_norm]
        e1 = np.eye(len(hessenberg))[0]
        weights = np.linalg.lstsq(hessenberg, e1, rcond=None)[0]
        residual = np.linalg.norm(hessenberg @ weights - e1)
        if residual <= tolerance or direction_norm <= 1e-15 or len(basis) == len(rhs):
            return rhs_norm * weights @ basis
        basis = np.vstack([basis, direction / direction_norm])
