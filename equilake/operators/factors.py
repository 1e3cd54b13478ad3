"""Leading singular vectors of a tall matrix with one row per series and one column per day.

The rows stay on the executors and are only used to compute products X^T X B, whose size depends
on the number of calendar days rather than the number of series.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from equilake.session import materialize

_DIRECTIONS_PER_PASS = 96
# Stop iterating when the relative gain in explained variance falls below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-5
_RANK_TOLERANCE = 1e-13
_ROWS_PER_PRODUCT = 1024


def leading_factors(series: DataFrame, num_factors: int) -> DataFrame:
    """Compute the top `num_factors` right singular vectors as orthonormal day weights.

    `series` has the parallel arrays `days` (since the epoch) and `values`; missing entries are 0.
    Returns `factor_no`, `day`, `day_weight` and `variance_share` (the fraction of the total sum of
    squares explained). The number of factors is capped at the matrix rank.
    """
    schema = "factor_no int, day int, day_weight double, variance_share double"
    series = materialize(series.select("days", "values"))
    daily_stats = (
        series.select(inline(arrays_zip("days", "values")))
        .groupBy("days")
        .agg(F.sum(col("values") * col("values")).alias("squares"))
        .toArrow()
        .sort_by("days")
    )
    days = daily_stats["days"].to_numpy()
    total_sum_sq = daily_stats["squares"].to_numpy().sum()
    if total_sum_sq == 0:
        return series.sparkSession.createDataFrame([], schema)

    eigenvalues, eigenvectors = _block_lanczos(series, days, num_factors)
    rank = min(num_factors, int((eigenvalues > _RANK_TOLERANCE * eigenvalues[0]).sum()))
    weights = eigenvectors[:, :rank].T
    # Eigenvector signs are arbitrary; make the largest-magnitude weight positive for consistency.
    weights = (
        weights
        * np.sign(weights[np.arange(rank), np.abs(weights).argmax(axis=1)])[:, None]
    )
    factors = {
        "factor_no": np.repeat(np.arange(1, rank + 1), len(days)),
        "day": np.tile(days, rank),
        "day_weight": weights.ravel(),
        "variance_share": np.repeat(eigenvalues[:rank] / total_sum_sq, len(days)),
    }
    return series.sparkSession.createDataFrame(pd.DataFrame(factors), schema)


def _block_lanczos(
    series: DataFrame, days: np.ndarray, num_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenvalues and eigenvectors of X^T X by block Lanczos iteration.

    Each pass over the data extends the Krylov basis by one block. The leading eigenpairs converge
    in a few passes, and the pass count is bounded: with one basis vector per day, they are exact.
    """
    block_size = max(_DIRECTIONS_PER_PASS, num_factors)
    basis = products = np.zeros((len(days), 0))
    next_block = np.random.default_rng(0).standard_normal((len(days), block_size))
    explained = 0.0
    for basis_size in range(0, len(days), block_size):
        block = next_block[:, : len(days) - basis_size]
        # Reorthogonalize repeatedly, since the residual may consist only of rounding error.
        for _ in range(3):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        next_block = _gram_product(series, days, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, next_block])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        prev_explained = explained
        explained = np.cumsum(eigenvalues[::-1][:num_factors])
        if (explained - prev_explained <= _CONVERGENCE_TOLERANCE * explained).all():
            break
    return eigenvalues[::-1][:num_factors], basis @ rotation[:, ::-1][:, :num_factors]


def _gram_product(series: DataFrame, days: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply X^T X by `basis`, summing the per-partition partial products in Spark."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        local_basis = broadcast_basis.value
        partial_product = np.zeros_like(local_basis)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                block = _dense(batch.iloc[start : start + _ROWS_PER_PRODUCT], days)
                partial_product += block.T @ (block @ local_basis)
        yield pd.DataFrame({"day": days, "cells": list(partial_product)})

    product = (
        series.mapInPandas(compute_partial_product, "day int, cells array<double>")
        .groupBy("day")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("cells")))).alias(
                "cells"
            )
        )
        .toArrow()
        .sort_by("day")
    )
    broadcast_basis.unpersist()
    return np.stack(product["cells"].to_numpy())


def _dense(batch: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    block = np.zeros((len(batch), len(days)))
    row_indices = np.repeat(np.arange(len(batch)), batch["days"].map(len))
    col_indices = np.searchsorted(days, np.concatenate(batch["days"].to_list()))
    block[row_indices, col_indices] = np.concatenate(batch["values"].to_list())
    return block
