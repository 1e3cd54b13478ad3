"""Grouped ordinary least squares (OLS) regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, regr_slope, struct, var_pop, when

from equilake.operators.keyed import null_safe_join
from equilake.session import materialize

# Residual variance below this fraction of a feature's mean square is treated as rounding error.
_NOISE_TOLERANCE = 1e-24


def with_fitted_values(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add fitted values from a per-group OLS regression of `target` on an intercept and `features`.

    Uses modified Gram-Schmidt: each pass aggregates the slopes on one feature and projects it out
    of the target and the remaining features. Features fully explained by earlier ones are skipped,
    so small and collinear groups still get their unique projection.
    """
    residual_cols = [f"_rest_{i}" for i in range(len(features))] + ["_residual"]
    residuals = df.withColumns(dict(zip(residual_cols, map(col, [*features, target]))))
    for i, feature in enumerate(features):
        residuals = materialize(residuals)
        x, y_cols = residual_cols[i], residual_cols[i + 1 :]
        has_variance = var_pop(x) > _NOISE_TOLERANCE * avg(col(feature) ** 2)
        group_stats = residuals.groupBy(*keys).agg(
            struct(*[avg(column).alias(column) for column in (x, *y_cols)]).alias(
                "_mean"
            ),
            struct(
                *[
                    when(has_variance, regr_slope(y, x)).otherwise(0.0).alias(y)
                    for y in y_cols
                ]
            ).alias("_slope"),
        )
        centred = {
            column: col(column) - col("_mean")[column] for column in (x, *y_cols)
        }
        residuals = (
            null_safe_join(residuals, group_stats, keys)
            .withColumns(
                {y: centred[y] - col("_slope")[y] * centred[x] for y in y_cols}
            )
            .drop(x, "_mean", "_slope")
        )
    return residuals.withColumn(output_col, col(target) - col("_residual")).drop(
        "_residual"
    )
