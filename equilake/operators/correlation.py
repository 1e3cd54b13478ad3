"""Exact pairwise correlations between daily series in the same group, computed in tiles.

A self-join on day would shuffle one row per pair and day. Instead, each group is split into
blocks of about `block_size` series, and each pair of blocks (a tile) is processed by matrix
multiplication. The block size bounds task memory, so a larger group simply produces more tiles.

All functions take `series` with the columns `ticker`, `peer_group`, `days` and `values`; the last
two are parallel arrays with one element per day.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, groupby, product
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from equilake.operators.keyed import null_safe_join
from equilake.session import shuffle_partitions

# Each block is replicated once per block in its group, so use the largest size that fits in memory.
BLOCK_SIZE = 4096

# Series longer than this count proportionally more towards the block size.
_USUAL_DAYS = 1024
_SERIES_PER_PRODUCT = 512
_ROWS_PER_BATCH = 100_000
# A variance this small relative to the sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6
# Round correlations to this many decimals so that ties don't depend on summation order.
_TIE_DECIMALS = 9

_Columns = dict[str, np.ndarray]


def correlated_pairs(
    series: DataFrame, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Correlate every pair of series in a group that has at least `min_days` days in common."""

    def emit_pairs(tile: _Tile) -> Iterator[_Columns]:
        for pairs in tile.correlate(min_days):
            yield {
                "ticker_a": np.minimum(
                    tile.tickers[pairs.left], tile.tickers[pairs.right]
                ),
                "ticker_b": np.maximum(
                    tile.tickers[pairs.left], tile.tickers[pairs.right]
                ),
                "peer_group": np.full(len(pairs.left), tile.rows[0].peer_group, object),
                "common_days": pairs.common_days,
                "correlation": pairs.correlation,
            }

    id_ddl = "ticker_a string, ticker_b string, peer_group string"
    return _map_tiles(
        series,
        block_size,
        emit_pairs,
        f"{id_ddl}, common_days long, correlation double",
    )


def top_correlated_peers(
    series: DataFrame, min_days: int, top_k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Rank each ticker's `top_k` most correlated peers in its group, breaking ties by name."""

    def emit_top_k(tile: _Tile) -> Iterator[_Columns]:
        for pairs in tile.correlate(min_days):
            src = np.append(pairs.left, pairs.right)
            dst = np.append(pairs.right, pairs.left)
            correlation = np.tile(pairs.correlation.round(_TIE_DECIMALS), 2)
            # Rows within a block are sorted by ticker, and NaN correlations sort last.
            order = np.lexsort([dst, -correlation, src])
            local_rank = np.arange(len(order)) - np.searchsorted(src[order], src[order])
            top = order[(local_rank < top_k) & ~np.isnan(correlation[order])]
            id_cols = {"ticker": tile.tickers[src[top]], "peer": tile.tickers[dst[top]]}
            yield id_cols | {"correlation": correlation[top]}

    candidates = _map_tiles(
        series, block_size, emit_top_k, "ticker string, peer string, correlation double"
    )
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("correlation"), "peer")
    )
    return candidates.withColumn("peer_rank", rank).where(col("peer_rank") <= top_k)


def correlation_links(
    series: DataFrame, min_days: int, threshold: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Summarise the graph that links series with a correlation of at least `threshold`.

    Returns one row per tile and linked ticker: `link_count` is its degree within the tile, and
    `anchor` is the representative of its connected component there. This preserves degrees and
    connectivity without emitting a row for every pair in a clique of duplicate series.
    """

    def summarise_links(tile: _Tile) -> Iterator[_Columns]:
        labels = np.arange(len(tile.rows))
        degree = np.zeros(len(tile.rows), np.int64)
        for pairs in tile.correlate(min_days):
            meets_threshold = pairs.correlation >= threshold
            left = pairs.left[meets_threshold]
            right = pairs.right[meets_threshold]
            degree += np.bincount(np.append(left, right), minlength=len(degree))
            labels = _label_components(len(labels), labels[left], labels[right])[labels]
        linked = np.flatnonzero(degree)
        id_cols = {
            "ticker": tile.tickers[linked],
            "anchor": tile.tickers[labels[linked]],
        }
        yield id_cols | {"link_count": degree[linked]}

    return _map_tiles(
        series,
        block_size,
        summarise_links,
        "ticker string, anchor string, link_count long",
    )


def _map_tiles(
    series: DataFrame,
    block_size: int,
    tile_fn: Callable[["_Tile"], Iterator[_Columns]],
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to each tile, streaming through each partition to keep small groups cheap."""
    tile_key = ("peer_group", "low_block", "high_block")

    def concat_chunks(chunks: list[_Columns]) -> pd.DataFrame:
        return pd.DataFrame(
            {name: np.concatenate([c[name] for c in chunks]) for name in chunks[0]}
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        buffer, buffer_size = [], 0
        for _, tile_rows in groupby(rows, attrgetter(*tile_key)):
            for chunk in tile_fn(_Tile(list(tile_rows))):
                buffer.append(chunk)
                buffer_size += 1 + len(next(iter(chunk.values())))
                if buffer_size >= _ROWS_PER_BATCH:
                    yield concat_chunks(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield concat_chunks(buffer)

    weight = F.sum(greatest(size("days") / _USUAL_DAYS, lit(1)))
    block_counts = series.groupBy("peer_group").agg(
        ceil(weight / block_size).alias("blocks")
    )
    return (
        null_safe_join(series, block_counts, ["peer_group"])
        .withColumn("block", pmod(xxhash64("ticker"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("blocks", "partner")
        .repartition(shuffle_partitions(series.sparkSession), *tile_key)
        .sortWithinPartitions(*tile_key, "ticker")
        .mapInPandas(process_partition, schema)
    )


@dataclass
class _Pairs:
    """A batch of pairs as parallel arrays; `left` and `right` are row indices in the tile."""

    left: np.ndarray
    right: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray


class _Tile:
    """The series in two blocks of a group, or in one block paired with itself."""

    def __init__(self, rows: Sequence[tuple]) -> None:
        self.rows = rows
        self.tickers = np.array([row.ticker for row in rows], object)
        self._days = np.unique(np.concatenate([row.days for row in rows]))
        self._medians = [np.median(row.values) for row in rows]

    def correlate(self, min_days: int) -> Iterator[_Pairs]:
        """Yield each pair's correlation over its common days, in batches of bounded size."""
        low = self.rows[0].low_block
        high = self.rows[0].high_block
        diagonal_pairs = combinations_with_replacement(self._parts(low), 2)
        for left, right in (
            diagonal_pairs
            if low == high
            else product(self._parts(low), self._parts(high))
        ):
            values, mask = self._dense(np.append(left, right))
            pairs = _correlate(values, mask, len(left), left is right, min_days)
            yield _Pairs(
                left[pairs.left],
                right[pairs.right],
                pairs.common_days,
                pairs.correlation,
            )

    def _parts(self, block: int) -> list[np.ndarray]:
        row_indices = np.flatnonzero([row.block == block for row in self.rows])
        return np.array_split(row_indices, len(row_indices) // _SERIES_PER_PRODUCT + 1)

    def _dense(self, row_indices: np.ndarray) -> np.ndarray:
        """Build two series-by-day matrices: the median-centred values and a presence mask."""
        values, mask = matrices = np.zeros((2, len(row_indices), len(self._days)))
        for i, row_idx in enumerate(row_indices):
            columns = np.searchsorted(self._days, self.rows[row_idx].days)
            values[i, columns] = self.rows[row_idx].values - self._medians[row_idx]
            mask[i, columns] = 1.0
        return matrices


def _correlate(
    values: np.ndarray, mask: np.ndarray, split: int, is_diagonal: bool, min_days: int
) -> _Pairs:
    """Correlate the rows before `split` with the remaining rows, indexing each side from 0."""
    x = values[:split]
    mask_x = mask[:split]
    y = values[split:].T
    mask_y = mask[split:].T
    common_days = mask_x @ mask_y
    valid = common_days >= max(min_days, 1)
    if is_diagonal:
        valid = np.triu(valid, k=1)
    (left, right), n = np.nonzero(valid), common_days[valid]

    sum_x = (x @ mask_y)[valid]
    sum_y = (mask_x @ y)[valid]
    sum_sq_x = (x**2 @ mask_y)[valid]
    sum_sq_y = (mask_x @ y**2)[valid]
    s_xx = sum_sq_x - sum_x**2 / n
    s_yy = sum_sq_y - sum_y**2 / n
    s_xy = (x @ y)[valid] - sum_x * sum_y / n

    is_stable = (s_xx > _CANCELLATION_TOLERANCE * sum_sq_x) & (
        s_yy > _CANCELLATION_TOLERANCE * sum_sq_y
    )
    correlation = np.full(len(n), np.nan)
    correlation[is_stable] = s_xy[is_stable] / np.sqrt(
        s_xx[is_stable] * s_yy[is_stable]
    )
    for pair in np.flatnonzero(~is_stable & (sum_sq_x > 0) & (sum_sq_y > 0)):
        pair_rows = [left[pair], split + right[pair]]
        common_values = values[pair_rows][:, mask[pair_rows].all(axis=0)]
        if np.ptp(common_values, axis=1).all():
            correlation[pair] = np.corrcoef(common_values)[0, 1]
    return _Pairs(left, right, n.astype(np.int64), np.clip(correlation, -1.0, 1.0))


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels
