"""Sampled search for wide data, where a sample has too many ancestors to enumerate.

Each cell is compared with each probe (sampled row), and Spark aggregates the pairs by their common
ancestor, encoded as a bitmask of the matching features. A pattern's measures are then the sum over
all supersets of its mask. Each task computes those sums for one probe in a fixed-size array and
emits only its top k masks. Spark expands features beyond ``DENSE_FEATURES`` into additional tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from whytable.cluster import get_cpu_bound_partition_count
from whytable.columns import MEASURE_COLUMNS
from whytable.functions.information import TIE_DECIMALS, TIE_MARGIN
from whytable.functions.patterns import same_pattern
from whytable.functions.sql_text import array_literal, combine, quote_identifiers
from whytable.functions.vectors import divergence
from whytable.operators.cells import Cells
from whytable.operators.relational import sum_by_key, aggregate

# Limits each task's array to 2^20 entries of 24 bytes.
DENSE_FEATURES = 20


def find_top_ancestors(cells: Cells, probes: Sequence[tuple], k: int) -> DataFrame:
    """Return the top ``k`` ancestors of each probe (a tuple of cell keys) with their measures."""
    group_keys = quote_identifiers(cells.by)
    features = quote_identifiers(cells.features)
    dense_bits = min(len(features), DENSE_FEATURES)
    # The first feature is the most significant bit, so ties are broken by the larger mask.
    bit_positions = {name: len(features) - 1 - i for i, name in enumerate(features)}
    probes_sql = array_literal(
        dict.fromkeys(probes), StructType([*cells.by_fields, *cells.fields])
    )
    pairs_df = cells.frame.selectExpr(
        "*", f"posexplode({probes_sql}) AS (_number, _probe)"
    )
    if group_keys:
        pairs_df = pairs_df.filter(
            same_pattern(group_keys, [f"_probe.{name}" for name in group_keys])
        )
    mask_expr = combine(
        "|",
        (f"if({f} = _probe.{f}, {1 << bit}L, 0L)" for f, bit in bit_positions.items()),
    )
    mask_totals_df = sum_by_key(
        pairs_df.selectExpr("*", f"{mask_expr} AS _mask"),
        ["_number", "_mask"],
        MEASURE_COLUMNS,
    )

    def select_top_masks(masks: pa.Table) -> pa.Table:
        dense_masks = masks["_mask"].to_numpy() & (1 << dense_bits) - 1
        sums = [
            _sum_over_supersets(np.bincount(dense_masks, masks[name], 1 << dense_bits))
            for name in MEASURE_COLUMNS
        ]
        top_masks = _top_k_masks(*sums, k)
        keys = [
            np.full(len(top_masks), masks["_number"][0].as_py()),
            masks["_outer"][0].as_py() | top_masks,
        ]
        support, sum_p, sum_q = (values[top_masks] for values in sums)
        columns = [*keys, support.astype(np.int64), sum_p.astype(np.int64), sum_q]
        return pa.table(columns, ["_number", "_mask", *MEASURE_COLUMNS])

    ancestors_df = (
        mask_totals_df.selectExpr(
            "*", f"explode(sequence(0L, _mask, {1 << dense_bits}L)) AS _outer"
        )
        .filter("_outer & ~_mask = 0")
        .repartition(get_cpu_bound_partition_count(cells.spark), "_number", "_outer")
        .groupBy("_number", "_outer")
        .applyInArrow(
            select_top_masks,
            "_number long, _mask long, support long, sum_p long, sum_q double",
        )
        .selectExpr("*", f"{probes_sql}[int(_number)] AS _probe")
        .selectExpr(
            *(f"_probe.{name}" for name in group_keys),
            *(
                f"if(getbit(_mask, {bit}) = 1, _probe.{f}, NULL) AS {f}"
                for f, bit in bit_positions.items()
            ),
            *MEASURE_COLUMNS,
        )
    )
    return aggregate(
        ancestors_df,
        cells.keys,
        *(f"max({name}) AS {name}" for name in MEASURE_COLUMNS),
    )


def _sum_over_supersets(values: np.ndarray) -> np.ndarray:
    """Compute the sum over all supersets of each mask, one bit at a time.

    The high and low index bits are swapped midway so that all additions use long contiguous slices.
    """
    num_bits = len(values).bit_length() - 1
    for high_bits in (num_bits // 2, num_bits - num_bits // 2):
        for bit in range(high_bits):
            halves = values.reshape(1 << bit, 2, -1)
            halves[:, 0] += halves[:, 1]
        values = values.reshape(1 << high_bits, -1).T.flatten()
    return values


def _top_k_masks(
    support: np.ndarray, sum_p: np.ndarray, sum_q: np.ndarray, k: int
) -> np.ndarray:
    """Return the top ``k`` masks by gain, using a chi-square upper bound to skip most logarithms."""

    def compute_gains(masks: np.ndarray) -> np.ndarray:
        n = support[masks]
        return divergence(n, sum_p[masks] / n, sum_q[masks] / n)

    constant_counts = np.bitwise_count(np.arange(len(support)))
    short_pattern_gains = np.sort(
        compute_gains(np.flatnonzero((constant_counts <= 3) & (support > 0)))
    )
    min_gain = (
        short_pattern_gains[-k] if len(short_pattern_gains) >= k else 0
    ) - TIE_MARGIN
    is_candidate = support * (sum_p - sum_q) ** 2 >= min_gain * np.log(2) * sum_q * (
        support - sum_q
    )
    masks = np.flatnonzero(is_candidate & (support > 0))
    return masks[
        np.lexsort(
            (-masks, constant_counts[masks], -compute_gains(masks).round(TIE_DECIMALS))
        )[:k]
    ]
