"""Additive model with one weight per feature value and no feature interactions.

This is ridge logistic regression. The objective is the log loss in bits plus half the sum of
squared weights, excluding the intercept.

It is minimised with vector-free L-BFGS (Chen, Wang and Zhou, 2014). The weights, gradient and
update history are columns of a table with one row per code, which is rewritten at each iteration.
Only the few inner products between those columns are collected to the driver.

The cells (outcome counts per feature combination) are packed once into *tiles* of bounded size,
which stay cached on the executors. Each iteration joins every tile to the weights of its codes and
produces one row of partial sums per tile and code.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from whytable.cluster import persisted
from whytable.columns import COUNT_COLUMNS, get_nullable_schema
from whytable.functions.sql_text import array_literal
from whytable.functions.vectors import logistic2, surprisal
from whytable.operators import blocks
from whytable.operators.relational import (
    sum_by_key,
    aggregate,
    count_outcomes,
    feature_name,
    null_safe_join,
    sort_by_cardinality,
    value_array,
)
from whytable.sources.workspace import Workspace, materialise

# Use a broadcast join for the weights up to this many codes, and a shuffle join above it.
MAX_BROADCAST_CODES = 200_000

# Number of recent steps used to estimate the curvature.
_LBFGS_HISTORY_SIZE = 8

_KEY_COLUMNS = ["_feature", "_code"]
_SUM_COLUMNS = ["_loss", "_slope", "_curvature"]
_PENALTY_MASK_EXPR = "int(_code IS NOT NULL)"

# Basis vectors: the gradient, recent weight updates and the corresponding gradient differences.
# They are preconditioned with the Hessian diagonal so rare and common codes converge at similar rates.
_BASIS_EXPR = (
    "array(_gradient / _scale) || transform(_moves, move -> move * _scale)"
    " || transform(_changes, change -> change / _scale)"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _LbfgsState:
    """A weights table, its objective value and the inner products of its ``_BASIS_EXPR`` vectors."""

    table: DataFrame
    objective: float
    products: np.ndarray


def fit_additive_model(
    df: DataFrame, features: Sequence[str], tolerance: float = 1e-4
) -> DataFrame:
    """Fit the model and return ``support`` and ``multiplier`` for each ``feature`` and ``code``.

    The intercept is reported as feature ``all``. Fitting stops when the estimated remaining
    improvement, relative to the objective, is well below ``tolerance``.
    """
    with Workspace(df.sparkSession) as workspace:
        tiles_df = _tiles(df, features, workspace)
        tile_codes_df = workspace.store(
            tiles_df.selectExpr("_tile", "posexplode(_keys) AS (_slot, _key)")
            .select("_tile", "_slot", "_key.*")
            .filter(f"_code IS NOT NULL OR _feature = {len(features)}")
        )
        with persisted(
            tiles_df.drop("_keys").repartition(max(tiles_df.count(), 1), "_tile")
        ) as cached_df:
            problem = _Objective(cached_df, tile_codes_df, len(features), workspace)
            state = problem.start()
            while state.products[0, 0] > tolerance * (state.objective + 1000) / 30:
                state = problem.descend(state)
                _log.info("the objective is %s bits", state.objective)
        feature_expr = f"{feature_name([*features, 'all'])} AS feature"
        return materialise(
            state.table.selectExpr(
                feature_expr, "_code AS code", "support", "multiplier"
            )
        )


class _Objective:
    """The objective over a set of tiles. The intercept is a final feature with one null code."""

    def __init__(
        self,
        tiles_df: DataFrame,
        tile_codes_df: DataFrame,
        n_features: int,
        workspace: Workspace,
    ):
        self._tiles = tiles_df
        self._members = tile_codes_df
        self._work = workspace
        # count() materialises the cache; until then Spark does not know the tiles' partitioning.
        self._partitions = max(tiles_df.count(), 1)
        empty_intercept_df = tiles_df.sparkSession.range(1).selectExpr(
            str(n_features), "NULL", "0", "0"
        )
        counts_df = tile_codes_df.select(*_KEY_COLUMNS, *COUNT_COLUMNS).union(
            empty_intercept_df
        )
        self._codes = workspace.store(
            sum_by_key(counts_df, _KEY_COLUMNS, COUNT_COLUMNS)
        )
        self._few_codes = self._codes.count() <= MAX_BROADCAST_CODES

    def start(self) -> _LbfgsState:
        """Initialise the intercept from the base rate and all other weights to zero."""
        intercept_expr = "log2((sum_p + 0.01D) / (support - sum_p + 0.01D))"
        weights_df = self._codes.selectExpr(
            "*", f"if(_code IS NULL, {intercept_expr}, 0D) AS multiplier"
        )
        return self._evaluate(weights_df, "array_repeat(0D, 0)", "array_repeat(0D, 0)")

    def descend(self, state: _LbfgsState) -> _LbfgsState:
        """Take one L-BFGS step, using backtracking line search with the Armijo condition."""
        coefficients = _compute_search_direction(state.products)
        while True:
            terms_expr = f"zip_with({_BASIS_EXPR}, {array_literal(coefficients, DoubleType())}, (a, b) -> a * b)"
            step_expr = f"aggregate({terms_expr}, 0D, (total, term) -> total + term) / _scale AS _move"
            updated_df = state.table.selectExpr(
                "*", step_expr, "_gradient AS _before"
            ).selectExpr(
                "* EXCEPT (multiplier, _gradient)", "multiplier + _move AS multiplier"
            )
            trial = self._evaluate(
                updated_df,
                "array(_move) || _moves",
                "array(_gradient - _before) || _changes",
            )
            if trial.objective <= state.objective + 1e-4 * (
                state.products[0] @ coefficients
            ):
                self._work.release(state.table)
                return trial
            self._work.release(trial.table)
            coefficients = coefficients / 2

    def _evaluate(
        self, weights_df: DataFrame, steps_expr: str, grad_diffs_expr: str
    ) -> _LbfgsState:
        """Evaluate the objective and gradient at ``multiplier`` in one pass over the tiles."""
        sums_df = sum_by_key(
            self._sums_per_tile(weights_df.select(*_KEY_COLUMNS, "multiplier")),
            _KEY_COLUMNS,
            _SUM_COLUMNS,
        )
        state_df = self._work.store(
            null_safe_join(weights_df, sums_df, _KEY_COLUMNS, "left").selectExpr(
                *_KEY_COLUMNS,
                "support",
                "multiplier",
                "if(_code IS NULL, coalesce(_loss, 0), multiplier * multiplier / 2) AS _cost",
                f"coalesce(_slope, 0) + {_PENALTY_MASK_EXPR} * multiplier AS _gradient",
                f"sqrt(coalesce(_curvature, 0) + greatest({_PENALTY_MASK_EXPR}, 1e-9D)) AS _scale",
                f"slice({steps_expr}, 1, {_LBFGS_HISTORY_SIZE}) AS _moves",
                f"slice({grad_diffs_expr}, 1, {_LBFGS_HISTORY_SIZE}) AS _changes",
            )
        )
        basis_df = state_df.selectExpr("_cost", f"{_BASIS_EXPR} AS _basis")
        partials_df = basis_df.mapInArrow(
            _compute_inner_products, "pos long, col double"
        )
        summed_rows = sorted(aggregate(partials_df, ["pos"], "sum(col)").collect())
        objective, *products = (total for _, total in summed_rows)
        return _LbfgsState(
            state_df, objective, np.reshape(products, (math.isqrt(len(products)), -1))
        )

    def _sums_per_tile(self, weights_df: DataFrame) -> DataFrame:
        weights_df = weights_df.hint("broadcast") if self._few_codes else weights_df
        joined_df = null_safe_join(
            self._members.drop(*COUNT_COLUMNS), weights_df, _KEY_COLUMNS, "inner"
        )
        tile_weights_df = aggregate(
            joined_df.repartition(self._partitions, "_tile"),
            ["_tile"],
            "collect_list(struct(_slot, _feature, _code, multiplier)) AS _weights",
        )
        schema = get_nullable_schema(weights_df, _KEY_COLUMNS)
        for name in _SUM_COLUMNS:
            schema.add(name, "double")
        return self._tiles.join(
            tile_weights_df.hint("shuffle_hash"), "_tile"
        ).mapInArrow(_compute_partial_sums, schema)


def _tiles(df: DataFrame, features: Sequence[str], workspace: Workspace) -> DataFrame:
    """Pack the cells into one row per ``_tile``, range-partitioned so tiles share few codes."""
    code_columns = [f"_code{i}" for i in range(len(features) + 1)]
    counts_df = count_outcomes(df, features)
    encoded_df = counts_df.selectExpr(
        f"{value_array(df, features)} AS _codes", *COUNT_COLUMNS
    )
    code_exprs = (f"get(_codes, {i}) AS {name}" for i, name in enumerate(code_columns))
    cells = workspace.store(encoded_df.selectExpr(*code_exprs, *COUNT_COLUMNS))
    n_partitions = cells.count() // blocks.BLOCK_ROWS + 1
    partitioned_df = cells.repartitionByRange(
        n_partitions, *sort_by_cardinality(cells, code_columns)
    )
    key_type = (
        StructType().add("_feature", "integer").add("_code", cells.schema[0].dataType)
    )
    schema = StructType().add(
        "_keys", ArrayType(key_type.add("support", "long").add("sum_p", "long"))
    )
    schema.add("_slots", "binary").add("_counts", "binary")
    packed_df = blocks.map_blocks(partitioned_df, _pack, schema)
    tiles_df = packed_df.selectExpr("*", "monotonically_increasing_id() AS _tile")
    return workspace.store(tiles_df, replacing=cells)


def _pack(cells: pa.Table) -> Iterator[pa.Table]:
    """Dictionary-encode cells as a tile: ``_keys``, indices into them (``_slots``) and ``_counts``."""
    counts = np.array(
        [cells[name].to_numpy() for name in COUNT_COLUMNS], dtype=np.int64
    )
    keys, slots = [], []
    for feature, column in enumerate(cells.columns[: -len(COUNT_COLUMNS)]):
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        indices, codes = encoded.indices.to_numpy(), encoded.dictionary
        totals = (
            np.bincount(indices, cell_counts).astype(np.int64) for cell_counts in counts
        )
        slots.append(indices + sum(map(len, keys)))
        fields = [np.full(len(codes), feature, dtype=np.int32), codes, *totals]
        keys.append(pa.StructArray.from_arrays(fields, [*_KEY_COLUMNS, *COUNT_COLUMNS]))
    keys_array = pa.ListArray.from_arrays(
        [0, sum(map(len, keys))], pa.concat_arrays(keys)
    )
    packed_slots = np.array(slots, dtype=np.int32).tobytes()
    yield pa.table(
        {"_keys": keys_array, "_slots": [packed_slots], "_counts": [counts.tobytes()]}
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute ``_SUM_COLUMNS`` for each code in a tile's ``_weights``, over cells with that code."""
    for batch in batches:
        for packed_slots, counts, tile_weights in zip(
            batch["_slots"], batch["_counts"], batch["_weights"]
        ):
            support, positives = np.frombuffer(counts.as_py(), np.int64).reshape(
                len(COUNT_COLUMNS), -1
            )
            slots = (
                np.frombuffer(packed_slots.as_py(), np.int32)
                .reshape(-1, len(support))
                .astype(int)
            )
            weight_slots, features, codes, multipliers = tile_weights.values.flatten()
            weight_slots, weights = weight_slots.to_numpy(), np.zeros(slots.max() + 1)
            weights[weight_slots] = multipliers.to_numpy()
            q = logistic2(sum(weights[feature_slots] for feature_slots in slots))
            loss = positives * surprisal(q) + (support - positives) * surprisal(1 - q)
            sums = (
                sum(
                    np.bincount(feature_slots, term, len(weights))
                    for feature_slots in slots
                )[weight_slots]
                for term in (
                    loss,
                    support * q - positives,
                    math.log(2) * support * q * (1 - q),
                )
            )
            yield pa.record_batch(
                [features, codes, *sums], [*_KEY_COLUMNS, *_SUM_COLUMNS]
            )


def _compute_inner_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial objective, followed by its partial basis inner products."""
    for batch in filter(len, batches):
        basis = batch["_basis"].flatten().to_numpy().reshape(len(batch), -1)
        totals = np.append(batch["_cost"].to_numpy().sum(), basis.T @ basis)
        yield pa.record_batch({"pos": np.arange(len(totals)), "col": totals})


def _compute_search_direction(products: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on the basis coefficients. History is newest first."""
    history_size = len(products) // 2
    pairs = [(1 + i, 1 + history_size + i) for i in range(history_size)]
    coefficients = -np.eye(len(products))[0]
    alphas = []
    for s_idx, y_idx in pairs:
        alphas.append(products[s_idx] @ coefficients / products[s_idx, y_idx])
        coefficients[y_idx] -= alphas[-1]
    for s_idx, y_idx in reversed(pairs):
        coefficients[s_idx] += (
            alphas.pop() - products[y_idx] @ coefficients / products[s_idx, y_idx]
        )
    return coefficients
