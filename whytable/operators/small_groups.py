"""Learn pattern tables for groups small enough that many fit in a single task.

Spark shuffles once to co-locate each group's rows. Every learning step is then vectorised across
the groups in a block, so adding a pattern needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from whytable.columns import get_nullable_schema
from whytable.functions.information import INFINITE_BITS, TIE_DECIMALS
from whytable.functions.patterns import nulls_last_sort_keys
from whytable.functions.sampling import hash_prefix, hash_to_uniform
from whytable.functions.sql_text import quote_identifiers
from whytable.functions.vectors import divergence, logistic2, surprisal
from whytable.operators.blocks import (
    PART,
    to_arrow_column,
    partition_and_sort_groups,
    map_blocks,
    split_block,
)
from whytable.operators.combiner import encode_groups
from whytable.operators.fitting import scale_groups
from whytable.operators.learning import Learner

# A group is small only if its rows have fewer than this many ancestors in total.
MAX_GROUP_ANCESTORS = 1_500_000

# Groups are learned in batches with roughly this many ancestors.
_ANCESTORS_PER_BATCH = 300_000

_STATISTICS_SCHEMA = (
    "support long, observation double, multiplier double, gain double, kl double"
)


def explain_small_groups(
    df: DataFrame, features: Sequence[str], by: Sequence[str], learner: Learner
) -> DataFrame:
    """Implement ``explain_groups`` for groups known to be within ``MAX_GROUP_ANCESTORS``."""
    columns = quote_identifiers([*by, *features, "p"])
    tiebreak_keys = ["id", *nulls_last_sort_keys(quote_identifiers(features))]
    draw_expr = (
        f"{hash_to_uniform(hash_prefix(str(learner.search.seed), 'id'))} AS _draw"
    )
    partitioned_df = partition_and_sort_groups(
        df.select("id", *columns), by, tiebreak_keys
    )
    key_fields = get_nullable_schema(df, by).add("pattern_id", "long")
    schema = StructType(
        [
            *key_fields,
            *get_nullable_schema(df, features),
            *StructType.fromDDL(_STATISTICS_SCHEMA),
        ]
    )

    def learn_block(block: pa.Table) -> Iterator[pa.Table]:
        block = pa.table(
            [to_arrow_column(c, c.type) for c in block.columns], block.column_names
        )
        for batch in split_block(block, _ANCESTORS_PER_BATCH >> len(features)):
            yield _GroupPatternTables(batch, features, by, learner).learned()

    return map_blocks(
        partitioned_df.selectExpr(*columns, PART, draw_expr),
        learn_block,
        schema,
        together=PART,
    )


class _GroupPatternTables:
    """Build pattern tables for a batch of complete groups whose rows are in tie-break order.

    Every pattern that matches a row of a group gets an integer ID. Its *shape* is the bit mask of
    the features it fixes, and ``_ancestors[shape, row]`` is the ID of the row's pattern of that shape.
    """

    def __init__(
        self,
        block: pa.Table,
        features: Sequence[str],
        by: Sequence[str],
        learner: Learner,
    ):
        self._block = block
        self._features = features
        self._by = by
        self._learner = learner
        self._p = block["p"].to_numpy()
        self._draws = block["_draw"].to_numpy()
        ranks = [
            pc.rank(block[name], tiebreaker="dense").to_numpy() for name in features
        ]
        self._ranks = np.array(ranks, dtype=np.int64)

        shape_encodings = [_factorise(encode_groups(block, by).values)]
        for feature_ranks in self._ranks:
            shape_encodings += [
                _factorise(codes * (len(block) + 1) + feature_ranks)
                for _, codes in shape_encodings
            ]
        example_rows, codes = zip(*shape_encodings)
        pattern_counts = np.array([len(row_indices) for row_indices in example_rows])
        self._ancestors = (
            np.array(codes) + (pattern_counts.cumsum() - pattern_counts)[:, None]
        )
        self._examples = np.concatenate(example_rows)
        self._shapes = np.repeat(np.arange(len(pattern_counts)), pattern_counts)
        self._groups = self._ancestors[0]
        self._support = np.bincount(self._ancestors.ravel())
        self._observed = self._mean(self._p)

        null_masks = sum(
            block[name].is_null().to_numpy() << i for i, name in enumerate(features)
        )
        self._unused = (self._shapes > 0) & (
            self._shapes & null_masks[self._examples] == 0
        )
        self._chosen = np.full((pattern_counts[0], learner.max_patterns + 1), -1)
        self._chosen[:, 0] = np.arange(pattern_counts[0])
        self._multipliers, self._gains, self._losses = np.zeros(
            (3, *self._chosen.shape)
        )

    def learned(self) -> pa.Table:
        """Learn every group's table and return one row per selected pattern."""
        q = self._fit(0)
        for position in range(1, self._learner.max_patterns + 1):
            self._extend(position, q)
            q = self._fit(position)
        used_mask = self._chosen >= 0
        pattern_ids = self._chosen[used_mask]
        example_rows = self._examples[pattern_ids]
        shapes = self._shapes[pattern_ids]
        columns = {name: self._block[name].take(example_rows) for name in self._by}
        for i, name in enumerate(self._features):
            columns[name] = self._block[name].take(
                pa.array(example_rows, mask=shapes >> i & 1 == 0)
            )
        statistics = {
            "pattern_id": np.nonzero(used_mask)[1],
            "support": self._support[pattern_ids],
            "observation": self._observed[pattern_ids],
            "multiplier": self._multipliers[used_mask],
            "gain": self._gains[used_mask],
            "kl": self._losses[used_mask],
        }
        return pa.table(columns | statistics)

    def _fit(self, position: int) -> np.ndarray:
        """Fit the patterns up to ``position``, record the losses and return per-row estimates."""
        pattern_ids = self._chosen[self._groups, : position + 1]
        row_indices = np.arange(len(pattern_ids))[:, None]
        match_mask = (
            self._ancestors[self._shapes[pattern_ids], row_indices] == pattern_ids
        )
        signatures = match_mask @ (1 << np.arange(position + 1))
        example_rows, segment_ids = _factorise(
            (self._groups << position + 1) + signatures
        )
        segment_groups = self._groups[example_rows]
        membership = match_mask[example_rows]
        counts = np.bincount(segment_ids)
        positives = np.bincount(segment_ids, self._p)
        multipliers = self._multipliers[:, : position + 1]
        stopping_criteria = self._learner.threshold, self._learner.max_steps
        multipliers[:] = scale_groups(
            segment_groups,
            membership,
            counts,
            positives,
            multipliers,
            *stopping_criteria,
        )
        q = logistic2((membership * multipliers[segment_groups]).sum(axis=1))
        losses = positives * surprisal(q) + (counts - positives) * surprisal(1 - q)
        self._losses[:, position] = np.bincount(segment_groups, losses)
        return q[segment_ids]

    def _extend(self, position: int, q: np.ndarray) -> None:
        """Add each group's best unused pattern that matches a sampled row, if there is one."""
        sampled_mask = np.zeros_like(self._unused)
        sampled_mask[self._ancestors[:, self._sample(q)]] = True
        pattern_ids = np.flatnonzero(sampled_mask & self._unused)
        observed = self._observed[pattern_ids]
        estimated = self._mean(q)[pattern_ids]
        gains = divergence(self._support[pattern_ids], observed, estimated)
        group_ids, best_indices = self._winners(pattern_ids, gains.round(TIE_DECIMALS))
        with np.errstate(divide="ignore", invalid="ignore"):
            log_ratios = np.log2(observed[best_indices]) - np.log2(
                estimated[best_indices]
            )
        self._unused[pattern_ids[best_indices]] = False
        self._chosen[group_ids, position] = pattern_ids[best_indices]
        self._gains[group_ids, position] = gains[best_indices]
        self._multipliers[group_ids, position] = np.nan_to_num(
            log_ratios, posinf=INFINITE_BITS, neginf=-INFINITE_BITS
        )

    def _sample(self, q: np.ndarray) -> np.ndarray:
        """Return the row indices of each group's residual sample. Rows with a null id sort first."""
        search = self._learner.search
        sort_keys = (
            np.abs(self._p - q)
            / (1 - self._draws)
            * (1 if search.prefer == "low" else -1)
        )
        order = np.lexsort(
            (np.where(np.isnan(sort_keys), -np.inf, sort_keys), self._groups)
        )
        group_ids = self._groups[order]
        return order[
            np.arange(len(order)) - np.searchsorted(group_ids, group_ids) < search.size
        ]

    def _winners(
        self, pattern_ids: np.ndarray, gains: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the group IDs and the index of each group's top pattern by ``gain_sort_keys``."""
        pattern_groups = self._groups[self._examples[pattern_ids]]
        max_gains = np.full(len(self._chosen), -np.inf)
        np.maximum.at(max_gains, pattern_groups, gains)
        tied_indices = np.flatnonzero(gains == max_gains[pattern_groups])
        fixed_mask = (
            self._shapes[pattern_ids[tied_indices]]
            >> np.arange(len(self._features))[:, None]
            & 1
        )
        feature_ranks = np.where(
            fixed_mask,
            self._ranks[:, self._examples[pattern_ids[tied_indices]]],
            len(self._p) + 1,
        )
        ranked_indices = tied_indices[
            np.lexsort(
                (
                    *feature_ranks[::-1],
                    fixed_mask.sum(axis=0),
                    pattern_groups[tied_indices],
                )
            )
        ]
        group_ids, first_indices = np.unique(
            pattern_groups[ranked_indices], return_index=True
        )
        return group_ids, ranked_indices[first_indices]

    def _mean(self, values: np.ndarray) -> np.ndarray:
        weights = np.tile(values, len(self._ancestors))
        return np.bincount(self._ancestors.ravel(), weights) / self._support


def _factorise(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first row index and each row's code, in ascending key order."""
    return np.unique(keys, return_index=True, return_inverse=True)[1:]
