"""Learn explanation tables by greedily adding the most informative pattern and refitting."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from whytable.columns import validate_features
from whytable.functions.sql_text import quote_identifier, quote_identifiers
from whytable.operators.fitting import MAX_STEPS, THRESHOLD, Fit, fit_table
from whytable.operators.inputs import feature_columns, is_binary, prepare_input
from whytable.operators.search import SampledSearch, Search
from whytable.operators.table import PatternTable
from whytable.operators.training import TrainingData

# Default maximum number of patterns to add, excluding the root.
MAX_PATTERNS = 9

_log = logging.getLogger(__name__)


class Explanation(NamedTuple):
    """A learned pattern table and a trace of the total loss ``kl`` after each pattern."""

    patterns: DataFrame
    trace: DataFrame


@dataclass(frozen=True)
class Learner:
    """Learns tables with a given search strategy, pattern limit and convergence settings."""

    search: Search = SampledSearch()
    max_patterns: int = MAX_PATTERNS
    threshold: float = THRESHOLD
    max_steps: int = MAX_STEPS

    def __post_init__(self) -> None:
        if self.max_patterns < 0 or not self.threshold > 0:
            raise ValueError(
                "max_patterns cannot be negative, and threshold must be positive"
            )

    def learn(
        self, df: DataFrame, features: Sequence[str], start: PatternTable | None = None
    ) -> PatternTable:
        """Learn a table from the root or ``start``. Cache ``df`` first if it is costly to compute."""
        with TrainingData(df, features) as data:
            return self.learn_all(data, start)[0]

    def learn_all(
        self, data: TrainingData, start: PatternTable | None = None
    ) -> list[PatternTable]:
        """Learn and return the final table for each run."""
        return deque(self.grow(data, start), maxlen=1).pop()

    def grow(
        self, data: TrainingData, start: PatternTable | None = None
    ) -> Iterator[list[PatternTable]]:
        """Yield every run's table after the initial fit and after each added pattern.

        If a run's search finds no new pattern, its table is carried forward.
        """
        start = PatternTable.root(data.fields) if start is None else start
        propose = self.search.proposer(data)
        fits = self.fit(data, [start] * data.runs)
        yield [fit.table for fit in fits]
        for _ in range(self.max_patterns):
            proposals = propose(fits)
            if not any(proposals):
                return
            tables = [
                fit.table.plus(proposal) if proposal else fit.table
                for fit, proposal in zip(fits, proposals)
            ]
            fits = self.fit(data, tables)
            yield [fit.table for fit in fits]

    def fit(self, data: TrainingData, tables: Sequence[PatternTable]) -> list[Fit]:
        """Fit each run's table and record the loss on its newly added pattern, if any."""
        fits = []
        for table, segments in zip(tables, data.segments(tables)):
            fit = fit_table(table, segments, self.threshold, self.max_steps)
            patterns = list(fit.table.patterns)
            if patterns and patterns[-1].kl is None:
                patterns[-1] = replace(patterns[-1], kl=fit.loss)
                _log.info("fitted %s", patterns[-1])
            fits.append(Fit(table.with_patterns(patterns), segments))
        return fits


def explain(
    df: DataFrame,
    target: str = "target",
    id_col: str = "id",
    features: Sequence[str] | None = None,
    learner: Learner = Learner(),
    strict: bool = False,
) -> Explanation:
    """Explain a binary target column with the root and a few patterns over the other columns.

    Raises ``ValueError`` if the input has no target column, no features or no valid rows.
    """
    prepared_df = prepare_input(df, target, id_col, features, strict=strict)
    return explain_prepared(prepared_df, target, learner)


def explain_prepared(df: DataFrame, target: str, learner: Learner) -> Explanation:
    """Run ``explain`` on ``prepare_input`` output. ``target`` is the outcome's original name."""
    table = learner.learn(df, [name for name in df.columns if name not in ("id", "p")])
    if not table.patterns[0].support:
        raise ValueError(f"no row has an id and a {target!r} of 0 or 1")
    patterns_df = table.to_frame(df.sparkSession)
    return Explanation(patterns_df, patterns_df.select("pattern_id", "kl"))


def explain_outcomes(
    df: DataFrame,
    outcomes: Sequence[str],
    id_col: str = "id",
    features: Sequence[str] | None = None,
    learner: Learner = Learner(),
) -> dict[str, PatternTable]:
    """Learn one table per outcome column. Outcome columns are not used as features."""
    features = features or feature_columns(df, id_col, *outcomes)
    validate_features(df, features)
    aliases = [f"_outcome{i}" for i in range(len(outcomes))]
    outcome_exprs = (
        f"if({is_binary(df, outcome)}, int({quote_identifier(outcome)}), NULL) AS {alias}"
        for outcome, alias in zip(outcomes, aliases)
    )
    prepared_df = df.selectExpr(
        f"{quote_identifier(id_col)} AS id",
        *quote_identifiers(features),
        *outcome_exprs,
    )
    with TrainingData(prepared_df.filter("id IS NOT NULL"), features, aliases) as data:
        return dict(zip(outcomes, learner.learn_all(data)))
