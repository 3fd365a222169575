"""Training data, aggregated into cells and cached for repeated passes."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from whytable.cluster import persisted
from whytable.columns import COUNT_COLUMNS, RUN_COLUMN, get_nullable_schema
from whytable.functions.information import logistic2
from whytable.functions.sql_text import quote_identifiers
from whytable.operators.bitmap import Signature
from whytable.operators.blocks import persisted_for_passes
from whytable.operators.cells import Cells
from whytable.operators.relational import sum_by_key, aggregate
from whytable.operators.segments import Segments, decode_segments, load_segments_per_run
from whytable.operators.table import PatternTable


class TrainingData:
    """The input rows and aggregated cells shared by one or more training *runs*.

    All runs are trained together, so several tables take the same number of Spark jobs as one. Each
    run has a SQL expression in ``outcomes`` that is null for the rows it excludes. The cells are
    cached for the duration of the ``with`` block.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str], outcomes: Sequence[str] = ("p",)
    ):
        self.rows = df
        self.fields = get_nullable_schema(df, features)
        self.runs = len(outcomes)
        self._outcomes = list(outcomes)
        self._caches = ExitStack()

    def __enter__(self) -> TrainingData:
        agg_exprs = (
            f"{agg_func}({outcome}) AS _{name}{self._outcomes.index(outcome)}"
            for outcome in dict.fromkeys(self._outcomes)
            for agg_func, name in zip(("count", "sum"), COUNT_COLUMNS)
        )
        cells_df = aggregate(self.rows, self.fields.names, *agg_exprs)
        self._cells = self._caches.enter_context(persisted_for_passes(cells_df))
        return self

    def __exit__(self, *_) -> None:
        self._caches.close()

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache an additional DataFrame until the ``with`` block exits."""
        return self._caches.enter_context(persisted(df))

    def count_cells(self) -> int:
        """Count the distinct combinations of feature values."""
        return self._cells.count()

    def per_run(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per run that uses it, with ``RUN_COLUMN`` and the run's ``p``."""
        other_columns = quote_identifiers(name for name in df.columns if name != "p")
        explode_expr = (
            f"posexplode(array({', '.join(self._outcomes)})) AS ({RUN_COLUMN}, p)"
        )
        return df.selectExpr(*other_columns, explode_expr).filter("p IS NOT NULL")

    def scored_cells(
        self, tables: Sequence[PatternTable], only: int | None = None
    ) -> Cells:
        """Score each run's cells with that run's table. Pass ``only`` to select a single run."""
        signature, tagged_df = self._tagged_cells(tables)
        if only is not None:
            tagged_df = tagged_df.filter(f"{RUN_COLUMN} = {only}")
        q = logistic2(signature.log_odds([table.multipliers for table in tables]))
        features = self.fields.names
        scored_df = tagged_df.selectExpr(
            RUN_COLUMN,
            *quote_identifiers(features),
            *COUNT_COLUMNS,
            f"support * {q} AS sum_q",
        )
        return Cells.of(scored_df, features, by=[RUN_COLUMN])

    def count_segments(self, tables: Sequence[PatternTable]) -> DataFrame:
        """Compute segment counts for every run's table in a single aggregation over the cells."""
        signature, tagged_df = self._tagged_cells(tables)
        counts_df = sum_by_key(
            tagged_df, [RUN_COLUMN, *signature.columns], COUNT_COLUMNS
        )
        return decode_segments(counts_df, signature, [RUN_COLUMN])

    def segments(self, tables: Sequence[PatternTable]) -> list[Segments]:
        """Load the result of ``count_segments`` as one ``Segments`` per run for fitting."""
        return load_segments_per_run(self.count_segments(tables), tables)

    def _tagged_cells(
        self, tables: Sequence[PatternTable]
    ) -> tuple[Signature, DataFrame]:
        """Return the signature and each run's cells, tagged with that run's matching patterns."""
        run_structs = ", ".join(
            f"struct({run} AS {RUN_COLUMN}, _support{i} AS support, _sum_p{i} AS sum_p)"
            for run, i in enumerate(map(self._outcomes.index, self._outcomes))
        )
        cells_df = self._cells.selectExpr(
            *quote_identifiers(self.fields.names), f"inline(array({run_structs}))"
        )
        signature = Signature(
            self.fields, [table.values for table in tables], RUN_COLUMN
        )
        return signature, signature.tag(cells_df.filter("support > 0"))
