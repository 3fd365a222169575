"""Quality rules based on the fraction of a text covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from whytable.llm.arrays import binary_array, lengths_to_offsets
from whytable.llm.corpus import with_text_metrics
from whytable.llm.words import WordSpans

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must meet to be kept.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated windows of ``window`` words. Shares are fractions of the characters in words.
    N-gram coverage includes the first occurrence, and normal prose repeats short phrases, so the
    thresholds decrease as n grows.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.7, 5: 0.5, 8: 0.4, 12: 0.35}
    )
    max_line_share: float = 0.3
    max_symbols_per_word: float = 0.25


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Compute repetition metrics for ``text`` and flag violations, in one pass without a shuffle.

    Adds these columns, overwriting any with the same names:

    - ``n_words``, ``word_chars``: counts of words, split on ASCII whitespace, and their characters.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_dup_lines``, ``dup_line_chars``: non-blank lines that duplicate an earlier line, and the
      characters in their words.
    - ``n_repeat_words``: words in repeated windows, including the first occurrence.
    - ``dup_<n>gram_chars``: characters of the words in repeated n-grams, for each configured n.
    - ``base_failed``, ``kept``: whether a base rule failed, and whether all rules passed.
    - ``rejected_by``: the first failed rule, or null.

    A null text is treated as empty: all counts are 0 and it is too short. Thresholds are
    inclusive. Long texts are not truncated. Other columns and duplicate rows pass through.
    """
    rules = rules or RepetitionRules()
    thresholds = {
        f"dup_{n}gram_chars": threshold
        for n, threshold in sorted(rules.max_ngram_shares.items())
    }
    docs_with_metrics = with_text_metrics(
        docs,
        partial(
            _compute_repetition_metrics,
            window=rules.window,
            lengths=tuple(rules.max_ngram_shares),
        ),
        ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, *thresholds)),
    )
    thresholds |= {"dup_line_chars": rules.max_line_share}
    base_failure_exprs = {
        "n_words": f"n_words < {rules.min_words}",
        "n_repeat_words": f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
    }
    failure_exprs = base_failure_exprs | {
        name: f"{name} > {threshold} * word_chars"
        for name, threshold in thresholds.items()
    }
    failure_exprs["n_symbols"] = f"n_symbols > {rules.max_symbols_per_word} * n_words"
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in failure_exprs.items()
    )
    return docs_with_metrics.withColumns(
        {
            "base_failed": expr(" OR ".join(base_failure_exprs.values())),
            "kept": expr(f"NOT ({' OR '.join(failure_exprs.values())})"),
            "rejected_by": expr(f"CASE {cases} END"),
        }
    )


def _compute_repetition_metrics(
    texts: pa.Array, window: int, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    words = WordSpans.of(texts)
    char_offsets = lengths_to_offsets(words.code_points())
    symbol_positions = np.flatnonzero(_IS_SYMBOL.take(words.data))
    starts, ends = _find_duplicate_lines(words)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.first]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.offsets)),
        "n_dup_lines": words.per_text(starts),
        "dup_line_chars": words.per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        ),
    }
    for n, starts in words.repeated_ngrams({window, *lengths}):
        # Truncate each n-gram at the start of the next to avoid double-counting overlaps.
        ends = starts + n
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        covered_chars = char_offsets[ends] - char_offsets[starts]
        metrics[f"dup_{n}gram_chars"] = words.per_text(starts, covered_chars)
        if n == window:
            metrics["n_repeat_words"] = words.per_text(starts, ends - starts)
    return metrics


def _find_duplicate_lines(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    boundaries = np.sort(np.concatenate([words.offsets, newlines, newlines + 1]))
    content_ids = (
        binary_array(words.data, boundaries).dictionary_encode().indices.to_numpy()
    )
    word_offsets = np.searchsorted(words.starts, boundaries)
    lines = np.flatnonzero(np.diff(word_offsets))
    keys = words.text_of[word_offsets[lines]] * len(boundaries) + content_ids[lines]
    duplicate_lines = lines[pd.Series(keys).duplicated().to_numpy()]
    return word_offsets[duplicate_lines], word_offsets[duplicate_lines + 1]
