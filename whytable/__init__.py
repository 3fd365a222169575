"""Explanation tables on Spark: a few interpretable patterns that explain a binary outcome."""

import sys

from pyspark import cloudpickle

from whytable.operators.candidates import (
    correct_counts,
    lca_patterns,
    rollup_candidates,
    score_candidates,
    top_candidates,
)
from whytable.operators.editing import (
    append_pattern,
    apply_update,
    exclude_known,
    root_pattern,
)
from whytable.operators.fitting import NotConverged, kl_trace
from whytable.operators.group_fitting import fit_multipliers, fit_multipliers_per_group
from whytable.operators.group_learning import explain_groups
from whytable.operators.inputs import feature_columns, prepare_input
from whytable.operators.lattice import expand_ancestors
from whytable.operators.learning import Explanation, Learner, explain, explain_outcomes
from whytable.operators.matching import match_patterns
from whytable.operators.outcomes import derive_outcome
from whytable.operators.sampling import residual_sample
from whytable.operators.scoring import (
    estimate,
    pattern_stats,
    scaling_step,
    scored_cells,
    total_kl,
)
from whytable.operators.search import (
    BeamSearch,
    ExhaustiveSearch,
    SampledSearch,
    propose_pattern,
)
from whytable.operators.significance import pattern_significance
from whytable.sources.csv_files import scan_csv
from whytable.sources.pattern_store import export_csv, load_patterns, save_patterns
from whytable.workflows import explain_file, learn_resumably

__all__ = [
    "BeamSearch",
    "ExhaustiveSearch",
    "Explanation",
    "Learner",
    "NotConverged",
    "SampledSearch",
    "append_pattern",
    "apply_update",
    "correct_counts",
    "derive_outcome",
    "estimate",
    "exclude_known",
    "expand_ancestors",
    "explain",
    "explain_file",
    "explain_groups",
    "explain_outcomes",
    "export_csv",
    "feature_columns",
    "fit_multipliers",
    "fit_multipliers_per_group",
    "kl_trace",
    "lca_patterns",
    "learn_resumably",
    "load_patterns",
    "match_patterns",
    "pattern_significance",
    "pattern_stats",
    "propose_pattern",
    "residual_sample",
    "rollup_candidates",
    "root_pattern",
    "save_patterns",
    "scaling_step",
    "scan_csv",
    "score_candidates",
    "scored_cells",
    "top_candidates",
    "total_kl",
]

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
