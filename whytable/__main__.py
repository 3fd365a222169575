"""Explain a 0/1 column of CSV files, and save the table of patterns with its report."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from whytable.operators.fitting import THRESHOLD
from whytable.operators.learning import MAX_PATTERNS, Learner
from whytable.operators.sampling import DIRECTIONS, SAMPLE_SIZE
from whytable.operators.search import BeamSearch, ExhaustiveSearch, SampledSearch
from whytable.workflows import explain_file


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run ``explain_file`` and print the learned patterns."""
    parser = argparse.ArgumentParser(
        "whytable",
        description=__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add("path", help="a CSV file with a header, or a folder of them")
    add(
        "out_dir",
        help="where patterns_<target>.parquet and patterns.csv are overwritten",
    )
    add("--target", default="target", help="the 0/1 column to explain")
    add(
        "--patterns", type=int, default=MAX_PATTERNS, help="patterns to add to the root"
    )
    add(
        "--threshold",
        type=float,
        default=THRESHOLD,
        help="bits of misfit that end a fit",
    )
    add(
        "--search",
        choices=("sampled", "exhaustive", "beam"),
        default="sampled",
        help="strategy",
    )
    add(
        "--sample-size",
        type=int,
        default=SAMPLE_SIZE,
        help="rows that steer a sampled search",
    )
    add(
        "--prefer",
        choices=DIRECTIONS,
        default="low",
        help="residuals that the sample favours",
    )
    add("--seed", type=int, default=0, help="chooses the sample's draws")
    add(
        "--strict",
        action="store_true",
        help="fail on a row without an id or a 0/1 outcome",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("whytable").setLevel(logging.INFO)
    try:
        strategies = {
            "sampled": SampledSearch(args.sample_size, args.seed, args.prefer),
            "exhaustive": ExhaustiveSearch(),
            "beam": BeamSearch(),
        }
        learner = Learner(strategies[args.search], args.patterns, args.threshold)
        spark = SparkSession.builder.appName("whytable").getOrCreate()
        explanation = explain_file(
            spark, args.path, args.out_dir, args.target, learner, args.strict
        )
    except ValueError as error:
        parser.exit(2, f"whytable: {error}\n")
    explanation.patterns.orderBy("pattern_id").show(args.patterns + 1, truncate=False)


if __name__ == "__main__":
    main()
