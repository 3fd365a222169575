"""Information-theoretic measures for the model. Logarithms are base 2, so every loss is in bits.

``p`` is an observed rate (or a 0/1 outcome) and ``q`` the model's estimate of it.
"""

# Substitute for an infinite logarithm, so that losses and multipliers stay finite.
INFINITE_BITS = 9.0

# Gains and fit errors that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 6

# Gains within this margin may tie after rounding.
TIE_MARGIN = 1e-5

_INFINITE_BITS_SQL = f"{INFINITE_BITS}D"


def logistic2(log_odds: str) -> str:
    """Convert base-2 log-odds to a probability. Extreme values give 0 or 1, never NaN."""
    return f"(1D / (1D + pow(2D, -({log_odds}))))"


def divergence(n: str, p: str, q: str) -> str:
    """Return the total KL divergence over ``n`` rows with observed rate ``p`` and estimate ``q``.

    This is the *fit error* of a pattern in the table and the *gain* of a candidate pattern.
    """
    p, q = f"({p})", f"({q})"
    is_opposite = f"{p} = 0 AND {q} = 1 OR {p} = 1 AND {q} = 0"
    kl = f"{_weighted_log_ratio(p, q)} + {_weighted_log_ratio(f'(1D - {p})', f'(1D - {q})')}"
    return f"(({n}) * if({is_opposite}, 1D, {kl}))"


def rescale_multiplier(multiplier: str, p: str, q: str) -> str:
    """Adjust a multiplier by the difference between the observed and estimated log-odds."""
    p, q = f"({p})", f"({q})"
    return (
        f"(({multiplier}) + CASE WHEN {p} = {q} THEN 0D"
        f" WHEN {p} IN (0, 1) OR {q} IN (0, 1) THEN signum({p} - {q}) * {_INFINITE_BITS_SQL}"
        f" ELSE {logit2(p)} - {logit2(q)} END)"
    )


def initial_multiplier(p: str, q: str) -> str:
    """Return the initial multiplier for a new pattern, ``log2(p / q)``."""
    p, q = f"({p})", f"({q})"
    return f"coalesce(log2({p}) - log2({q}), signum({p} - {q}) * {_INFINITE_BITS_SQL})"


def logit2(p: str) -> str:
    """Return the base-2 log-odds of a probability strictly between 0 and 1."""
    return f"(log2({p}) - log2(1D - ({p})))"


def row_log_loss(p: str, q: str) -> str:
    """Return a row's log loss, or ``INFINITE_BITS`` for a zero-probability or invalid outcome."""
    return _surprisal(f"CASE {p} WHEN 1 THEN {q} WHEN 0 THEN 1D - ({q}) END")


def group_log_loss(n: str, positives: str, q: str) -> str:
    """Return the total log loss of ``n`` rows that share the estimate ``q``."""
    return f"(({positives}) * {_surprisal(q)} + (({n}) - ({positives})) * {_surprisal(f'1D - ({q})')})"


def entropy_bits(n: str, positives: str) -> str:
    """Return the total entropy of ``n`` rows, i.e. their log loss at the observed positive rate."""
    return group_log_loss(n, positives, f"try_divide({positives}, {n})")


def descending_sort_key(measure: str, decimals: int = TIE_DECIMALS) -> str:
    """Return an ascending sort key with the largest measure first, rounded so close values tie."""
    return f"-rint(({measure}) * 1e{decimals}D)"


def _surprisal(probability: str) -> str:
    # Spark returns null for the logarithm of zero.
    return f"coalesce(0D - log2({probability}), {_INFINITE_BITS_SQL})"


def _weighted_log_ratio(a: str, b: str) -> str:
    # Use ln: Spark computes two natural logarithms per log2, and this runs once per candidate.
    return f"{a} * coalesce((ln({a}) - ln({b})) / ln(2), {_INFINITE_BITS_SQL})"
