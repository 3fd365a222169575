"""Hash-based sampling. Values depend only on the seed and row id, so retries are deterministic."""

HASH_DIGITS = 8
HASH_RANGE = 16**HASH_DIGITS


def hash_prefix(seed: str, row_id: str) -> str:
    """Return the MD5 hex prefix of ``<seed>:<id>``. Its string order matches its numeric order."""
    return (
        f"substr(md5(concat(string({seed}), ':', string({row_id}))), 1, {HASH_DIGITS})"
    )


def hash_to_uniform(hex_prefix: str) -> str:
    """Map a ``hash_prefix`` result to a uniform value in [0, 1)."""
    return f"(bigint(conv({hex_prefix}, 16, 10)) / {HASH_RANGE}D)"


def sample_key(p: str, q: str, u: str) -> str:
    """Return a row's absolute residual divided by ``1 - u``, where ``u`` is uniform in [0, 1)."""
    return f"(abs(({p}) - ({q})) / (1D - ({u})))"
