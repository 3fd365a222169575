"""SQL expressions on arrays of spans, which are structs with a ``start`` and an exclusive ``end``.

They avoid copying an array or a text once per element, so long texts with many spans stay cheap.
"""

from __future__ import annotations

_BLOCK_SIZE = 256


def let(body: str, **values: str) -> str:
    """Bind named values in ``body``, evaluating each once. A value may reference earlier ones."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_sums(numbers: str, indexes: str) -> str:
    """Return SQL for the inclusive prefix sum of ``numbers`` at each of ``indexes``."""

    def sum_range(array: str, first: str, last: str) -> str:
        return f"aggregate(sequence({first}, {last}), 0, (so_far, k) -> so_far + {array}[k])"

    block_sum = sum_range("terms", f"(b - 1) * {_BLOCK_SIZE}", f"b * {_BLOCK_SIZE} - 1")
    full_blocks_sum = sum_range("blocks", "0", f"int(n div {_BLOCK_SIZE})")
    remainder_sum = sum_range("terms", f"n - n % {_BLOCK_SIZE}", "n")
    return let(
        f"transform({indexes}, n -> {full_blocks_sum} + {remainder_sum})",
        terms=numbers,
        blocks=f"transform(sequence(0, int(size(terms) div {_BLOCK_SIZE})), b -> if(b = 0, 0, {block_sum}))",
    )


def merged(spans: str) -> str:
    """Return SQL that merges overlapping or adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted independently. A merged span ends wherever the next start is
    greater than the current end.
    """
    merged_starts = "filter(starts, (at, i) -> i = 0 OR at > ends[i - 1])"
    merged_ends = "filter(ends, (at, i) -> i = size(ends) - 1 OR at < starts[i + 1])"
    return let(
        f"zip_with({merged_starts}, {merged_ends}, (a, b) -> named_struct('start', a, 'end', b))",
        starts=f"sort_array({spans}.start)",
        ends=f"sort_array({spans}.end)",
    )


def gaps(spans: str, length: str) -> str:
    """Return SQL for the n + 1 gaps before, between and after n sorted, disjoint spans."""
    return (
        f"zip_with(concat(array(0), {spans}.end), concat({spans}.start, array({length})), "
        "(a, b) -> named_struct('start', a, 'end', b))"
    )
