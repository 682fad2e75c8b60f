"""Row-wise statistics across columns, and prefix scans over arrays."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

MIN_BLOCK_SIZE = 32


def row_min(values: Sequence[str]) -> str:
    """Return the smallest non-null value."""
    return f"least({', '.join(values)}, NULL)"


def row_max(values: Sequence[str]) -> str:
    """Return the largest non-null value."""
    return f"greatest({', '.join(values)}, NULL)"


def row_mean(values: Sequence[str]) -> str:
    """Return the mean of the non-null values, or null if there are none."""
    total = _row_sum([f"coalesce(double({value}), 0D)" for value in values])
    return f"try_divide({total}, {_row_non_null_count(values)})"


def row_stdev(values: Sequence[str]) -> str:
    """Return the sample standard deviation of the non-null values, or null with fewer than two.

    Sums squared deviations from the mean to avoid precision loss on large, nearly equal values.
    """
    return f"""aggregate(
        array_compact(array({", ".join(values)})),
        named_struct('mean', {row_mean(values)}, 'squares', 0D, 'size', 0),
        (seen, x) -> named_struct(
            'mean', seen.mean,
            'squares', seen.squares + (x - seen.mean) * (x - seen.mean),
            'size', seen.size + 1),
        seen -> if(seen.size > 1, sqrt(seen.squares / (seen.size - 1)), NULL))"""


def double_array_literal(numbers: Iterable[float]) -> str:
    """Build a constant array of doubles that the planner sees as one literal, whatever its length."""
    csv_values = ",".join(repr(float(number)) for number in numbers)
    return f"cast(split('{csv_values}', ',') AS array<double>)"


def scan(items: str, initial: str, step: str) -> str:
    """Return the prefix scan of an array: ``initial``, then the state after each item.

    ``step`` computes the next state from ``{state}`` and ``item``. Spark arrays are immutable, so
    appending a state copies all earlier ones; processing in small blocks limits that cost.
    """
    block_size = f"greatest({MIN_BLOCK_SIZE}, int(sqrt(size({items}))))"
    next_state = step.replace("{state}", "element_at(states, -1)")
    block_states = f"""aggregate(
        slice({items}, block * {block_size} + 1, {block_size}),
        array(element_at(element_at(blocks, -1), -1)),
        (states, item) -> concat(states, array({next_state})))"""
    return f"""flatten(aggregate(
        sequence(0, int((size({items}) - 1) DIV {block_size})),
        array(array({initial})),
        (blocks, block) -> concat(blocks, array(slice({block_states}, 2, {block_size})))))"""


def _row_non_null_count(values: Sequence[str]) -> str:
    return _row_sum([f"int({value} IS NOT NULL)" for value in values])


def _row_sum(terms: Sequence[str]) -> str:
    """Build a balanced sum to keep the expression tree shallow, even with hundreds of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_row_sum(terms[:middle])} + {_row_sum(terms[middle:])})"
