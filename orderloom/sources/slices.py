"""Split a JDBC read into range partitions (slices) of similar size.

Spark's ``partitionColumn`` uses equal-width ranges, which puts nearly all rows in one partition
when IDs have gaps or values are skewed. This module uses sample quantiles as boundaries instead,
and a second column can split a hot key in the first.
"""

from collections.abc import Iterable, Sequence

from orderloom.sources.dialects import Dialect, SliceValue, quote

Boundary = tuple[SliceValue | None, ...]


def choose_boundaries(sample: Iterable[Boundary], num_slices: int) -> list[Boundary]:
    """Return ascending quantile boundaries for at most ``num_slices`` partitions, nulls first."""
    sorted_sample = sorted(
        sample, key=lambda values: [(v is not None, v) for v in values]
    )
    if not sorted_sample:
        return []
    quantiles = (
        sorted_sample[len(sorted_sample) * i // num_slices]
        for i in range(1, num_slices)
    )
    return [bound for bound in dict.fromkeys(quantiles) if bound != sorted_sample[0]]


def slice_predicates(
    columns: Sequence[str], boundaries: Sequence[Boundary], dialect: Dialect
) -> list[str]:
    """Build partition predicates such that every row, sampled or not, matches exactly one."""
    lower_bounds = [
        "1 = 1",
        *(_lower_bound_predicate(columns, bound, dialect) for bound in boundaries),
    ]
    upper_bounds = [
        *(_upper_bound_predicate(columns, bound, dialect) for bound in boundaries),
        "1 = 1",
    ]
    return [
        f"({lower}) AND ({upper})" for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def _upper_bound_predicate(
    columns: Sequence[str], bound: Boundary, dialect: Dialect
) -> str:
    less, equal, _ = _comparison_predicates(columns[0], bound[0], dialect)
    if len(columns) == 1:
        return less
    return f"{less} OR ({equal} AND ({_upper_bound_predicate(columns[1:], bound[1:], dialect)}))"


def _lower_bound_predicate(
    columns: Sequence[str], bound: Boundary, dialect: Dialect
) -> str:
    _, equal, greater = _comparison_predicates(columns[0], bound[0], dialect)
    if len(columns) > 1:
        return f"{greater} OR ({equal} AND ({_lower_bound_predicate(columns[1:], bound[1:], dialect)}))"
    return (
        "1 = 1"
        if bound[0] is None
        else f"{quote(columns[0])} >= {dialect.literal(bound[0])}"
    )


def _comparison_predicates(
    column: str, value: SliceValue | None, dialect: Dialect
) -> tuple[str, str, str]:
    """Return the less-than, equal and greater-than predicates for a value, with nulls first."""
    name = quote(column)
    if value is None:
        return "1 = 0", f"{name} IS NULL", f"{name} IS NOT NULL"
    literal = dialect.literal(value)
    return (
        f"{name} < {literal} OR {name} IS NULL",
        f"{name} = {literal}",
        f"{name} > {literal}",
    )
