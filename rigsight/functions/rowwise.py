"""Row-wise aggregations across columns. Nulls are ignored."""

from collections.abc import Iterable, Sequence


def array_of(values: Iterable[str]) -> str:
    """Build an array from the values, preserving their order."""
    return f"array({', '.join(values)})"


def all_non_null(columns: Iterable[str]) -> str:
    """Check that no column is null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def count_non_null(columns: Iterable[str]) -> str:
    """Count the non-null values across the columns."""
    return (
        "bigint(" + " + ".join(f"int({column} IS NOT NULL)" for column in columns) + ")"
    )


def row_mean(columns: Sequence[str]) -> str:
    """Return the mean of the non-null values, or null if there are none."""
    total = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    return f"try_divide({total}, {count_non_null(columns)})"


def row_std(columns: Sequence[str], mean: str, count: str) -> str:
    """Return the sample standard deviation of the non-null values, given their mean and count."""
    sum_of_squares = " + ".join(
        f"coalesce(({column} - {mean}) * ({column} - {mean}), 0D)" for column in columns
    )
    return f"if({count} > 1, sqrt(({sum_of_squares}) / ({count} - 1)), NULL)"
