"""Helpers for building column expressions from parameters."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Selection = str | Sequence[str]

AGGREGATIONS: dict[str, Callable[[Column], Column]] = {
    "avg": F.avg,
    "count": F.count,
    "count_distinct": F.count_distinct,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
}


def as_list(selection: Selection) -> list[str]:
    """Normalize one or more names to a deduplicated list."""
    return [selection] if isinstance(selection, str) else list(dict.fromkeys(selection))


def validate_selection(
    selection: Selection, choices: Collection[str], label: str
) -> list[str]:
    """Return the selected names as a list. Raise ValueError if it is empty or any name is not in `choices`."""
    names = as_list(selection)
    unknown = [name for name in names if name not in choices]
    if unknown or not names:
        raise ValueError(f"unknown {label} {unknown}; choose from {', '.join(choices)}")
    return names


def is_selected(column: str, selection: Selection | None) -> Column:
    """Return a predicate that checks whether `column` is in `selection`. None matches all rows."""
    return F.lit(True) if selection is None else F.col(column).isin(as_list(selection))


def text_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def aggregate(name: str, value: Column) -> Column:
    """Apply the named aggregation. The result is a double, or null if there are no non-null values."""
    validate_selection(name, AGGREGATIONS, "aggregation")
    result = AGGREGATIONS[name](value).cast("double")
    return F.when(result > 0, result) if name in ("count", "count_distinct") else result


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    Spark inlines expressions into array lambdas, where they would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive `value` so that downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(value))


def expand_struct(value: Column) -> Column:
    """Expand an expensive struct into one column per field, evaluating it only once."""
    return F.inline(F.array(value))


def sort_prefix_hash(*keys: str) -> Column:
    """Return a hash of `keys` to use as the leading key in sort-based grouping.

    Spark's sort prefix is the first eight bytes of the first key, which is identical for ids such as MT000000123.
    """
    return F.xxhash64(*keys)
