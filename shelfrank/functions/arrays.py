"""Helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    lit,
    named_struct,
    sequence,
    sort_array,
    when,
    zip_with,
)


def coalesce_empty_array(values: Column | str) -> Column:
    return coalesce(values, array())


def collect_ordered_list(
    position: Column | str, value: Column | str, where: Column | None = None
) -> Column:
    """Collect a group into an array sorted by ascending ``position``. The group size must already be bounded."""
    entry = named_struct(lit("position"), position, lit("value"), value)
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "value"
    ]


def index_range(bound: Column | int) -> Column:
    """Return an array of the integers in [0, bound). ``bound`` must be positive."""
    return sequence(lit(0), lit(bound).cast("int") - 1)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product in double precision, or null if either vector is null."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
