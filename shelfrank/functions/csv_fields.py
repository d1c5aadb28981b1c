"""CSV record parsing.

Import jobs reject a record whose last field is missing but accept one whose last field is empty.
``from_csv`` returns null for both, so records are split into arrays, which preserve the field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED = r'"((?:[^"]++|"")*+)"?'


def csv_fields(line: Column) -> Column:
    """Split a CSV record into fields. Fields may be double-quoted, with embedded quotes escaped by doubling."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED})?[^,]*+)"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = replace(regexp_replace(field, rf"\A{_QUOTED}", "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), content).otherwise(field)
