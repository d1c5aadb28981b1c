"""Column expressions for text spans. All are subquadratic in the text length and the number of spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

# Four bytes per code point, so any span can be sliced by offset without scanning from the start.
_FIXED_WIDTH_ENCODING = "UTF-32"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced for every element of an array."""
    return transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative ``combine``, doubling the stride each step."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        max_power = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), array, scan_step)

    return evaluate_once(values, scan)


def split_at_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``values`` and the ``gaps`` around them, or null if none."""
    values = regexp_extract_all(text, lit(pattern), 0)
    gaps = split(text, pattern)
    return when(text.rlike(pattern), struct(values.alias("values"), gaps.alias("gaps")))


def locate_matches(parts: Column, context_chars: int) -> Column:
    """Convert the output of :func:`split_at_matches` to structs of ``start, end, value, before, after``.

    ``before`` and ``after`` hold up to ``context_chars`` characters and stop at the neighboring match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)

    return evaluate_once(
        parts,
        lambda x: when(x.isNull(), F.array()).otherwise(
            build_spans(x["values"], x["gaps"])
        ),
    )


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``marker(span)``. Spans must be sorted by ``start``; overlapping ones share a marker."""

    def rebuild_text(inputs: Column) -> Column:
        encoded = inputs["wide"]
        matches = inputs["spans"]
        max_ends = inputs["reach"]

        def render(label: Column, start: Column, end: Column) -> Column:
            segment = substring(
                encoded, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
            prefix = encode(concat(lit(" "), label), _FIXED_WIDTH_ENCODING)
            return substr(
                decode(concat(prefix, segment), _FIXED_WIDTH_ENCODING), lit(2)
            )

        def replace_span(span: Column, i: Column) -> Column:
            label = when(span["start"] < get(max_ends, i - 1), "").otherwise(
                marker(span)
            )
            return render(
                label,
                max_ends[i],
                coalesce(
                    get(matches, i + 1)["start"], (length(encoded) / 4).cast("int")
                ),
            )

        return concat_ws(
            "",
            render(lit(""), lit(0), matches[0]["start"]),
            transform(matches, replace_span),
        )

    def replace_if_any(matches: Column) -> Column:
        encoded = encode(make_valid_utf8(text), _FIXED_WIDTH_ENCODING)
        inputs = struct(
            encoded.alias("wide"),
            matches.alias("spans"),
            prefix_scan(matches["end"], greatest).alias("reach"),
        )
        return when(size(matches) > 0, evaluate_once(inputs, rebuild_text)).otherwise(
            text
        )

    return evaluate_once(spans, replace_if_any)


def kind_marker(span: Column) -> Column:
    """Return a placeholder for the span's ``kind``, such as ``[EMAIL]``."""
    return concat(lit("["), upper(span["kind"]), lit("]"))
