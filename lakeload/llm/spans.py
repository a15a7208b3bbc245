"""Find, format and mask text spans using built-in column expressions.

A span is a struct with `kind`, `start` and `end`. Positions are zero-based code point offsets and `end` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.llm.corpus import let

_MATCHES_TYPE = "array<struct<start: long, end: long, value: string, before: string, after: string>>"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has `start`, `end` and `value`, plus the text `before` and `after` it up to the adjacent
    matches. Spark does not expose match offsets, so they are computed as prefix sums of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = running_sums(
            F.transform(
                values,
                lambda value, i: (F.length(gaps[i]) + F.length(value)).cast("long"),
            )
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def with_context(text: Column, spans: Column, n_chars: int) -> Column:
    """Add `before` and `after` context of `n_chars` characters to each span, truncated at the text boundaries.

    Spark scans a string from the start to reach an offset, which would be quadratic for many spans. Instead,
    text with spans is split once into blocks of `n_chars`, and each context is read from two adjacent blocks.
    """

    def add_context(span: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            block_idx = F.floor(start / n_chars).cast("int")
            block_pair = F.concat_ws(
                "", F.get(blocks, block_idx), F.get(blocks, block_idx + 1)
            )
            return F.substr(
                block_pair, (start % n_chars + 1).cast("int"), (end - start).cast("int")
            )

        before = slice_text(
            F.greatest(span["start"] - n_chars, F.lit(0)), span["start"]
        )
        return span.withField("before", before).withField(
            "after", slice_text(span["end"], span["end"] + n_chars)
        )

    def add_context_to_all(span_array: Column) -> Column:
        text_blocks = F.regexp_extract_all(
            F.when(F.size(span_array) > 0, text), F.lit(f"(?s).{{1,{n_chars}}}"), 0
        )
        return let(
            text_blocks,
            lambda blocks: F.transform(
                span_array, lambda span: add_context(span, blocks)
            ),
        )

    return let(spans, add_context_to_all)


def running_sums(numbers: Column) -> Column:
    return _scan(numbers, lambda left, right: left + right)


def _scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `numbers` using `combine`.

    Appending to an array copies it, so a sequential scan would be quadratic. This uses a Hillis-Steele scan:
    each pass combines every element with the one `stride` positions earlier, then doubles the stride.
    """

    def run_passes(values: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.floor(F.log2(F.size(values) + 0.5)).cast("int"), F.lit(1)
        )
        strides = F.transform(passes, lambda power: F.pow(2, power).cast("int"))

        def apply_pass(acc: Column, stride: Column) -> Column:
            return F.transform(
                acc,
                lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(
                    x
                ),
            )

        return F.when(
            F.size(values) > 1, F.aggregate(strides, values, apply_pass)
        ).otherwise(values)

    return let(numbers.cast("array<long>"), run_passes)


def drop_overlapping_spans(spans: Column, others: Column) -> Column:
    """Drop the `spans` that overlap any of `others`, preserving order."""

    def filter_spans(sorted_others: Column, max_ends: Column) -> Column:
        def overlaps(span: Column) -> Column:
            n_started = _count_before(sorted_others, span["end"])
            return F.coalesce(
                F.get(max_ends, n_started - 1) > span["start"], F.lit(False)
            )

        return F.filter(spans, lambda span: ~overlaps(span))

    by_start = F.sort_array(
        F.arrays_zip(others["start"].alias("start"), others["end"].alias("end"))
    )
    return let(
        by_start,
        lambda sorted_others: let(
            _scan(sorted_others["end"], F.greatest),
            lambda max_ends: filter_spans(sorted_others, max_ends),
        ),
    )


def _count_before(sorted_spans: Column, position: Column) -> Column:
    """Count the spans that start before `position` using binary search. Spans must be sorted by start."""
    powers = F.sequence(
        F.floor(F.log2(F.size(sorted_spans) + 1.5)).cast("int"), F.lit(0)
    )

    def advance(count: Column, power: Column) -> Column:
        candidate = count + F.pow(2, power).cast("int")
        return F.when(
            F.get(sorted_spans, candidate - 1)["start"] < position, candidate
        ).otherwise(count)

    return F.aggregate(powers, F.lit(0), advance)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a mask naming its kind, such as `[EMAIL]`. Overlapping spans share one mask."""

    def build_replacements(sorted_spans: Column, max_ends: Column) -> Column:
        """Return a replacement for each character through the last masked one; null means unchanged."""

        def build_span_replacements(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            starts_mask = (span["start"] >= prev_end).cast("int")
            return F.concat(
                F.array_repeat(
                    F.lit(None).cast("string"), (span["start"] - prev_end).cast("int")
                ),
                F.array_repeat(
                    F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")), starts_mask
                ),
                F.array_repeat(
                    F.lit(""),
                    (
                        max_ends[i] - F.greatest(span["start"], prev_end) - starts_mask
                    ).cast("int"),
                ),
            )

        return F.flatten(F.transform(sorted_spans, build_span_replacements))

    def apply_masks(sorted_spans: Column) -> Column:
        replacements = let(
            _scan(sorted_spans["end"], F.greatest),
            lambda max_ends: build_replacements(sorted_spans, max_ends),
        )
        masked_chars = F.zip_with(
            replacements, F.split(text, ""), lambda new, old: F.coalesce(new, old)
        )
        return F.when(
            F.size(sorted_spans) > 0, F.concat_ws("", masked_chars)
        ).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return let(F.sort_array(F.transform(spans, to_sort_key)), apply_masks)
