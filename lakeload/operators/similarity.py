"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

Split a text into k + 1 segments. Any text within k edits contains one of them unchanged, near its
original position, so an equi-join on segments finds every match (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2011). A common segment, such as a frequent first name, would still skew the join. An oversized
bucket is therefore not joined: the shared segment is removed from its texts, which keeps matches
within k edits, and the remainders are split again until every bucket is small.

Segments are expensive to shuffle: at two edits every text is shuffled fifteen times. So only large
blocks are segmented, and small blocks are joined on the blocking key alone.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.joins import lookup_join
from lakeload.operators.upsert import union_by_name
from lakeload.runtime import materialize

# A bucket with more texts than this is split further instead of being joined.
BUCKET_SIZE = 64

# A block is small if its rows would fill at most this many buckets. An all-pairs comparison is then
# cheaper than shuffling and sorting its segments.
SMALL_BLOCK_BUCKETS = 2

# Ids with the same text are salted into groups of about this size, so each group is paired in its own task.
SHARE_SIZE = 256


def similar_pairs(
    rows: DataFrame,
    key: str,
    block: str,
    text: str,
    max_edits: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each pair of rows with the same `block` and `text` within `max_edits` edits, exactly once.

    `key` must be unique and no column may be null. The result has `key_a` < `key_b`, the block and `edits`.
    """
    records = materialize(rows.select(key, block, text).toDF("key", "block", "text"))
    large_blocks = (
        records.groupBy("block")
        .count()
        .filter(F.col("count") > SMALL_BLOCK_BUCKETS * bucket_size)
    )
    flagged = materialize(lookup_join(records, large_blocks, ["block"]))
    small = flagged.filter("count IS NULL").drop("count")
    large = flagged.filter("count IS NOT NULL").drop("count")
    pairs = union_by_name(
        _pairs_by_block(small, max_edits),
        _pairs_by_segment(large, max_edits, bucket_size),
    )
    keys = F.least("first", "second").alias("key_a"), F.greatest(
        "first", "second"
    ).alias("key_b")
    return pairs.select(*keys, F.col("block").alias(block), "edits")


def _pairs_by_block(records: DataFrame, max_edits: int) -> DataFrame:
    """Find matching key pairs (`first`, `second`) by comparing every pair within a block once."""
    left = records.toDF("first", "block", "text_a")
    right = records.toDF("second", "block", "text_b")
    return (
        left.join(right.hint("merge"), "block")
        .filter("text_a < text_b OR text_a = text_b AND first < second")
        .select(
            "first",
            "second",
            "block",
            F.levenshtein("text_a", "text_b", max_edits).alias("edits"),
        )
        .filter("edits >= 0")
    )


def _pairs_by_segment(
    records: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Find matching key pairs in blocks of any size. Texts are deduplicated, matched, then expanded to their keys."""
    texts = materialize(
        records.groupBy("block", "text").agg(F.count("*").alias("copies"))
    )
    exact_matches = texts.filter("copies > 1").select(
        "block",
        F.col("text").alias("text_a"),
        F.col("text").alias("text_b"),
        F.lit(0).alias("edits"),
    )
    matches = union_by_name(
        _find_similar_texts(texts.drop("copies"), max_edits, bucket_size), exact_matches
    )
    return _expand_to_key_pairs(matches, records, texts)


def _find_similar_texts(
    texts: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return the pairs of distinct texts in the same block that are within `max_edits` edits.

    The shorter text of a pair is indexed by its segments, and the other, `surplus` characters
    longer, probes that index.
    """
    unsplit = texts.select(
        "block",
        "text",
        F.xxhash64("block").alias("bucket"),
        F.col("text").alias("rest"),
    )
    index = unsplit.withColumn("surplus", F.lit(0))
    probes = unsplit.withColumn(
        "surplus", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    )
    index_positions = [[(segment, 0) for segment in range(max_edits + 1)]]
    probe_positions = [
        list(_shifts(length_diff, max_edits)) for length_diff in range(max_edits + 1)
    ]

    matches = []
    while True:
        index, probes = _cut(index, index_positions, max_edits), _cut(
            probes, probe_positions, max_edits
        )
        # Texts that differ in at most `max_edits` characters all match, so splitting them further prunes nothing.
        splittable = index.filter(F.length("rest") > max_edits)
        oversized = materialize(
            splittable.groupBy("bucket").count().filter(F.col("count") > bucket_size)
        )
        if oversized.isEmpty():
            return union_by_name(
                *matches, _compare_candidates(index, probes, max_edits)
            ).distinct()
        # An oversized bucket matches nothing once it is removed from the index, so the larger probe side needs no filter.
        matches.append(
            _compare_candidates(
                lookup_join(index, oversized, ["bucket"], "left_anti"),
                probes,
                max_edits,
            )
        )
        index, probes = (
            materialize(
                lookup_join(side, oversized, ["bucket"], "left_semi").distinct()
            )
            for side in (index, probes)
        )


def _shifts(length_diff: int, max_edits: int) -> Iterator[tuple[int, int]]:
    """Yield the (segment, shift) pairs to probe. Some unchanged segment i has at most i edits to its left
    and at most `max_edits` - i to its right, which bounds its shift."""
    for segment in range(max_edits + 1):
        remaining_edits = max_edits - segment
        for shift in range(
            max(-segment, length_diff - remaining_edits),
            min(segment, length_diff + remaining_edits) + 1,
        ):
            yield segment, shift


def _cut(
    texts: DataFrame, places_by_surplus: list[list[tuple[int, int]]], max_edits: int
) -> DataFrame:
    """For each (segment, shift) position, remove that segment from `rest` and hash it into `bucket`."""

    def to_struct_array(positions: list[tuple[int, int]]) -> Column:
        return F.array(
            *(
                F.struct(F.lit(i).alias("segment"), F.lit(shift).alias("shift"))
                for i, shift in positions
            )
        )

    rest = F.col("rest")
    segment = F.col("segment")
    size = F.col("size")
    start, end = (
        F.floor(size * boundary / (max_edits + 1)) + F.col("shift")
        for boundary in (segment, segment + 1)
    )
    return (
        texts.withColumn("size", F.length(rest) - F.col("surplus"))
        .filter(size >= 0)
        .select(
            "*",
            F.inline(
                F.array(*map(to_struct_array, places_by_surplus))[F.col("surplus")]
            ),
        )
        .filter((start >= 0) & (end <= size + F.col("surplus")))
        .select(
            "block",
            "text",
            F.xxhash64(
                "bucket", size, segment, F.substring(rest, start + 1, end - start)
            ).alias("bucket"),
            F.concat(F.left(rest, start), F.substr(rest, end + 1)).alias("rest"),
            "surplus",
        )
    )


def _compare_candidates(
    index: DataFrame, probes: DataFrame, max_edits: int
) -> DataFrame:
    """Verify the edit distance of candidate pairs that share a bucket. The result may contain duplicates."""
    shorter = index.select("bucket", "block", F.col("text").alias("text_a"))
    longer = probes.select("bucket", "block", F.col("text").alias("text_b"))
    return (
        longer.join(shorter, ["bucket", "block"])
        .filter("text_a < text_b OR length(text_a) < length(text_b)")
        .select(
            "block",
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", max_edits).alias("edits"),
        )
        .filter("edits > 0")
    )


def _expand_to_key_pairs(
    matches: DataFrame, records: DataFrame, texts: DataFrame
) -> DataFrame:
    """Expand matching text pairs to key pairs. Frequent texts are salted on both sides to avoid skew."""
    salt_counts = texts.select(
        "block", "text", F.ceil(F.col("copies") / SHARE_SIZE).alias("shares")
    ).filter("shares > 1")
    salt = F.coalesce(F.pmod(F.xxhash64("key"), "shares"), F.lit(0))
    salted_keys = lookup_join(records, salt_counts, ["block", "text"]).select(
        "block", "text", salt.alias("share"), "key"
    )

    def attach_keys(pairs: DataFrame, text_col: str, key_col: str) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))
        replicated = lookup_join(
            pairs, salt_counts.toDF("block", text_col, "shares"), ["block", text_col]
        ).withColumn("share", all_salts)
        join_keys = ["block", text_col, "share"]
        return (
            replicated.repartition(*join_keys)
            .join(salted_keys.toDF(*join_keys, key_col), join_keys)
            .drop("share", "shares")
        )

    return (
        attach_keys(attach_keys(matches, "text_a", "first"), "text_b", "second")
        .filter((F.col("edits") > 0) | (F.col("first") < F.col("second")))
        .select("first", "second", "block", "edits")
    )
