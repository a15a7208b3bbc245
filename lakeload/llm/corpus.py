"""DataFrame helpers shared by the corpus operators: word splitting, derived columns, document keys and joins."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Columns that identify and order documents; see `document_key`.
DOCUMENT_KEY = ("_id", "_version")

# Size limit for broadcast joins. Only tables with fixed-width rows are broadcast.
MAX_BROADCAST_BYTES = 8 * 2**20

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Return the words matching `WORD_PATTERN`. Splitting on one literal character is twice as fast as the regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Return a document's zero-based fold, reproducible across runs and in any tool that supports CRC-32."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column.

    The struct is produced by a generator, so it is evaluated once even if a downstream filter also reads a field.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.select("*", F.explode_outer(F.array(fields)).alias(temp_col))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def replace_text(df: DataFrame, text: Column, columns: Sequence[str]) -> DataFrame:
    """Replace the `text` column and select `columns`, recomputing `n_chars` if it is selected."""
    updated_df = df.withColumn("text", text)
    if "n_chars" in columns:
        updated_df = updated_df.withColumn("n_chars", F.length("text").cast("long"))
    return updated_df.select(*map(quoted, columns))


def has_unique_ids(docs: DataFrame) -> bool:
    counts_df = docs.groupBy("doc_id").agg(F.count("*").alias("copies"))
    return counts_df.filter("copies > 1 OR doc_id IS NULL").isEmpty()


def document_key(unique_ids: bool) -> list[Column]:
    """Build the non-null `DOCUMENT_KEY` columns.

    Rows with the same `doc_id` and text count as one document. Documents are ordered by ID with nulls last,
    then by hash for different texts that share an ID. When IDs are unique, as expected, the hash is
    unnecessary and is set to zero, which reduces the size of the shuffle keys.
    """
    version = (
        F.lit(0).cast("long") if unique_ids else F.xxhash64("doc_id", text_or_empty())
    )
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("_id"),
        version.alias("_version"),
    ]


def with_join_hint(df: DataFrame, row_bytes: int = 16) -> DataFrame:
    """Count a materialised, fixed-width table and hint a broadcast join if it is small, else a sort-merge join."""
    return (
        F.broadcast(df)
        if df.count() * row_bytes <= MAX_BROADCAST_BYTES
        else df.hint("merge")
    )


def filter_most_frequent(counts_df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Filter a materialised table by the lowest power-of-two threshold on `column` that keeps at most `max_rows` rows.

    The threshold comes from a histogram, since a sort with a limit would send `max_rows` rows from every partition
    to a single task.
    """
    cumulative_rows = 0
    for bit_length, count in sorted(
        counts_df.groupBy(F.length(F.bin(column))).count().collect(), reverse=True
    ):
        cumulative_rows += count
        if cumulative_rows > max_rows:
            return counts_df.filter(F.col(column) >= 2**bit_length)
    return counts_df


def find_duplicate_keys(
    occurrences_df: DataFrame, salt_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose `key` occurs more than once in the dataset, using a single shuffle.

    `occurrences_df` needs a `tally` column from `arrays.count_key_occurrences`: one row per key in each batch
    holds the batch count, and the rest hold 0. Those are known duplicates and are salted by `salt_columns` to
    avoid skew, so a hot key sends one row per batch to its task. In the result, `tally` is the key's global
    count, or remains 0.

    The counts determine partitioning, so a retried task must see the same batches. The input must come from a
    materialised table or sorted rows.
    """
    salt = F.when(F.col("tally") == 0, F.hash(*salt_columns))
    total_count = F.sum("tally").over(Window.partitionBy("key", salt))
    return occurrences_df.withColumn("tally", total_count).filter("tally != 1")
