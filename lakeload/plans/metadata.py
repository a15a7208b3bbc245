"""Category metadata: JSON files whose keys define the categories and their attributes.

    {"Phones": {"filters": {"Brand": ..., "RAM": ...}, "shelf": "Pocket"}}

A top-level key that holds an object is a category. The keys of its object-valued members are its
attributes. Values and more deeply nested keys are ignored. Each file is a row of `file_name` and `body`.
"""

from collections.abc import Iterable, Mapping, Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.json_text import (
    is_object,
    mark_strings,
    parse_members,
    unmark_string,
)
from lakeload.functions.text import quoted
from lakeload.operators.shape import field_of
from lakeload.schemas import (
    ATTRIBUTE_COLUMNS,
    FIXED_COLUMNS,
    PRODUCT_SCHEMA,
    STRING,
    struct,
)

# Metadata defines table schemas, so declaring more than this many columns in total is treated as an error.
MAX_DECLARATIONS = 100_000


def parse_declarations(metadata_df: DataFrame) -> DataFrame:
    """Parse metadata into rows of `file_name`, `category` and `attribute` (null if absent), keeping duplicates."""
    body = F.col("body")
    description = F.col("description")
    group = F.col("group")
    top_level = F.when(
        is_object(body), parse_members(mark_strings(F.ltrim(body, F.lit(" \t\r\n"))))
    )
    return (
        metadata_df.select(
            "file_name", F.explode(top_level).alias("category", "description")
        )
        .filter(description.startswith("{"))
        .select(
            "file_name",
            "category",
            F.explode_outer(F.map_values(parse_members(description))).alias("group"),
        )
        .select(
            "file_name",
            "category",
            F.explode_outer(F.map_keys(parse_members(group))).alias("attribute"),
        )
        .withColumns(
            {name: unmark_string(F.col(name)) for name in ("category", "attribute")}
        )
    )


def get_known_categories(metadata_df: DataFrame) -> DataFrame:
    """Return each declared `category` with its `allowed` product attributes, merged across all files."""
    product_attribute = F.when(
        F.col("attribute").isin(*ATTRIBUTE_COLUMNS), F.col("attribute")
    )
    return (
        parse_declarations(metadata_df)
        .groupBy("category")
        .agg(F.collect_set(product_attribute).alias("allowed"))
    )


def flag_known_categories(
    df: DataFrame, metadata_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add an `is_known` flag indicating whether the row's category is declared in the metadata."""
    joined_df = df.join(get_known_categories(metadata_df), "category", how)
    return joined_df.withColumn("is_known", F.col("allowed").isNotNull()).drop(
        "allowed"
    )


def build_column_map(metadata_df: DataFrame) -> DataFrame:
    """Return the allowed columns for each category: its attributes plus the fixed columns."""
    columns = F.array("attribute", *map(F.lit, FIXED_COLUMNS))
    return (
        parse_declarations(metadata_df)
        .select("category", F.explode(columns).alias("column_name"))
        .dropna()
        .distinct()
        .withColumn("is_fixed", F.col("column_name").isin(*FIXED_COLUMNS))
    )


@dataclass(frozen=True)
class CategoryLayout:
    """Category table definitions, mapping each category to its attributes.

    The mapping is inlined as literals in the query plan, so applying it requires no join.
    """

    attributes: Mapping[str, Set[str]]

    @classmethod
    def from_files(cls, metadata_df: DataFrame) -> "CategoryLayout":
        declarations = (
            parse_declarations(metadata_df)
            .select("category", "attribute")
            .distinct()
            .take(MAX_DECLARATIONS + 1)
        )
        if len(declarations) > MAX_DECLARATIONS:
            raise ValueError(
                f"the metadata declares more than {MAX_DECLARATIONS} columns"
            )
        attributes: dict[str, set[str]] = {
            category: set() for category, _ in declarations
        }
        for category, attribute in declarations:
            if attribute is not None:
                attributes[category].add(attribute)
        return cls(attributes)

    def further_attributes(self) -> StructType:
        """Return the attributes missing from the product schema, as string fields for the feed's read schema."""
        return struct(
            **dict.fromkeys(
                sorted(
                    set().union(*self.attributes.values()) - set(PRODUCT_SCHEMA.names)
                ),
                STRING,
            )
        )

    def knows(self, category: Column) -> Column:
        return category.isNotNull() & category.isin(sorted(self.attributes))

    def shape(self, products_df: DataFrame, attributes: Iterable[str]) -> DataFrame:
        """Filter to known categories and null out any of `attributes` not declared for the product's category."""
        category = F.col("category")

        def null_if_disallowed(attribute: str) -> Column:
            allowed_categories = sorted(
                name
                for name, allowed in self.attributes.items()
                if field_of(attribute) in allowed
            )
            return F.when(category.isin(allowed_categories), F.col(quoted(attribute)))

        return products_df.filter(self.knows(category)).withColumns(
            {name: null_if_disallowed(name) for name in attributes}
        )
