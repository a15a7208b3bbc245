"""Normalized tables for nested product fields: specs and images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.json_text import parse_string_array
from lakeload.functions.text import has_text
from lakeload.operators.joins import lookup_join
from lakeload.plans.products import PRODUCT_KEY, get_current_products


def build_specs_table(envelopes: DataFrame) -> DataFrame:
    """Explode each current product's specs into one name/value row per entry.

    Specs are a JSON array of strings such as "Battery: 250 mAh". Entries without a colon get a null
    name. Specs that are not a JSON string array are kept as a single value with a null name.
    """
    parsed_specs = F.col("listed")
    entries_df = (
        get_current_products(envelopes, ["specs"])
        .select(
            *PRODUCT_KEY, "specs", parse_string_array(F.col("specs")).alias("listed")
        )
        .select(
            *PRODUCT_KEY,
            parsed_specs.isNotNull().alias("from_array"),
            F.posexplode(F.coalesce(parsed_specs, F.array("specs"))).alias(
                "pos", "entry"
            ),
        )
        .dropna(subset="entry")
    )
    colon_pos = F.when(F.col("from_array"), F.instr("entry", ":")).otherwise(0)
    return entries_df.select(
        *PRODUCT_KEY,
        "pos",
        F.when(colon_pos > 0, F.trim(F.left("entry", colon_pos - 1))).alias(
            "spec_name"
        ),
        F.trim(F.substr("entry", colon_pos + 1)).alias("spec_value"),
        "from_array",
    )


def build_images_table(envelopes: DataFrame) -> DataFrame:
    """Return each current product's distinct image URLs, with the number of product ids using each URL.

    Products without images get one row with null image columns.
    """
    distinct_urls = F.filter(F.array_distinct("imgs"), has_text)
    images_df = (
        get_current_products(envelopes, ["imgs"])
        .select(*PRODUCT_KEY, "imgs", F.explode_outer(distinct_urls).alias("url"))
        .select(
            *PRODUCT_KEY,
            "url",
            (F.array_position("imgs", F.col("url")) - 1).cast("int").alias("pos"),
        )
    )
    usage_df = (
        images_df.dropna(subset="url")
        .groupBy("url")
        .agg(F.count_distinct("id").alias("used_by"))
    )
    return lookup_join(images_df, usage_df, ["url"])
