"""Identity resolution: find customer IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import has_text
from lakeload.operators.components import link_by_shared_value, with_components
from lakeload.operators.joins import lookup_join
from lakeload.operators.latest import latest_per_key
from lakeload.operators.similarity import similar_pairs
from lakeload.runtime import materialize

MIN_PHONE_DIGITS = 7


def find_fuzzy_name_matches(deliveries_df: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all ID pairs whose latest rows share a zip code and have names within edit distance `max_edits`."""
    latest_df = latest_per_key(
        deliveries_df.dropna(subset="customer_id"),
        ["customer_id"],
        ["batch_no", "row_id"],
    )
    normalised_df = latest_df.select(
        "customer_id", "zip_code", F.lower(F.trim("customer_name")).alias("name")
    )
    candidates_df = normalised_df.filter(
        has_text(F.col("name")) & has_text(F.col("zip_code"))
    )
    pairs_df = similar_pairs(
        candidates_df, "customer_id", "zip_code", "name", max_edits
    )
    return pairs_df.withColumnsRenamed({"key_a": "id_a", "key_b": "id_b"})


def build_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Group customers into connected components linked by a shared email or phone number.

    Returns each customer ID with its `cluster_id` (the smallest ID in the cluster) and `cluster_size`.
    """
    email = F.lower(F.trim("email"))
    phone_digits = F.regexp_replace("mobile_number", "[^0-9]+", "")
    contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )

    valid_df = customers_df.dropna(subset="customer_id")
    contacts_df = valid_df.select("customer_id", F.explode(contacts).alias("contact"))
    edges_df = link_by_shared_value(contacts_df, "customer_id", "contact")
    members_df = materialize(
        with_components(
            valid_df.select("customer_id").distinct(), "customer_id", edges_df
        )
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(
        members_df, clusters_df.filter("cluster_size > 1"), ["component"]
    ).select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
