"""Entity resolution for products relisted under new ids, matched by shared image URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import has_text
from lakeload.operators.components import link_by_shared_value, with_components
from lakeload.operators.joins import lookup_join
from lakeload.plans.products import get_latest_versions, records, get_version_order
from lakeload.runtime import materialize


def build_listing_clusters(envelopes: DataFrame) -> DataFrame:
    """Return each id with its cluster size and `surviving_id`, the id of the cluster's latest record."""
    images_df = (
        records(envelopes, ["id", "imgs"])
        .dropna(subset="id")
        .select("id", F.explode("imgs").alias("url"))
    )
    edges_df = link_by_shared_value(
        images_df.filter(has_text(F.col("url"))), "id", "url"
    )

    listings_df = get_latest_versions(
        records(envelopes, ["id", "ProcessedTimestamp"]).dropna(subset="id"), ["id"]
    )
    version_order = get_version_order(listings_df)
    members_df = materialize(
        with_components(listings_df.select("id", *version_order), "id", edges_df)
    )
    clusters_df = members_df.groupBy("component").agg(
        F.max_by("id", F.struct(*version_order)).alias("surviving_id"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(
        members_df, clusters_df.filter("cluster_size > 1"), ["component"]
    ).select(
        "id",
        F.coalesce("surviving_id", "id").alias("surviving_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
