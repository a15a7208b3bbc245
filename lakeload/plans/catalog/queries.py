"""Run the catalog loads against a landing folder. Without an `output`, a load writes to a new workspace."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.text import quoted
from lakeload.operators.shape import conform_to_schema, empty_frame, field_of
from lakeload.operators.upsert import union_by_name
from lakeload.plans.catalog.changes import (
    apply_changes,
    build_change_set,
    new_products,
    patch_products,
)
from lakeload.plans.catalog.cleanse import Catalog
from lakeload.plans.catalog.evolution import EvolvingProducts
from lakeload.plans.catalog.folders import CategoryFolders
from lakeload.plans.catalog.resumable import ResumableLoad
from lakeload.plans.metadata import CategoryLayout, build_column_map
from lakeload.plans.products import build_product_schema
from lakeload.runtime import create_workspace, stage_as_parquet
from lakeload.schemas import (
    FLAT_PRODUCT_COLUMNS,
    INT,
    EVOLVED_PRODUCT_FIELDS,
    LONG,
    STRING,
    struct,
)
from lakeload.sinks.table import LoadId
from lakeload.sources.landing import get_batch_numbers, iter_batches, read_landing_table


def catalog_cleanse_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cleanse and upsert each batch in order, and return the union of the category tables."""
    catalog = Catalog(spark, output or create_workspace(spark, "catalog"))
    layout = CategoryLayout.from_files(
        read_landing_table(spark, data_dir, "category_metadata")
    )
    for batch_no, envelopes in iter_batches(
        read_landing_table(spark, data_dir, "product_feed")
    ):
        catalog.load(envelopes, layout, LoadId.of_batch(batch_no))
    return catalog.read()


def catalog_first_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the category tables from all raw JSON lines as a single batch. The later line wins a tie."""
    catalog = Catalog(spark, output or create_workspace(spark, "catalog"))
    layout = CategoryLayout.from_files(
        read_landing_table(spark, data_dir, "category_metadata")
    )
    catalog.load_lines(
        read_landing_table(spark, data_dir, "product_lines").drop("batch_no"), layout
    )
    return catalog.read()


def catalog_cleanse_pinned_metadata(
    spark: SparkSession,
    data_dir: str,
    metadata_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a trial load of the whole feed against one metadata file (the latest by default), without filling nulls."""
    files = read_landing_table(spark, data_dir, "category_metadata")
    if metadata_file is None:
        pinned = files.orderBy(F.desc("file_name")).limit(1)
    else:
        pinned = files.filter(F.col("file_name") == metadata_file)
        if pinned.isEmpty():
            raise ValueError(f"there is no metadata file {metadata_file!r}")
    catalog = Catalog(spark, output or create_workspace(spark, "trial-catalog"))
    catalog.load(
        read_landing_table(spark, data_dir, "product_feed"),
        CategoryLayout.from_files(pinned),
        fill_popular=False,
    )
    return catalog.read()


def metadata_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that the metadata files allow in each category."""
    return build_column_map(read_landing_table(spark, data_dir, "category_metadata"))


def category_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the feed into one JSON folder per category and read the result back."""
    folders = CategoryFolders(
        spark, output or create_workspace(spark, "category-folders")
    )
    folders.split(read_landing_table(spark, data_dir, "product_feed"))
    return folders.categories.read()


def category_split_all_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the raw lines into category folders, keeping all fields, and list each row's non-null extra fields."""
    folders = CategoryFolders(
        spark, output or create_workspace(spark, "category-folders")
    )
    with folders.reading(
        read_landing_table(spark, data_dir, "product_lines"), all_fields=True
    ) as envelopes:
        folders.split(envelopes)
    stored = folders.categories.read()
    extra_columns = {
        field_of(name): F.col(quoted(name))
        for name in stored.columns
        if name not in FLAT_PRODUCT_COLUMNS
    }
    populated_names = F.array(
        *(
            F.when(extra_columns[name].isNotNull(), F.lit(name))
            for name in sorted(extra_columns)
        )
    )
    # Inferred types depend on the data, so round-trip the known evolved fields through JSON to get their declared types.
    evolved_columns = (
        extra_columns.get(name, F.lit(None).cast("string")).alias(name)
        for name in EVOLVED_PRODUCT_FIELDS.names
    )
    typed_struct = F.from_json(
        F.to_json(F.struct(*evolved_columns)), EVOLVED_PRODUCT_FIELDS
    )
    extra_field_names = F.array_compact(populated_names.cast("array<string>")).alias(
        "further_fields"
    )
    return stored.select(
        *FLAT_PRODUCT_COLUMNS, F.inline(F.array(typed_struct)), extra_field_names
    )


def published_split_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each batch into the same location, and count the rows and ids in the published views after each."""
    folders = CategoryFolders(spark, create_workspace(spark, "published-folders"))
    view = f"split_{uuid.uuid4().hex}"
    metrics = F.count("*").alias("rows_read"), F.count_distinct("id").alias("ids_read")
    batch_counts = [
        empty_frame(
            spark,
            struct(
                batch_no=INT,
                kind=STRING,
                category=STRING,
                rows_read=LONG,
                ids_read=LONG,
            ),
        )
    ]
    for batch_no, envelopes in iter_batches(
        read_landing_table(spark, data_dir, "product_feed")
    ):
        folders.split(envelopes)
        folders.publish(view)
        ratings = spark.table(f"{view}_ratings").agg(
            F.lit("ratings").alias("kind"), *metrics
        )
        products = (
            spark.table(f"{view}_products")
            .groupBy("category")
            .agg(F.lit("products").alias("kind"), *metrics)
        )
        batch_counts.append(
            stage_as_parquet(
                union_by_name(ratings, products).withColumn(
                    "batch_no", F.lit(batch_no)
                ),
                "reading",
            )
        )
    return union_by_name(*batch_counts)


def category_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed as one incremental batch into folders bootstrapped from the stored products."""
    folders = CategoryFolders(
        spark, output or create_workspace(spark, "category-folders")
    )
    folders.adopt(read_landing_table(spark, data_dir, "stored_products"))
    folders.merge(
        read_landing_table(spark, data_dir, "product_feed"), LoadId("landed-feed")
    )
    return folders.categories.read()


def catalog_replace_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's change set to the stored products, replacing rows even if they are newer."""
    changes = build_change_set(read_landing_table(spark, data_dir, "product_feed"))
    return apply_changes(
        read_landing_table(spark, data_dir, "stored_products"), changes
    )


def catalog_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the feed's change set that do not yet exist in their category."""
    changes = build_change_set(read_landing_table(spark, data_dir, "product_feed"))
    return new_products(read_landing_table(spark, data_dir, "stored_products"), changes)


def catalog_partial_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch the stored products with the feed, keeping each column's latest non-null value."""
    return patch_products(
        read_landing_table(spark, data_dir, "stored_products"),
        read_landing_table(spark, data_dir, "product_feed"),
    )


def catalog_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the last batch's two writes, restart the load, and return the stored row counts."""
    location = create_workspace(spark, "resumed-catalog")
    feed = read_landing_table(spark, data_dir, "product_feed")
    if batch_numbers := get_batch_numbers(feed):
        interrupted = ResumableLoad(spark, location)
        interrupted.run(feed.filter(F.col("batch_no") < batch_numbers[-1]))
        interrupted.append_ratings(
            batch_numbers[-1], feed.filter(F.col("batch_no") == batch_numbers[-1])
        )
    restarted = ResumableLoad(spark, location)
    restarted.run(feed)
    return restarted.audit()


def catalog_schema_evolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each raw batch with schema evolution, and return the core and evolved columns."""
    products = EvolvingProducts(
        spark, output or create_workspace(spark, "evolving-products")
    )
    products.load_batches(read_landing_table(spark, data_dir, "product_lines"))
    core_schema = build_product_schema(
        ["id", "category", "ProcessedTimestamp", "title", "price", "Genre"]
    )
    output_schema = StructType([*core_schema, *EVOLVED_PRODUCT_FIELDS])
    return conform_to_schema(products.table.read_or_empty(output_schema), output_schema)
