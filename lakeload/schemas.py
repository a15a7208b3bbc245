"""Explicit schemas for the source data. Only dedicated schema inference jobs infer a schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a `StructType` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Category-specific product fields. The category metadata defines which ones apply.
ATTRIBUTE_COLUMNS = (
    "Brand",
    "DisplaySize",
    "For",
    "Genre",
    "HasSSD",
    "Language",
    "Processor",
    "RAM",
    "Type",
)

# Columns present in every category table, regardless of metadata.
FIXED_COLUMNS = (
    "category",
    "id",
    "ProcessedTimestamp",
    "title",
    "specs",
    "price",
    "inStock",
    "eta",
    "rating",
    "popular",
)

# Columns of a cleansed product, and of a raw product excluding its array fields.
CATALOG_COLUMNS = (*FIXED_COLUMNS, *ATTRIBUTE_COLUMNS)
FLAT_PRODUCT_COLUMNS = (*FIXED_COLUMNS, "isCategoryValid", *ATTRIBUTE_COLUMNS)

REVIEW_FIELDS = ("content", "name", "rating", "title")
REVIEW_SCHEMA = struct(**dict.fromkeys(REVIEW_FIELDS, STRING))

PRODUCT_SCHEMA = struct(
    category=STRING,
    id=STRING,
    ProcessedTimestamp=STRING,
    title=STRING,
    specs=STRING,
    price=LONG,
    inStock=LONG,
    eta=LONG,
    rating=DOUBLE,
    popular=BOOLEAN,
    isCategoryValid=BOOLEAN,
    **dict.fromkeys(ATTRIBUTE_COLUMNS, STRING),
    imgs=ArrayType(STRING),
    reviews=ArrayType(REVIEW_SCHEMA),
)

# Schema evolution: typed fields that senders have added since the product schema was agreed.
EVOLVED_PRODUCT_FIELDS = struct(
    Finish=STRING,
    WarrantyMonths=LONG,
    Pack=struct(kg=DOUBLE, units=LONG),
    Returnable=BOOLEAN,
)

PRODUCT_DOCUMENT_SCHEMA = struct(
    source=struct(shop=STRING, contact=struct(email=STRING, phone=STRING)),
    export=struct(created=STRING, page=struct(number=LONG, total=LONG)),
    products=ArrayType(PRODUCT_SCHEMA),
)

# Customer CSV columns, in file order.
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "mobile_number",
    "email",
    "address",
    "zip_code",
    "age",
)
CUSTOMER_DETAIL_COLUMNS = CUSTOMER_COLUMNS[1:]

# Schemas of the Parquet tables in a landing directory, keyed by table name.
LANDING_TABLE_SCHEMAS = {
    "product_feed": struct(
        envelope_id=LONG,
        batch_no=INT,
        sender=STRING,
        arrived_at=TIMESTAMP_NTZ,
        products=ArrayType(PRODUCT_SCHEMA),
    ),
    "product_lines": struct(line_id=LONG, batch_no=INT, body=STRING),
    "product_docs": struct(doc_id=LONG, file_path=STRING, body=STRING),
    "category_metadata": struct(file_name=STRING, body=STRING),
    "stored_products": struct(
        row_id=LONG,
        **{
            name.lower(): PRODUCT_SCHEMA[name].dataType
            for name in FLAT_PRODUCT_COLUMNS
            if name != "For"
        },
    ),
    "customer_drops": struct(
        row_id=LONG,
        batch_no=INT,
        arrived_at=TIMESTAMP_NTZ,
        **dict.fromkeys(CUSTOMER_COLUMNS, STRING),
    ),
    "customer_files": struct(
        file_id=LONG,
        batch_no=INT,
        file_name=STRING,
        arrived_at=TIMESTAMP_NTZ,
        body=STRING,
    ),
    "stored_customers": struct(
        row_id=LONG,
        **dict.fromkeys(CUSTOMER_COLUMNS, STRING),
        effective_date=TIMESTAMP_NTZ,
    ),
    "headerless_files": struct(
        file_id=LONG, batch_no=INT, file_path=STRING, body=STRING
    ),
    "reviewer_ratings": struct(
        rating_id=LONG,
        reviewer_id=LONG,
        product_id=STRING,
        category=STRING,
        brand=STRING,
        stars=LONG,
        rated_at=TIMESTAMP_NTZ,
    ),
    "flights": struct(
        flight_date=DateType(),
        carrier=STRING,
        flight_no=LONG,
        tail_no=STRING,
        origin=STRING,
        dest=STRING,
        sched_dep=LONG,
        dep_delay=DOUBLE,
        arr_delay=DOUBLE,
        distance=LONG,
        cancelled=BOOLEAN,
        remark=STRING,
    ),
    "music": struct(
        artist=STRING,
        songtitle=STRING,
        albumtitle=STRING,
        genre=STRING,
        awards=LONG,
        tags=ArrayType(STRING),
        details=struct(
            released=LONG,
            imprint=STRING,
            audio=struct(length_s=LONG, coding=struct(codec=STRING, kbps=LONG)),
        ),
    ),
}
