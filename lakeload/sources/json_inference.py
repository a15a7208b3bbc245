"""JSON schema inference that finds a common type for all values in a single aggregation."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from lakeload.schemas import DOUBLE, BOOLEAN, LONG, STRING


def infer_type(df: DataFrame, variant_col: Column) -> DataType:
    """Infer the data type of `variant_col`. Conflicting or unknown types fall back to string."""
    (variant_ddl,) = df.agg(F.schema_of_variant_agg(variant_col)).first()
    struct_ddl = re.sub(
        "(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl
    )
    return _to_storable_type(DataType.fromDDL(struct_ddl))


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_storable_field_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, DecimalType):
        # A long merged with a decimal widens to 20 integer digits. Longer integers would lose digits as doubles.
        return STRING if data_type.precision - data_type.scale > 20 else DOUBLE
    return data_type if data_type in (LONG, DOUBLE, BOOLEAN) else STRING


def _to_storable_field_type(data_type: DataType) -> DataType:
    """Fall back to string for structs no file format supports: empty, or with names differing only in case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_field_type(data_type.elementType))
    if isinstance(data_type, StructType) and not 0 < len(data_type) == len(
        {name.lower() for name in data_type.names}
    ):
        return STRING
    return _to_storable_type(data_type)
