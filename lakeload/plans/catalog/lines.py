"""Parse raw JSON lines into the envelopes that the catalog jobs consume."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from lakeload.plans.products import map_extra_columns
from lakeload.runtime import cached
from lakeload.schemas import PRODUCT_SCHEMA
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.json_files import (
    UNREADABLE_STATUSES,
    validate_lines,
    to_envelopes,
    get_unreadable_records,
)

log = logging.getLogger(__name__)


class ParsedLines(NamedTuple):
    """Parsed envelopes, with counts of quarantined lines and of other lines that have no products."""

    envelopes: DataFrame
    set_aside: int
    without_products: int


@contextmanager
def parsed_once(
    lines: DataFrame,
    quarantine: VersionedTable,
    load: LoadId | None,
    extra_fields: StructType,
    target: VersionedTable,
    any_case: bool = False,
) -> Iterator[ParsedLines]:
    """Parse and cache `lines` for a `with` block, appending unreadable ones to `quarantine` before it runs.

    Products are parsed with the product schema plus `extra_fields`, which are renamed to their columns in `target`.
    """
    column_map = map_extra_columns(extra_fields.names, target.columns())
    target_schema = StructType(
        [
            *PRODUCT_SCHEMA,
            *(
                StructField(column_map[field.name], field.dataType)
                for field in extra_fields
            ),
        ]
    )
    with cached(
        validate_lines(lines, StructType([*PRODUCT_SCHEMA, *extra_fields]), any_case)
    ) as validated:
        status_counts = dict(validated.groupBy("status").count().collect())
        if quarantined_count := sum(
            status_counts.get(status, 0) for status in UNREADABLE_STATUSES
        ):
            quarantine.append(get_unreadable_records(validated), load)
            log.warning(
                "%d unreadable lines are in %s",
                quarantined_count,
                quarantine.folder.location,
            )
        if empty_count := status_counts.get("no_products", 0) + status_counts.get(
            "blank", 0
        ):
            log.warning("%d lines hold no products", empty_count)
        envelopes = to_envelopes(validated)
        renamed = envelopes.withColumn(
            "products", envelopes["products"].cast(ArrayType(target_schema))
        )
        yield ParsedLines(renamed, quarantined_count, empty_count)
