"""A Parquet table partitioned by month, with support for backfilling individual partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sinks.table import Version, VersionedTable

UNKNOWN_MONTH = "unknown"


class MonthlyTable:
    """A table partitioned by `month`: `date_column` formatted as `yyyy-MM`, or `unknown` for null dates."""

    def __init__(self, spark: SparkSession, location: str, date_column: str):
        self.table = VersionedTable(spark, location, partition_by="month")
        self._date = F.col(date_column)

    def with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "month",
            F.coalesce(F.date_format(self._date, "yyyy-MM"), F.lit(UNKNOWN_MONTH)),
        )

    def load(self, source: DataFrame) -> Version:
        return self.table.overwrite(self.with_month(source))

    def reload_month(self, source: DataFrame, month: str) -> Version:
        """Overwrite one month with its deduplicated rows from `source`. Other partitions are not rewritten."""
        return self.table.replace_partitions(
            self.with_month(source.filter(self._within(month)).distinct())
        )

    def _within(self, month: str) -> Column:
        """Build a date range filter for `month`. Unlike a filter on the formatted month, it allows predicate pushdown."""
        if month == UNKNOWN_MONTH:
            return self._date.isNull()
        first_day = F.lit(f"{month}-01").cast("date")
        return (self._date >= first_day) & (self._date < F.add_months(first_day, 1))
