"""Default dates, input readers and output type conversions shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.analytics import audits
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.tables import STAR_SCHEMA, Table, TableSource
from tallyhouse.views import Layers, read_tables

# Date range covered by the warehouse.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2023, 8, 23)
# Default report date and login date range for the standard questions.
REPORT_DAY = date(2023, 1, 1)
LOGIN_RANGE = (date(2023, 1, 1), date(2023, 6, 30))


def is_lake(spark: SparkSession, source_dir: str) -> bool:
    """Return whether `source_dir` is a lake with curated tables rather than raw extracts."""
    return Lake(spark, source_dir).curated.folder.exists()


def open_layers(spark: SparkSession, source_dir: str) -> Layers:
    """Return a lake's materialized layers, or layers computed on read from extracts.

    An import or a stream populates only some of a lake's tables. Reading any other raises an error.
    """
    if is_lake(spark, source_dir):
        lake = Lake(spark, source_dir)
        return Layers(lake.trusted.strict(), lake.curated.strict())
    return Layers.computed_from(Extracts(spark, source_dir))


def trusted_view(spark: SparkSession, source_dir: str) -> TableSource:
    """Return the trusted layer for a lake or an extracts directory."""
    return open_layers(spark, source_dir).trusted


def curated_view(spark: SparkSession, source_dir: str) -> TableSource:
    """Return the curated layer (star schema) for a lake or an extracts directory."""
    return open_layers(spark, source_dir).curated


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake(spark, scratch_folder(spark, "lake"))


def as_report(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that reporting tools expect."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def read_curated_report(lake: Lake, table: Table) -> DataFrame:
    """Read a curated table's declared columns from the lake, casting decimals to double."""
    return as_report(lake.curated.read(table).select(*table.columns))


def build_control_report(lake: Lake) -> DataFrame:
    """Compute control totals for the lake's star schema."""
    return as_report(audits.control_totals(read_tables(lake.curated, STAR_SCHEMA)))
