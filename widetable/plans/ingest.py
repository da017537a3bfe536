"""Loading jobs for the typed viewing table from delivered meter-record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widetable.session import new_output_dir
from widetable.sources import table_path
from widetable.sources.deliveries import load_deliveries, read_loaded


def tunings_incremental_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append each delivered tunings file to the typed viewing table once; resumable."""
    target = table or new_output_dir(spark, "tunings_table")
    load_deliveries(spark, [table_path(data_dir, "tunings")], target)
    return read_loaded(spark, target)
