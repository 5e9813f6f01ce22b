"""Reading the landed fleet tables.

Each table is one Parquet dataset named after the table inside a folder. The
declared schema is passed to the reader, so nothing is inferred and Catalyst
can prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass(frozen=True)
class FleetTables:
    """Lazy handles on the landed tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def vehicles(self) -> DataFrame:
        return self.table("vehicles")

    @property
    def fault_codes(self) -> DataFrame:
        return self.table("fault_codes")

    @property
    def repair_logs(self) -> DataFrame:
        return self.table("repair_logs")

    @property
    def telemetry(self) -> DataFrame:
        return self.table("telemetry")

    @property
    def charging_sessions(self) -> DataFrame:
        return self.table("charging_sessions")

    @property
    def landing_records(self) -> DataFrame:
        return self.table("landing_records")

    @property
    def load_watermarks(self) -> DataFrame:
        return self.table("load_watermarks")
