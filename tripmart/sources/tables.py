"""Readers for the source tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas

SOURCE_SCHEMAS = {
    "yellow_tripdata": schemas.YELLOW_TRIPS_SCHEMA,
    "green_tripdata": schemas.GREEN_TRIPS_SCHEMA,
    "fhv_tripdata": schemas.FHV_TRIPS_SCHEMA,
    "ingested_trips": schemas.INGESTED_TRIPS_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "landed_lines": schemas.LANDED_LINES_SCHEMA,
    "taxi_zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "payment_lookup": schemas.PAYMENT_LOOKUP_SCHEMA,
}


@dataclass(frozen=True)
class SourceTables:
    """Reads source tables stored in ``folder`` as ``<name>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def yellow(self) -> DataFrame:
        return self.read("yellow_tripdata")

    @property
    def green(self) -> DataFrame:
        return self.read("green_tripdata")

    @property
    def taxis(self) -> dict[str, DataFrame]:
        """Raw trip DataFrames keyed by taxi type."""
        return {"yellow": self.yellow, "green": self.green}

    @property
    def fhv(self) -> DataFrame:
        return self.read("fhv_tripdata")

    @property
    def ingested(self) -> DataFrame:
        return self.read("ingested_trips")

    @property
    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    @property
    def landed_lines(self) -> DataFrame:
        return self.read("landed_lines")

    @property
    def zones(self) -> DataFrame:
        return self.read("taxi_zone_lookup")

    @property
    def payments(self) -> DataFrame:
        return self.read("payment_lookup")
