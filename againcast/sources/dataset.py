"""Access to a dataset directory that stores each of the shop's tables as ``<name>.parquet``."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from againcast import schemas
from againcast.schemas import Schema
from againcast.sources.events import read_event_log, read_events
from againcast.sources.tables import read_table

# Default timestamps for the named queries: the cutover from the event log to the topic, and the
# as-of time of the online store. They are fixed so that results never depend on the wall clock.
LOG_END = datetime(2025, 7, 1)
NOW = datetime(2025, 8, 1)


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, schema: Schema) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)

    def event_log(self) -> DataFrame:
        return read_event_log(self.spark, self.path("shop_events"))

    def events(self) -> DataFrame:
        return read_events(self.spark, self.path("shop_events"))

    def requests(self) -> DataFrame:
        return self.read("score_requests", schemas.REQUESTS)

    def cache_writes(self) -> DataFrame:
        return self.read("cache_writes", schemas.CACHE_WRITES)

    def training_rows(self) -> DataFrame:
        return self.read("training_rows", schemas.TRAINING_FILE)

    def predictions(self) -> DataFrame:
        return self.read("served_predictions", schemas.PREDICTIONS)

    def holdout_scores(self) -> DataFrame:
        return self.read("holdout_scores", schemas.HOLDOUT_SCORES)
