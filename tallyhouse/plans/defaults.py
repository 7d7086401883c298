"""Query defaults: load times, forecast settings and an empty temporary store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.forecasting.settings import Settings
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import StoreState, open_store

YEAR_START = datetime(2024, 1, 1)
Q2_START = datetime(2024, 4, 1)
MID_YEAR = datetime(2024, 7, 1)
Q4_START = datetime(2024, 10, 1)
YEAR_END = datetime(2025, 1, 1)

HALF_YEARLY_LOAD_TIMES = (YEAR_START, MID_YEAR, YEAR_END)
QUARTERLY_LOAD_TIMES = (YEAR_START, Q2_START, MID_YEAR, Q4_START, YEAR_END)

SETTINGS_WITHOUT_TREES = Settings(boosted_trees=False)


def open_or_create_store(spark: SparkSession, store_dir: str | None) -> StoreState:
    """Open the store in ``store_dir``, or create an empty one that exists for the lifetime of the application."""
    return open_store(spark, store_dir or create_scratch_folder(spark, "store"))


def published(table: Table, df: DataFrame, store_dir: str | None) -> StoreState:
    """Overwrite ``table`` with ``df``, publish the change and return the updated store."""
    with open_or_create_store(df.sparkSession, store_dir).publishing() as store:
        store.replace(table, df)
    return store
