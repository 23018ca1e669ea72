"""One-off runs of the streaming jobs. Each processes all available data from the feeds at ``location``,
writes to an isolated warehouse in the work directory, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerstar.schema import CRM_FEED, DIM_CLIENT, FACT, TRANSACTION_FEED, Table
from tellerstar.sources.tables import open_star, read_table, table_path
from tellerstar.sources.warehouse import Warehouse
from tellerstar.streaming import monitors, tracking
