"""Extract, load and reporting in one run."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillroll.jobs.extract import publish_records
from tillroll.jobs.reporting import Dashboard
from tillroll.sources.tables import BatchTable
from tillroll.sources.topics import DEFAULT_BATCH_LIMIT, Topic
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.load import WarehouseLoad
from tillroll.streaming.runtime import StreamOptions


def run_end_to_end(
    records_df: DataFrame,
    quarantine: BatchTable,
    topic: Topic,
    warehouse: Warehouse,
    dashboard: Dashboard,
    options: StreamOptions,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
) -> None:
    """Publish CSV records, load the topic until it is drained, and refresh the dashboard."""
    publish_records(records_df, topic, quarantine)
    source = topic.subscribe(options.checkpoint, batch_limit)
    WarehouseLoad(warehouse).start(
        source.messages, replace(options, drain=True, feed=source.feed)
    ).wait()
    dashboard.refresh(warehouse.read)
