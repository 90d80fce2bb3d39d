"""Publish CSV exports as messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.csv_records import RECORD_ORDER, parse_csv_records
from tillroll.operators.messages import encode
from tillroll.session import materialize
from tillroll.sources.tables import BatchTable
from tillroll.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_records(records_df: DataFrame, topic: Topic, quarantine: BatchTable) -> int:
    """Publish every complete CSV record in file order, and return the number published.

    Records with fewer fields than their header go to `quarantine` with their original text.
    """
    is_incomplete = F.col("short_record").isNotNull()
    parsed_df = materialize(parse_csv_records(records_df))
    quarantine.append(
        parsed_df.filter(is_incomplete).select(*RECORD_ORDER, "short_record")
    )
    messages_df = encode(parsed_df.filter(~is_incomplete)).select(
        *RECORD_ORDER, "msg_key", "msg_value"
    )
    published_count = topic.publish(messages_df, RECORD_ORDER)
    log.info("Published %d messages.", published_count)
    return published_count
