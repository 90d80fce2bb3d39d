"""Queries that ingest raw input into topics, tables and databases."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.functions.money import cast_decimals_to_double
from tillroll.jobs import declared_load
from tillroll.jobs.end_to_end import run_end_to_end
from tillroll.jobs.extract import publish_records
from tillroll.jobs.quarantine import decode_and_quarantine
from tillroll.jobs.reporting import Dashboard
from tillroll.operators.cleaning import clean_sales, get_first_valid_sales
from tillroll.operators.csv_records import split_csv_records
from tillroll.operators.dashboard import MONTHS
from tillroll.operators.marts import TRANSACTIONS_TABLE
from tillroll.plans.inputs import csv_files, invoice_lines, stored, topic_messages
from tillroll.schemas import (
    TABLE_SCHEMAS,
    FIELDS,
    LINE_KEY,
    MESSAGE_SCHEMA,
    SALE_SCHEMA,
    build_schema,
)
from tillroll.session import ensure_parallelism, allocate_work_folder
from tillroll.sources.tables import BatchTable, SnapshotTable
from tillroll.sources.topics import FolderTopic
from tillroll.sources.warehouse import FolderWarehouse
from tillroll.streaming.replay import StreamSizing

_TRACEABLE_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, *build_schema(file_id=LongType(), record_no=LongType())]
)


def _estimate_stream_sizing(files: DataFrame) -> StreamSizing:
    """Estimate stream sizing from the number of text lines in the files."""
    text = F.col("csv_text")
    line_breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    line_count = files.agg(F.zeroifnull(F.sum(line_breaks))).first()[0]
    return StreamSizing(files.sparkSession, line_count)


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV files, stream them into the eight tables and return the monthly dataset."""
    files = csv_files(spark, data_dir)
    folder = allocate_work_folder(spark, "end-to-end")
    sizing = _estimate_stream_sizing(files)
    dashboard = Dashboard(spark, f"{folder}/dashboard")
    run_end_to_end(
        split_csv_records(files),
        BatchTable(spark, f"{folder}/short_records"),
        FolderTopic(spark, f"{folder}/topic"),
        FolderWarehouse(spark, f"{folder}/warehouse"),
        dashboard,
        sizing.options(f"{folder}/checkpoint"),
        sizing.batch_limit,
    )
    return dashboard.read(MONTHS.name).drop("sort_no")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's typed fields, its decode status and whether its key matches the payload."""
    quarantine = SnapshotTable(spark, allocate_work_folder(spark, "undecodable"))
    decoded = decode_and_quarantine(
        ensure_parallelism(topic_messages(spark, data_dir), "msg_offset"), quarantine
    )
    return cast_decimals_to_double(
        decoded.select("msg_offset", "status", *FIELDS, "key_matches")
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw lines into a table of typed, deduplicated sales, and return it."""
    table = SnapshotTable(spark, allocate_work_folder(spark, "sales"))
    table.create(SALE_SCHEMA)
    table.replace(clean_sales(invoice_lines(spark, data_dir)).select(SALE_SCHEMA.names))
    return cast_decimals_to_double(table.read())


def clean_first_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid sale per key, flagging those recovered by validating before deduplicating."""
    sales = get_first_valid_sales(invoice_lines(spark, data_dir))
    value_columns = (
        "line_id",
        "quantity",
        "unit_price",
        "invoice_date",
        "total_amount",
        "recovered",
    )
    return cast_decimals_to_double(sales.select(*LINE_KEY, *value_columns))
