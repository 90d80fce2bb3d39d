"""Deployment settings: the locations of the CSV exports, topic, warehouse and dashboard."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tillroll.session import is_local
from tillroll.sources.database import Connection, Database
from tillroll.sources.existing import ExistingTables
from tillroll.sources.topics import FolderTopic, KafkaTopic, Topic
from tillroll.sources.warehouse import ExportNamedWarehouse, FolderWarehouse, Warehouse

# Environment variable -> the setting it overrides. Database variables are read by `Connection`.
ENV_VARIABLES = {
    "TILLROLL_HOME": "home",
    "CSV_PATH": "csv_path",
    "KAFKA_BOOTSTRAP_SERVERS": "kafka_servers",
    "TOPIC_NAME": "topic_name",
}


@dataclass(frozen=True)
class Settings:
    """Deployment configuration. Falls back to folders under `home` if Kafka or a database isn't configured."""

    home: str = "tillroll-data"
    csv_path: str = "data/data.csv"
    kafka_servers: str | None = None
    topic_name: str = "retail_topic"
    database: Connection | None = None
    export_names: bool = False

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Load settings from environment variables, using the defaults for any that are unset."""
        overrides = {
            name: environment[variable]
            for variable, name in ENV_VARIABLES.items()
            if variable in environment
        }
        return cls(**overrides, database=Connection.configured(environment))

    def folder(self, name: str) -> str:
        """Return the path of a folder under `home`."""
        return f"{self.home.rstrip('/')}/{name}"

    def check_home(self, spark: SparkSession) -> None:
        """Require `home` to be a URL on a cluster, where a plain path could resolve to each node's local disk."""
        if not is_local(spark) and not urlparse(self.home).scheme:
            raise RuntimeError(
                "On a cluster, TILLROLL_HOME must be the URL of a shared folder."
            )

    def topic(self, spark: SparkSession) -> Topic:
        """Return the invoice line topic, backed by Kafka or a folder."""
        if self.kafka_servers:
            return KafkaTopic(spark, self.kafka_servers, self.topic_name)
        return FolderTopic(spark, self.folder(f"topics/{self.topic_name}"))

    def warehouse(self, spark: SparkSession, existing: bool = False) -> Warehouse:
        """Return the warehouse for the eight tables. With `existing`, it appends to the database's tables as is.

        With `export_names`, the tables use the same column names as the exports.
        """
        if existing and not self.database:
            raise ValueError(
                "Existing tables need a database; set JDBC_URL or POSTGRES_HOST."
            )
        backend = (
            Database(spark, self.database)
            if self.database
            else FolderWarehouse(spark, self.folder("warehouse"))
        )
        backend = ExistingTables(backend) if existing else backend
        return ExportNamedWarehouse(backend) if self.export_names else backend
