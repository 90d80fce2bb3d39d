"""Quarantine invalid records so that no input is silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import cast_fields, with_rejection_reason
from tillroll.operators.messages import decode, with_key_check
from tillroll.session import materialize, run_concurrently
from tillroll.sources.tables import SnapshotTable


def decode_and_quarantine(
    messages_df: DataFrame, quarantine: SnapshotTable
) -> DataFrame:
    """Decode all messages and cast their fields, writing decode failures to `quarantine` with their raw bytes."""
    decode_failed = F.col("status") != "ok"
    bytes_if_failed = {
        name: F.when(decode_failed, F.col(name)) for name in ("msg_key", "msg_value")
    }
    decoded_df = materialize(
        cast_fields(with_key_check(decode(messages_df))).withColumns(bytes_if_failed)
    )
    quarantine.replace(
        decoded_df.filter(decode_failed).select(*messages_df.columns, "status")
    )
    return decoded_df.drop(*bytes_if_failed)


def write_accepted_and_rejected(lines_df: DataFrame, target: SnapshotTable) -> None:
    """Write raw lines partitioned by `verdict` (accepted or rejected), and reconcile the row counts.

    Rejected lines include a `reason`. Both partitions are written in one pass and published atomically.
    """
    verdict = F.expr("if(reason IS NULL, 'accepted', 'rejected')")
    target.replace(
        with_rejection_reason(lines_df).withColumn("verdict", verdict),
        partition_by=["verdict"],
    )
    input_count, output_count = run_concurrently(
        lines_df.sparkSession, DataFrame.count, [lines_df, target.read()]
    )
    if output_count != input_count:
        raise RuntimeError(
            f"Accepted and rejected lines add up to {output_count}, not to {input_count}."
        )
