"""Keep Gold current while Bronze totals rows arrive as a stream.

Each micro-batch is folded into the stored groups of its dataflows, which are
then judged again: a late row for an earlier year or a revised value changes its
own group and the next year's comparison, and no earlier observation is read.
Groups hold maxima and ORs, so replaying a batch after a restart changes
nothing: no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from longstat.plans.refresh import fold_into_gold, read_gold


def start_gold_refresh(totals_stream: DataFrame, countries: DataFrame, notes: DataFrame,
                       state_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``state_dir/gold`` from a stream of Bronze totals rows."""

    def process(batch: DataFrame, batch_id: int) -> None:
        fold_into_gold(batch, countries, notes, state_dir)

    writer = totals_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current_gold(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_gold(spark, state_dir)
