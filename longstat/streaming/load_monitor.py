"""Running per-dataflow load counters over Bronze detail rows as they arrive.

A stateful streaming aggregation: Spark keeps one state row per dataflow in
its checkpointed state store, so a restart resumes the counters without
losing or double-counting rows.  Country codes come from a static broadcast
lookup joined to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from longstat.functions.joins import broadcast_checked
from longstat.functions.values import NUMBER_PATTERN
from longstat.session import small_state


def load_counters(detail_stream: DataFrame, countries: DataFrame) -> DataFrame:
    known = countries.select(F.col("geo_code").alias("__geo"), F.lit(True).alias("__known"))
    rows = detail_stream.join(broadcast_checked(known), F.col("geo") == F.col("__geo"), "left")
    value = F.col("OBS_VALUE")
    return rows.groupBy(F.col("DATAFLOW").alias("dataflow")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(value.isNull()).cast("bigint").alias("n_null_values"),
        F.count_if(value.isNotNull() & ~value.rlike(NUMBER_PATTERN)).cast("bigint").alias("n_unparseable"),
        F.count_if(F.col("OBS_FLAG").isNotNull()).cast("bigint").alias("n_flagged"),
        F.count_if(F.col("__known").isNull()).cast("bigint").alias("n_unknown_geo"),
        F.max("_loaded_at").alias("last_loaded_at"))


def start_load_monitor(detail_stream: DataFrame, countries: DataFrame, sink_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the monitor; each trigger replaces ``sink_dir`` with the current counters."""

    def publish(counters: DataFrame, batch_id: int) -> None:
        counters.write.mode("overwrite").parquet(sink_dir)

    writer = (load_counters(detail_stream, countries).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with small_state(detail_stream.sparkSession):  # one row per dataflow
        return writer.start()


def read_counters(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir)
