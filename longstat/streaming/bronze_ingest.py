"""Continuous Bronze ingest of landed API files.

Each micro-batch is a set of newly landed files.  ``foreachBatch`` runs the
same parse as the batch ingest and writes the batch's accepted rows and its
quarantine list into folders named by the batch id, replacing them whole.
The checkpoint records which files each batch id covered, so after a stop
the same batch id is replayed with the same files and overwrites its own
output: no file is lost and none is loaded twice, while a body landed under
two ids is two files and loads twice, as in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from longstat.sources import ingest
from longstat.sources import landed_csv as lc

BRONZE_COLUMNS = ["DATAFLOW", "LAST_UPDATE", "freq", "wst_oper", "waste", "unit", "geo", "TIME_PERIOD",
                  "OBS_VALUE", "OBS_FLAG", "CONF_STATUS", "_source_uri", "_loaded_at"]


def start_bronze_ingest(landed_stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of landed files into ``out_dir``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_landed(batch, f"{out_dir}/_staging/batch_id={batch_id}")
        (lc.api_rows(parsed.files, parsed.records)
         .write.mode("overwrite").parquet(f"{out_dir}/bronze/batch_id={batch_id}"))
        lc.rejected(parsed.files).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    writer = (landed_stream.filter(F.col("file_format") == "sdmx_csv")
              .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bronze(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows the stream has appended so far."""
    return spark.read.parquet(f"{out_dir}/bronze").select(*BRONZE_COLUMNS)
