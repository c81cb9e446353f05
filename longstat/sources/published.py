"""Tables with fixed names whose content is replaced as a whole.

Every version of a table is a catalog table of its own, named by a fingerprint
of its content, and a view with the fixed name points to the current one.
Readers see the old or the new version, never a mixture; earlier versions stay.
Publishing the same content again changes nothing and leaves no copy.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def database_location(spark: SparkSession) -> str:
    """The folder of the current database, which the cluster shares."""
    return spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri.rstrip("/")


def publish(frame: DataFrame, name: str, key: Sequence[str] = (), buckets: int = 1) -> DataFrame:
    """Make the frame the content of table ``name`` in the current database; returns the stored table.

    The frame is computed and written once; its fingerprint is gathered meanwhile.
    With a ``key``, rows are stored in ``buckets`` by it, one sorted file each, so
    that grouping or joining the returned table by the key needs no shuffle.
    """
    spark = frame.sparkSession
    database = spark.catalog.currentDatabase()
    run = uuid.uuid4().hex[:12]
    location, written = f"{database_location(spark)}/{name}-{run}", f"`{database}`.`{name}_{run}`"
    content = Observation()
    observed = (frame.repartition(buckets, *key) if key else frame).observe(content, *_content(frame))
    if key:
        observed.write.bucketBy(buckets, *key).sortBy(*key).option("path", location).saveAsTable(written, format="parquet")
    else:
        observed.write.parquet(location)
    layout = {"~layout": (buckets, *key)} if key else {}
    version = f"{name}_{_digest(frame, content.get | layout)}"
    if spark.catalog.tableExists(f"`{database}`.`{version}`"):
        if key:
            spark.sql(f"DROP TABLE {written}")
        _remove_own(frame, location)
    elif key:
        spark.sql(f"ALTER TABLE {written} RENAME TO `{database}`.`{version}`")
    else:
        spark.catalog.createTable(f"`{database}`.`{version}`", path=location, source="parquet", schema=frame.schema)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM `{database}`.`{version}`")
    return spark.table(f"`{database}`.`{version}`")


def content_fingerprint(frame: DataFrame) -> str:
    """16 hex digits that tell whether a table holds the same rows, in whatever order."""
    return _digest(frame, frame.agg(*_content(frame)).first().asDict())


def _digest(frame: DataFrame, content: dict) -> str:
    known = [frame.schema.json(), *(str(value) for _, value in sorted(content.items()))]
    return hashlib.sha256(" ".join(known).encode()).hexdigest()[:16]


def _content(frame: DataFrame) -> list[Column]:
    """The number of rows and two sums of row hashes, whatever the order; NULLs count by their place."""
    columns = [F.col(f"`{name}`") for name in frame.columns]
    nulls = [column.isNull() for column in columns]
    hashes = [F.xxhash64(*columns, *nulls), F.xxhash64(F.lit("second"), *columns, *nulls)]
    return [F.count(F.lit(1)).alias("rows"),
            *(F.sum(h.cast("decimal(38,0)")).alias(f"sum{i}") for i, h in enumerate(hashes))]


def _remove_own(frame: DataFrame, location: str) -> None:
    """Remove the folder that this call has just written."""
    context = frame.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
