"""Streaming load monitor: a stop and restart from the checkpoint neither
loses nor double-counts rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from longstat.streaming.load_monitor import load_counters, read_counters, start_load_monitor


def test_monitor_survives_restart(spark, sf001, tmp_path):
    detail = spark.read.parquet(f"{sf001}/obs_detail.parquet")
    countries = spark.read.parquet(f"{sf001}/countries.parquet")
    loads = sorted(r[0] for r in detail.select("_loaded_at").distinct().collect())
    source, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    half = len(loads) // 2
    for phase in (loads[:half], loads[half:]):
        for i, t in enumerate(phase):
            detail.filter(F.col("_loaded_at") == t).coalesce(1).write.parquet(f"{source}/{t.isoformat()}-{i}")
        stream = (spark.readStream.schema(detail.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(source))
        start_load_monitor(stream, countries, sink, ckpt).awaitTermination()
    got = read_counters(spark, sink)
    want = load_counters(detail, countries)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.sum("n_rows")).first()[0] == detail.count()


def test_state_is_kept_in_few_partitions(spark, tmp_path):
    countries = spark.createDataFrame([("AA",)], "geo_code string")
    schema = "DATAFLOW string, geo string, OBS_VALUE string, OBS_FLAG string, _loaded_at timestamp"
    spark.createDataFrame([("X:F(1.0)", "AA", "1", None, None)], schema).write.parquet(str(tmp_path / "src"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "src"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        start_load_monitor(stream, countries, str(tmp_path / "sink"), str(tmp_path / "ckpt")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in (tmp_path / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(partitions) <= spark.sparkContext.defaultParallelism
