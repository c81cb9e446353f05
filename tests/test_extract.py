"""The dashboard extract: file order, CSV quoting and the read-back law."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from longstat.operators.gold import GOLD_COLUMNS, GOLD_SCHEMA
from longstat.sources.extract import read_extract, write_extract

# Gold rows made up for the test: a note with a comma, a quote and a line break,
# NULL fields, and a double that needs all its digits.
ROWS = [
    ("F:T(1.0)", "BB", "BB", "Bee", True, False, 2020, 84.25, None, False, None, False, 3, 0.1 + 0.2,
     True, False, False, "documented", 'Said "no", then\nchanged'),
    ("F:T(1.0)", "AA", None, "Aye", None, True, 2021, None, 101.0, None, True, None, None, None,
     False, False, False, None, None),
    ("F:T(1.0)", "AA", None, "Aye", None, True, 2020, 70.0, 80.0, False, False, False, 1, 2.5,
     False, True, False, "flagged_undiagnosed", "x"),
    ("F:T(1.0)", "DR ", None, None, None, None, 2020, 70.0, 80.0, False, False, False, 1, 2.5,
     False, True, False, "documented", " spaces around "),
]


def test_extract_round_trip(spark, tmp_path):
    gold = spark.createDataFrame(ROWS, GOLD_SCHEMA)
    path = str(tmp_path / "extract")
    rows = write_extract(gold, path).orderBy("position").collect()
    assert [(r["country_code_eurostat"], r["year"]) for r in rows] == [("AA", 2020), ("AA", 2021), ("BB", 2020),
                                                                          ("DR ", 2020)]
    assert [r["position"] for r in rows] == [1, 2, 3, 4]
    back = read_extract(spark, path)
    restored = back.withColumn("anomaly_type", F.when(F.col("anomaly_type") != "none", F.col("anomaly_type")))
    assert sorted(restored.select(*GOLD_COLUMNS).collect()) == sorted(gold.collect())
    assert back.filter(F.col("anomaly_type") == "none").count() == 1
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(path + "/part-*.csv")))
    assert text.count(GOLD_COLUMNS[0] + ",") == 1
    assert text.splitlines()[0] == ",".join(GOLD_COLUMNS)
    assert '"Said ""no"", then\nchanged"' in text
