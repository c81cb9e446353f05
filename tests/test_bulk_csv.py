"""Large files split into blocks, against Python's csv module."""

from __future__ import annotations

import random

import pytest

from longstat.sources.bulk_csv import load_bulk_files, split_files
from longstat.sources.landed_csv import API_HEADER, split_fields

from .test_landed_csv import python_records

HEADER = ",".join(API_HEADER)


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def body(rng: random.Random, end: str) -> str:
    """A made-up file whose fields hold quotes, commas and line breaks, some of them longer than a block."""
    def field() -> str:
        text = "".join(rng.choices(["a", "1", " ", ",", '"', "\n", "\r\n", "é"], k=rng.choice([0, 1, 3, 8, 8, 400 if rng.random() < 0.1 else 2])))
        return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\r\n') or rng.random() < 0.2 else text

    return end.join([HEADER, *(",".join(field() for _ in API_HEADER) for _ in range(60))]) + rng.choice(["", end])


def test_records_are_those_of_the_whole_file(spark, tmp_path, small_blocks):
    rng = random.Random(5)
    bodies = {f"{i}.csv": ("\ufeff" if i == 1 else "") + body(rng, end) for i, end in enumerate(["\n", "\r\n", "\n"])}
    for name, text in bodies.items():
        (tmp_path / name).write_bytes(text.encode())
    files, records = split_files(spark, str(tmp_path))
    assert {row["status"] for row in files.collect()} == {None} and files.count() == 3
    for name, text in bodies.items():
        header, *rows = python_records(text)
        found = records.where(f"file_id LIKE '%/{name}'").select("is_header", split_fields(records["record"]).alias("fields")).collect()
        assert [row["fields"] for row in found if row["is_header"]] == [header]
        assert sorted(row["fields"] for row in found if not row["is_header"]) == sorted(rows)


def test_unreadable_files_stop_no_others(spark, tmp_path, small_blocks):
    row = "X:F(1),,A,GEN,TOTAL,T,AA,2000,{},,"
    bodies = {"good": [HEADER, *map(row.format, range(50))], "header": [HEADER], "open": [HEADER, row.format('"1'), row.format(2)],
              "stray": [HEADER, row.format('5" wide'), row.format('6" wide')], "short": [HEADER, "a,b"], "zero": []}
    for name, lines in bodies.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    report = load_bulk_files(spark, str(tmp_path), "bulk_sample").collect()
    assert {row["path"].rsplit("/")[-1]: tuple(row)[1:] for row in report} == {
        "good.csv": (None, 50), "header.csv": (None, 0), "open.csv": ("malformed quoting", 0),
        "stray.csv": ("malformed quoting", 0), "short.csv": ("record width differs from header", 0)}
    assert sorted(int(row["OBS_VALUE"]) for row in spark.table("bulk_sample").collect()) == list(range(50))
