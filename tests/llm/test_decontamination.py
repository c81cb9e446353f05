from __future__ import annotations

import itertools
import random

from longstat.llm import decontamination
from longstat.llm.decontamination import SeedIndex, benchmark_overlaps, without_benchmark_text
from tests.llm.rows import documents, edited, odd_texts, words


def tables(spark, rng):
    items = [(i, " ".join(words(rng, rng.randint(8, 60)))) for i in range(40)] + [(90, None), (91, ""), (92, "ba co du")]
    clean = [(i, text) for i, text in enumerate([" ".join(words(rng, 300)) for _ in range(150)] + odd_texts(rng))]
    leaked = []
    for i, (item_id, text) in enumerate(items[:40]):
        around = [" ".join(words(rng, rng.randint(0, 200))) for _ in range(2)]
        passage = edited(rng, text, len(text.split()) // 12).upper() if i % 2 else text.replace(" ", ", ", 3)
        leaked.append((1000 + item_id, f"{around[0]}\n{passage}. {around[1]}"))
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items + items[:3]], "item_id long, text string, doc_id int")
    return clean, leaked, benchmark


def test_leaks_are_found_and_clean_documents_left_alone(spark, monkeypatch):
    clean, leaked, benchmark = tables(spark, random.Random(10))
    table = documents(spark, clean + leaked)
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(table, benchmark).collect()}
    assert found == {(doc_id, doc_id - 1000) for doc_id, _ in leaked}
    kept = without_benchmark_text(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _ in clean]
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 300)  # an index in several turns finds the same
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(table, benchmark).collect()} == found


def test_overlaps_are_found_wherever_four_in_five_words_agree():
    item = [f"w{i}" for i in range(60)]
    around = [f"x{i}" for i in range(30)]

    def found(length, replaced, copied=None):
        passage = ["other" if i in replaced else word for i, word in enumerate(item[:length])][:copied]
        return SeedIndex([(7, " ".join(item[:length])), (8, " ".join(around))]).overlaps(" ".join(["y", *passage, "z", "z"]))

    assert found(15, {11}) == [(7, 1, 15)]
    assert found(60, set(range(2, 60, 5))) == [(7, 1, 60)]
    for bad in itertools.combinations(range(15), 3):
        assert found(15, bad), bad
    assert found(60, set(), 40) == [(7, 1, 40)]
    assert found(60, set(), 9) == []
    assert found(15, {2, 5, 8, 11}) == []
    for length in range(1, 8):
        assert found(length, set()) == [(7, 1, length)]
        assert found(length, {length - 1}) == []


def test_empty_tables(spark):
    clean, _, benchmark = tables(spark, random.Random(11))
    assert benchmark_overlaps(documents(spark, []), benchmark).count() == 0
    assert benchmark_overlaps(documents(spark, clean), benchmark.limit(0)).count() == 0
    assert without_benchmark_text(documents(spark, clean), benchmark.limit(0)).count() == len(clean)
