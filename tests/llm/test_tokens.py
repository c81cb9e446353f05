"""Token counts and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from longstat.llm.packing import best_two_fit, pack_documents
from longstat.llm.token_counts import token_counts
from tests.llm.rows import documents, variants


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def first_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that packing the longest first into the first gap takes."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if at is None:
            gaps.append(capacity - length)
        else:
            gaps[at] -= length
    return len(gaps)


def test_counts_are_those_of_the_tokenizer(spark):
    rows = [*variants(5), (5, "repeated id"), (None, "no id"), (None, "no id")]
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert Counter(map(tuple, token_counts(documents(spark, rows), path("word_bpe_49k.json")).collect())) == expected
    assert token_counts(documents(spark, []), path("word_bpe_49k.json")).count() == 0


def test_a_tokenizer_that_keeps_white_space_is_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        token_counts(documents(spark, []), path("byte_bpe_50k.json"))


def test_packed_pieces_hold_all_tokens(spark):
    capacity = 128
    rows = [*variants(6), (5, "repeated id"), (None, "no id"), (6000, "a" + " " * 1_100_000 + "b")]
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
            start = end
    found = pack_documents(documents(spark, rows), path("byte_bpe_50k.json"), capacity, 2).collect()
    assert Counter(tuple(row)[:5] for row in found) == expected
    sequences = defaultdict(list)
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= first_fit([row["length"] for row in found], capacity)
    assert pack_documents(documents(spark, []), path("byte_bpe_50k.json"), capacity, 2).count() == 0


def test_two_documents_replace_the_shortest_where_they_fit_better():
    # greedy takes 60 and 30; 30 gives way to 21 and 19, which fill the gap
    (first, *_) = best_two_fit({60: 1, 30: 1, 21: 1, 19: 1}, 100)
    assert first == (1, Counter({60: 1, 21: 1, 19: 1}))


def test_plans_use_every_document_once():
    rng = random.Random(7)
    for _ in range(30):
        histogram = Counter(rng.choices(range(1, 101), k=rng.choice([1, 5, 2000])))
        used: Counter[int] = Counter()
        for repeats, plan in best_two_fit(histogram, 100):
            assert sum(length * n for length, n in plan.items()) <= 100
            used.update({length: n * repeats for length, n in plan.items()})
        assert used == histogram
