"""The corpus queries over a small table folder, column by column."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from longstat.llm import queries

from .rows import variants, words

# keys made up for the test
ACCESS_KEY, HEX_KEY = "AKIA" + "Q7" * 10, "0123456789abcdef" * 2
TEXTS = dict(variants(3)) | {
    900: f'Password = "hunter22x" then {ACCESS_KEY} é {HEX_KEY}, token:abc',
    901: " ".join(words(random.Random(1), 3000)),
    902: "first line of words here\nsecond line of other words\nfirst line of words here",
    903: "second line of other words",
}
SOURCES = {doc_id: None if doc_id % 5 == 0 else f"s{doc_id % 3}" for doc_id in TEXTS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    at = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "ab" if i % 2 else None, SOURCES[i], "other") for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").write.parquet(f"{at}/documents.parquet")
    return str(at)


def crc32(text: str) -> int:
    return zlib.crc32(text.encode())


def test_shards(spark, folder):
    found = queries.document_shards(spark, folder).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(TEXTS)
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text.encode()) + 1, crc32(text), "bytes", None)
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(8)) and all(sorted(slot) == list(range(len(slot))) for slot in slots.values())


def test_tokens(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json"))
    for row in queries.document_tokens(spark, folder).collect():
        text = TEXTS[row["doc_id"]] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 2048)


def test_languages(spark, folder):
    found = queries.document_languages(spark, folder).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(TEXTS)
    for row in found:
        letters = any(c.isalpha() for c in TEXTS[row["doc_id"]] or "")
        assert row["held_out"] == (crc32(str(row["doc_id"])) % 4 == 2)
        assert row["lang_pred"] == ("ab" if letters else "und") and 0 <= row["score"] <= 1


def test_exact_copies(spark, folder):
    copies = defaultdict(list)
    for i, text in TEXTS.items():
        copies[text or ""].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in copies.items() for i in ids}
    columns = ("keep_id", "group_size", "kept", "text_sha256")
    assert {row["doc_id"]: tuple(row[c] for c in columns) for row in queries.exact_copies(spark, folder).collect()} == want


def test_secrets(spark, folder):
    found = {row["doc_id"]: row for row in queries.document_secrets(spark, folder).collect()}
    assert set(found) == set(TEXTS)
    text, row = TEXTS[900], found[900]
    at = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    known = [at("assign", 'Password = "hunter22x'), at("access", ACCESS_KEY), at("hex", HEX_KEY)]
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 1, 1)
    assert row["base_sha256"] == hashlib.sha256(",".join(known).encode()).hexdigest()
    assert [span for span in row["spans"].split(",") if not span.startswith("novel")] == known
    assert found[902]["base_sha256"] == hashlib.sha256(b"").hexdigest() and found[902]["spans"] == ""


def test_packing(spark, folder):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, folder).collect():
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"], row["ids_crc32"]))
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in TEXTS.items():
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for n, (piece, at, length, digest) in enumerate(sorted(pieces[i])):
            assert (piece, at) == (n, start)
            assert digest == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[at : at + length]))
            start += length
        assert start == len(ids) and len(pieces[i]) == -(-len(ids) // 1024)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_report_agrees_with_the_removal(spark, folder):
    kept = {row["doc_id"]: row["text"] for row in queries.deduplicated_lines(spark, folder).collect()}
    want = defaultdict(lambda: [0] * 6)
    for i, text in TEXTS.items():
        lines = [] if text is None else text.split("\n")
        left = [] if text is None or i not in kept else kept[i].split("\n")
        if i not in kept:  # only blank lines are left of it, and those do not count as removed
            left = [line for line in lines if not line.strip(" \n\r\t")]
        size = lambda parts: sum(len(line.encode()) for line in parts)
        values = (1, len(left) < len(lines), len(lines), len(lines) - len(left), len((text or "").encode()), size(lines) - size(left))
        want[SOURCES[i]] = [a + b for a, b in zip(want[SOURCES[i]], values, strict=True)]
    found = {row["source"]: list(row)[1:] for row in queries.repeated_lines_by_source(spark, folder).collect()}
    assert found == dict(want) and sum(values[3] for values in found.values()) > 2
