"""Small made-up texts for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba co du fe gi ha jo ku le mi no pu ra se ti vo wa xe yo zu".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3]))) for _ in range(n)]


def edited(rng: random.Random, text: str, edits: int) -> str:
    """The text with some of its words replaced."""
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), edits):
        parts[i] = "".join(rng.choices(SYLLABLES, k=3))
    return " ".join(parts)


def odd_texts(rng: random.Random) -> list[str | None]:
    """NULL, empty, blank and one-word texts, other scripts, a very long text and unusual white space."""
    return [
        None, None, "", "", " ", "\n\n", "one", "One", "a b c d", "a b c d e", "A b  c\td\ne",
        "日本語のテキスト", "naïve Café Ünïcode ΣΑΣ İstanbul", "x\x1cy\x1dz w　v", "é ́e",
        "end<|endoftext|>start <|startoftext|>", "1234567890 !!! ??? 's 't", " ".join(words(rng, 6000)), "z" * 5000,
    ]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A documents table with a few columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, text, "xx", "s", 1, "p", None) for i, text in rows],
        "doc_id long, text string, lang string, source string, size int, prefix string, id string",
    ).repartition(3)


def variants(seed: int) -> list[tuple[int, str | None]]:
    """Texts with exact copies and copies of growing distance, among unrelated and odd ones."""
    rng = random.Random(seed)
    texts = odd_texts(rng)
    for length in (3, 12, 40, 90):
        for _ in range(4):
            base = " ".join(words(rng, length))
            texts += [base, base, base.upper(), base + " ", *(edited(rng, base, min(n, length)) for n in (1, 1, 2, 3, 6))]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))
