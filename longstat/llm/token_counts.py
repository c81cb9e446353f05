"""Token counts of documents without producing their tokens.

A subword tokenizer of this kind never merges across white space, so a text has
as many tokens as its space-separated words have together.  Each worker counts the
pieces of every distinct word once and joins them to the word frequencies of its
documents.  The join stays within the worker: moving the frequencies between
workers would shuffle more bytes than the texts have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Unicode white space, which the tokenizer drops; str.split() would also cut at the separators U+001C to U+001F
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
KNOWN_WORDS = 1_500_000  # that a worker remembers at once, about 200 MB; beyond it, it starts afresh


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_bytes, n_tokens.

    The counts are those of ``Tokenizer.encode(text, add_special_tokens=False)``
    without truncation.  ``tokenizer_file`` must hold a tokenizer that drops
    white space; executors get its content, not its path.  A NULL text counts as
    empty.  Rows that repeat a doc_id, or have none, are counted one by one.
    """
    content = _checked(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces = _known(content)
        for batch in batches:
            sizes, totals = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                frequencies = Counter(WORD.findall(text))
                if len(pieces) > KNOWN_WORDS:
                    pieces.clear()
                new = [word for word in frequencies if word not in pieces]
                pieces.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                sizes.append(len(text.encode()))
                totals.append(sum(map(mul, frequencies.values(), map(pieces.__getitem__, frequencies))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


@cache
def _known(content: str) -> tuple[Tokenizer, dict[str, int]]:
    """The tokenizer and the pieces of the words seen so far, shared by the tasks of a Python worker."""
    return Tokenizer.from_str(content), {}


def _checked(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    apart, together = (len(tokenizer.encode(text, add_special_tokens=False)) for text in ("a", "a \n a"))
    if together != 2 * apart:
        raise ValueError(f"{tokenizer_file} keeps white space; its words can't be counted apart")
    return content
