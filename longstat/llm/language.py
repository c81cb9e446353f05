"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text recognises every phrase
that occurs in it.  A document is parsed into the longest phrases each language
knows.  The fewer phrases it takes, after normalising for the amount of labelled
text, the closer the document is to the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# The classifier's whole sample: so many documents per language, a passage of each
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 300, 200
LETTERS = 120  # distinct letters that the automata tell apart, most frequent first
STRIDE = 512  # letters parsed one after the other; as many stretches as a batch has go side by side
BATCH_LETTERS = 4_000_000


@dataclass
class CrossParser:
    """Suffix automata of several languages over one alphabet.

    ``codes`` maps code points to letters: 0 for anything between words, 1 for
    letters unknown to all languages.  ``steps`` holds for each language, state
    and letter twice the next state's row, plus 1 where a new phrase begins.
    """

    languages: list[str]
    codes: np.ndarray
    width: int
    steps: list[np.ndarray]
    weights: list[float]

    @classmethod
    def learn(cls, samples: dict[str, list[str]]) -> CrossParser:
        """Build the automata from labelled passages; languages without a letter are left out.

        A phrase weighs the bits that point to it in the sample, and at least those
        of a letter: else a tiny sample, which takes a phrase per letter, came cheapest.
        """
        joined = {language: " ".join(" ".join(passages).lower().split()) for language, passages in sorted(samples.items())}
        joined = {language: text for language, text in joined.items() if any(map(str.isalpha, text))}
        counts = Counter(c for text in joined.values() for c in text if c.isalpha())
        common = counts.most_common(LETTERS)
        codes = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
        for i, (letter, _) in enumerate(common):
            codes[ord(letter)] = i + 2
        width = len(common) + 3  # and one that pads
        steps = [_automaton(_letters(text, codes).tolist(), width) for text in joined.values()]
        weights = [np.log2(max(len(text), len(counts)) + 2) for text in joined.values()]
        return cls(list(joined), codes, width, steps, weights)

    def predict(self, texts: list[str | None]) -> list[tuple[str | None, float]]:
        """The nearest language and a score: half for a tie with the second, towards 1 with the distance.

        A text without letters is ``und``.  If no language was learned, others have None.
        """
        letters = [_letters((text or "").lower(), self.codes) for text in texts]
        lanes = np.array([-(-len(x) // STRIDE) for x in letters], np.int64)
        first = np.concatenate([[0], np.cumsum(lanes)])
        flat = np.full(first[-1] * STRIDE, self.width - 1, np.uint8)
        for start, x in zip(first, letters, strict=False):
            flat[start * STRIDE : start * STRIDE + len(x)] = x
        columns = np.ascontiguousarray(flat.reshape(-1, STRIDE).T)
        costs = np.zeros((len(self.languages), len(texts)))
        for cost, steps, weight in zip(costs, self.steps, self.weights, strict=True):
            phrases = np.concatenate([[0], np.cumsum(_phrases(columns, steps))])
            cost[:] = (phrases[first[1:]] - phrases[first[:-1]]) * weight
        found = []
        for x, cost in zip(letters, costs.T, strict=True):
            if not x.any():
                found.append((UNDETERMINED, 0.0))
                continue
            if not self.languages:
                found.append((None, 0.0))
                continue
            best, second = (*np.sort(cost)[:2], np.inf)[:2]
            score = 1.0 if np.isinf(second) else float(second / (best + second))
            found.append((self.languages[int(cost.argmin())], score))
        return found


def _letters(text: str, codes: np.ndarray) -> np.ndarray:
    """The letters of a text; whatever lies between words becomes one 0."""
    found = codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return found[(found > 0) | (np.concatenate([[0], found[:-1]]) > 0)] if len(found) else found


def _automaton(text: list[int], width: int) -> np.ndarray:
    """The suffix automaton of a text as a table of steps, flattened."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        state = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and letter not in following[at]:
            following[at][letter] = state
            at = link[at]
        if at >= 0:
            target = following[at][letter]
            if length[target] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and following[at].get(letter) == target:
                    following[at][letter] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
    begin = np.ones(width, np.int32)
    for letter, state in following[0].items():
        begin[letter] = 2 * state * width + 1
    steps = np.tile(begin, (len(following), 1))
    for state, targets in enumerate(following[1:], 1):
        for letter, target in targets.items():
            steps[state, letter] = 2 * target * width
    steps[:, width - 1] = 2 * width * np.arange(len(following))  # padding changes nothing
    return steps.ravel()


def _phrases(columns: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many phrases each stretch takes; all stretches take a step at a time."""
    state = np.zeros(columns.shape[1], np.int32)
    count = np.zeros(columns.shape[1], np.int32)
    for letters in columns:
        step = steps.take(state + letters)
        count += step & 1
        state = step >> 1
    return count


def learn_languages(labelled: DataFrame) -> CrossParser:
    """Learn from the columns text and lang of labelled documents.

    Takes a passage of ``SAMPLE_CHARS`` characters from about
    ``SAMPLE_DOCUMENTS`` distinct texts per language, or from all if it has
    fewer, chosen and placed by a hash of the text.  Rows without a letter or
    lang are left out; if none is left, the parser knows no language.
    """
    rows = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select("text", "lang")
    distinct = F.count_distinct(F.xxhash64("text")).alias("n")
    sizes = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(distinct).collect()}
    if not sizes:
        return CrossParser.learn({})
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    letters = F.trim(F.regexp_replace("text", r"\P{L}+", " "))
    start = 1 + F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.length(letters) - SAMPLE_CHARS, F.lit(1)))
    passages = rows.where(chance < shares[F.col("lang")]).select(
        "lang", F.substring(letters, start.cast("int"), F.lit(SAMPLE_CHARS)).alias("passage")
    )
    samples: dict[str, list[str]] = {lang: [] for lang in sizes}
    for row in passages.distinct().orderBy("lang", "passage").collect():
        samples[row["lang"]].append(row["passage"])
    return CrossParser.learn(samples)


def identify_language(documents: DataFrame, parser: CrossParser) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, judged by its whole text.

    A text that is NULL or has no letter is ``und`` with score 0; any other is NULL
    with score 0 if the parser knows no language.  All other
    columns are passed through; columns of these two names are replaced.
    """
    added = {"lang_pred": "string", "score": "double"}
    kept = [name for name in documents.columns if name.lower() not in added]
    shared = documents.sparkSession.sparkContext.broadcast(parser)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        for batch in batches:
            found: list[tuple[str | None, float]] = []
            texts, letters = [], 0
            for value in batch.column("text"):
                texts.append(value.as_py())
                letters += len(texts[-1] or "")
                if letters > BATCH_LETTERS:
                    found += parser.predict(texts)
                    texts, letters = [], 0
            found += parser.predict(texts)
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*kept, *added],
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema), "lang_pred string", "score double"])
    return documents.select(*kept).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, on which accuracy is measured."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
