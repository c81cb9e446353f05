"""Secrets in texts: known formats, and strings too novel to be anything else.

Patterns find assignments to secret-like names, access keys and hex digests.
What they miss is judged by novelty: a candidate string near a sensitive word
is compressed after its surroundings, with a dictionary of common identifiers.
Names, paths and prose shrink to little; keys cost nearly all the bits that
their alphabet can carry.  The lines of a wrapped key share their context.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# kind, pattern, group whose length counts, least length; letters of an assignment in either case
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")  # 20 characters or more
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Candidates for the novelty test: long strings of letters and digits mixed; an inner line of a wrapped key may lack digits
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
WRAP = re.compile(r"[\x20\t\r\"'+,]*[\n\\][\s\"'+,\\]*")  # between the lines of a key; line breaks may be escaped
LAST_LINE = re.compile(WRAP.pattern + r"([A-Za-z0-9+/]+={0,2})(?:[\s\"'+,]|\\[rn]?)*-----END")
SENSITIVE = re.compile(r"auth|bearer|cert|credential|key|passphrase|passw|private|pwd|secret|session|signature|token", re.I)
CONTEXT = 80  # characters on either side that are searched for a sensitive word and primed with

# Compressed bytes per character of a short novel string: random ones need 0.9 to 1, names and paths less.
# The longer a random string, the closer it gets to the bits of its alphabet; a few bytes more remain.
NOVEL = 0.9
REPEATED = 0.45  # adjoining lines that cost less together repeat each other; even random hex digits cost 0.5
ALPHABETS = (  # pattern, bits per character, bytes more
    (re.compile(r"[0-9A-F=-]+|[0-9a-f=-]+"), 4.0, 8),
    (re.compile(r"[0-9A-Z=]+|[0-9a-z=]+"), 5.0, 4),
    (re.compile(r".+"), 5.85, 6),  # of 58 to 64 characters
)

IDENTIFIERS = (
    "access account address admin api application array assert async attribute author authorization await base64 "
    "boolean branch break buffer build bytes cache callback certificate class client cluster code column commit "
    "config connection const container content context continue cookie count create credential data database date "
    "debug default delete description device directory document domain double element email endpoint environment "
    "error event exception export false field file filter final float format from function get group handler hash "
    "header host http https id image import index info input instance int integer interface internal item json key "
    "label language length level library license line link list local log login long main map message method model "
    "module name namespace network new node null number object option order output package page parameter parse "
    "password path pattern payload port private process profile project property protected protocol public query "
    "queue random range read record reference region register release remote request resource response result "
    "return role root route rule schema scope script search secret section select self server service session set "
    "setting signature size socket source start state static status stream string struct style system table tag "
    "target task template test text thread time timestamp title token true type update upload url user username "
    "utils value variable version view void volume window worker write 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ "
)

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end) of the known formats, by start, in code points."""
    found: list[tuple[int, int, Span]] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), 0, ("assign", *m.span())) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    found += [(m.start(), 1, ("access", *m.span())) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, ("hex", *m.span())) for m in HEX.finditer(text)]
    return [span for *_, span in sorted(found)]


class NoveltyTest:
    """Marginal compressed size of a string after its surroundings."""

    def __init__(self) -> None:
        dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=dictionary, write_content_size=False)

    def novel(self, text: str, known: list[Span]) -> list[Span]:
        """Incompressible strings in a sensitive context that no known span touches.

        A sensitive word near one line of a wrapped key counts for all its lines.
        """
        found = []
        known = _merged(known)
        for lines in _wrapped(text):
            if not any(SENSITIVE.search(text, max(0, s - CONTEXT), s) or SENSITIVE.search(text, e, e + CONTEXT) for s, e in lines):
                continue
            around = text[lines[-1][1] : lines[-1][1] + CONTEXT] + text[max(0, lines[0][0] - CONTEXT) : lines[0][0]]
            if len(lines) > 1 and self._cost("".join(text[s:e] for s, e in lines), around) < REPEATED * sum(e - s for s, e in lines):
                continue
            for start, end in lines:
                if not _touched(start, end, known) and self._incompressible(text[start:end], around):
                    found.append(("novel", start, end))
            last = LAST_LINE.match(text, lines[-1][1])
            if last and found and found[-1][2] == lines[-1][1] and not _touched(*last.span(1), known):
                found.append(("novel", *last.span(1)))
        return found

    def _incompressible(self, string: str, around: str) -> bool:
        bits, more = next((bits, more) for alphabet, bits, more in ALPHABETS if alphabet.fullmatch(string))
        return self._cost(string, around) >= min(NOVEL * len(string), bits / 8 * len(string) + more)

    def _cost(self, string: str, around: str) -> int:
        return self._size((around + string).encode()) - self._size(around.encode())

    def _size(self, data: bytes) -> int:
        return len(self.compressor.compress(data))


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The places that spans, sorted by start, cover, without overlaps."""
    merged: list[tuple[int, int]] = []
    for _, start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _touched(start: int, end: int, merged: list[tuple[int, int]]) -> bool:
    before = bisect_left(merged, (end,)) - 1  # the last that starts before the end
    return before >= 0 and merged[before][1] > start


def _wrapped(text: str) -> list[list[tuple[int, int]]]:
    """Candidates, those on adjoining lines together."""
    found: list[list[tuple[int, int]]] = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        digits = DIGIT.search(text, start, end)
        before, last = found[-1][-1] if found else (0, 0)
        if found and (digits or end - start == last - before) and WRAP.fullmatch(text, last, start):
            found[-1].append((start, end))
        elif digits:
            found.append([(start, end)])
    return found


def secret_spans(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id and spans, an array of (kind, start, end).

    Kinds are ``assign``, ``access``, ``hex`` and ``novel``; ends are exclusive
    and counted in code points.  Spans are ordered by start, then kind as
    listed.  A NULL or empty text has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test, order = NoveltyTest(), ("assign", "access", "hex", "novel")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_secrets(text)
                spans = sorted(known + test.novel(text, known), key=lambda s: (s[1], order.index(s[0])))
                found.append([dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
