"""SDMX structure documents (XML held in a table column).

Prefixes say nothing in XML: any document may bind them as it likes, or not use
them at all.  So each document is read once, in the task that holds it, by a
parser that resolves names by the declarations in scope.  It keeps what the
codelist build needs, coded components and labelled codes, as arrays;
everything after that is row-local array work, so no step here shuffles.
"""

from __future__ import annotations

import logging
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

STRUCTURE = "{urn:example:sdmx:structure}"
COMMON = "{urn:example:sdmx:common}"
LANGUAGE = "{http://www.w3.org/XML/1998/namespace}lang"
COMPONENT_KINDS = ("Dimension", "TimeDimension", "Attribute")

COMPONENT = pa.struct([("id", pa.string()), ("kind", pa.string()), ("codelist_id", pa.string())])
CODELIST = pa.struct([("id", pa.string()), ("codes", pa.list_(pa.struct([("code", pa.string()), ("label", pa.string())])))])
PARSED = ("doc_id bigint, dataflow string, fetched_at timestamp, "
          "components array<struct<id: string, kind: string, codelist_id: string>>, "
          "codelists array<struct<id: string, codes: array<struct<code: string, label: string>>>>")


def parse_structures(docs: DataFrame) -> DataFrame:
    """``doc_id, dataflow, fetched_at, components, codelists`` per document.

    ``components`` lists each coded Dimension, TimeDimension and Attribute;
    ``codelists`` each Codelist that has an id, with its labelled codes.  A document that
    is NULL or not well-formed has neither.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [_read(text.as_py()) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([p[0] for p in parsed], pa.list_(COMPONENT)),
                 pa.array([p[1] for p in parsed], pa.list_(CODELIST))],
                ["doc_id", "dataflow", "fetched_at", "components", "codelists"])

    return docs.select("doc_id", "dataflow", "fetched_at", "xml").mapInArrow(parse, PARSED)


def _read(xml: str | None) -> tuple[list[dict], list[dict]]:
    try:
        root = ET.fromstring(xml or "<none/>")
    except ET.ParseError as error:
        log.warning("a structure document is not well-formed: %s", error)
        return [], []
    kinds = {STRUCTURE + kind: kind for kind in COMPONENT_KINDS}
    components: dict[str, dict] = {}
    for element in root.iter():
        if element.tag in kinds and (name := element.get("id")) is not None and (codelist := _enumeration(element)) is not None:
            components[name] = {"id": name, "kind": kinds[element.tag], "codelist_id": codelist}  # the last definition wins
    lists = [{"id": element.get("id"), "codes": _labelled_codes(element)}
             for element in root.iter(STRUCTURE + "Codelist") if element.get("id") is not None]
    return list(components.values()), lists


def _enumeration(component: ET.Element) -> str | None:
    """The codelist that a component's enumeration refers to."""
    references = (ref.get("id") for enumeration in component.iter(STRUCTURE + "Enumeration") for ref in enumeration.iter("Ref"))
    return next((codelist for codelist in references if codelist is not None), None)


def _labelled_codes(codelist: ET.Element) -> list[dict]:
    """Codes with an id and a name: the first English one, else the first in any language."""
    codes = []
    for code in codelist.iter(STRUCTURE + "Code"):
        names = code.findall(COMMON + "Name")
        if code.get("id") is not None and names:
            name = next((n for n in names if n.get(LANGUAGE) == "en"), names[0])
            codes.append({"code": code.get("id"), "label": name.text or ""})
    return codes


def dsd_components(parsed: DataFrame) -> DataFrame:
    """Coded components per document: ``doc_id, dataflow, component_id, component_kind, codelist_id``.

    Components without an enumeration give no row; of several coded ones with
    one id, the document's last counts.
    """
    return parsed.select("doc_id", "dataflow", F.explode("components").alias("c")).select(
        "doc_id", "dataflow", F.col("c.id").alias("component_id"), F.col("c.kind").alias("component_kind"), "c.codelist_id")


def dsd_codes(parsed: DataFrame) -> DataFrame:
    """Every labelled code of every codelist: ``doc_id, dataflow, codelist_id, code, label``."""
    return (parsed.select("doc_id", "dataflow", F.explode("codelists").alias("list"))
            .select("doc_id", "dataflow", F.col("list.id").alias("codelist_id"), F.explode("list.codes").alias("c"))
            .select("doc_id", "dataflow", "codelist_id", "c.code", "c.label"))


def dsd_guard_report(parsed: DataFrame) -> DataFrame:
    """Per document, the counts behind the codelist build guards (row-local, no shuffle)."""
    n_codes = F.aggregate("codelists", F.lit(0), lambda n, codelist: n + F.size(codelist["codes"]))
    empty = F.transform(F.filter("codelists", lambda codelist: F.size(codelist["codes"]) == 0), lambda codelist: codelist["id"])
    return parsed.select(
        "doc_id", "dataflow", F.size("components").cast("bigint").alias("n_components"),
        F.size("codelists").cast("bigint").alias("n_codelists"), n_codes.cast("bigint").alias("n_codes"),
        (F.size("components") > 0).alias("has_components"), F.array_sort(empty).alias("empty_codelists"))
