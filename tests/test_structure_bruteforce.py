"""Structure queries against a brute-force reading of every stored document.

The brute force walks each document with ElementTree, which matches elements
by namespace URI and local name, and applies the rules directly: English name
else the first name, last definition of a repeated component id, first use
of a codelist by (fetched_at, doc_id, component_id), guards per document.
"""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import duckdb
import pytest

from longstat.operators import codelists as cl
from longstat.sources.structure import dsd_codes, dsd_components, dsd_guard_report, parse_structures

from .conftest import data_dir

S = "{urn:example:sdmx:structure}"
C = "{urn:example:sdmx:common}"
LANG = "{http://www.w3.org/XML/1998/namespace}lang"


def brute(docs):
    codes, comps, guards = [], [], {}
    for doc_id, dataflow, fetched_at, xml in docs:
        root = ET.fromstring(xml)
        lists = [cl_ for cl_ in root.iter(S + "Codelist") if cl_.get("id") is not None]
        n_codes, empty = 0, []
        for lst in lists:
            got = 0
            for code in lst.findall(S + "Code"):
                names = code.findall(C + "Name")
                english = [n for n in names if n.get(LANG) == "en"]
                pick = english[0] if english else (names[0] if names else None)
                if code.get("id") is None or pick is None:
                    continue
                codes.append((doc_id, dataflow, lst.get("id"), code.get("id"), pick.text or ""))
                got += 1
            n_codes += got
            if got == 0:
                empty.append(lst.get("id"))
        found = {}
        for el in root.iter():
            if el.tag in (S + "Dimension", S + "TimeDimension", S + "Attribute") and el.get("id"):
                refs = [r.get("id") for e in el.iter(S + "Enumeration") for r in e.findall("Ref") if r.get("id")]
                if refs:
                    found[el.get("id")] = (el.tag[len(S):], refs[0])
        for cid, (kind, ref) in found.items():
            comps.append((doc_id, dataflow, cid, kind, ref, fetched_at))
        guards[doc_id] = (len(found), len(lists), n_codes, len(found) > 0, sorted(empty))
    owners = {}
    for doc_id, dataflow, cid, kind, ref, fetched_at in sorted(comps, key=lambda c: (c[5], c[0], c[2])):
        owners.setdefault(ref, (doc_id, dataflow, cid, fetched_at))
    built = [(ref, owners[ref][2], code, label, owners[ref][1])
             for (doc_id, _, ref, code, label) in codes if ref in owners and owners[ref][0] == doc_id]
    return codes, comps, guards, owners, built


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_structure_queries_match_brute_force(spark, folder):
    path = os.path.join(data_dir(folder), "structure_docs.parquet")
    docs = duckdb.connect().execute(
        f"SELECT doc_id, dataflow, fetched_at::TIMESTAMP, xml FROM read_parquet('{path}')").fetchall()
    codes, comps, guards, owners, built = brute(docs)
    parsed = parse_structures(spark.read.parquet(path))

    assert sorted(tuple(r) for r in dsd_codes(parsed).collect()) == sorted(codes)
    assert sorted(tuple(r) for r in dsd_components(parsed).collect()) == sorted(c[:5] for c in comps)
    got_guards = {r["doc_id"]: (r["n_components"], r["n_codelists"], r["n_codes"], r["has_components"],
                                list(r["empty_codelists"])) for r in dsd_guard_report(parsed).collect()}
    assert got_guards == guards
    got_owners = {r["codelist_id"]: (r["doc_id"], r["dataflow"], r["component_id"])
                  for r in cl.codelist_owner(parsed).collect()}
    assert got_owners == {k: v[:3] for k, v in owners.items()}
    got_built = sorted((r["codelist_id"], r["component_id"], r["code"], r["label"], r["dataflow"])
                       for r in cl.build_codelists_frame(parsed).collect())
    assert got_built == sorted(built)
