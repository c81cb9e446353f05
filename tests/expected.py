"""Silver and Gold rows worked out in plain Python from their definitions."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
UNDIAGNOSED = "Rate exceeds 100% or shows a large year-over-year swing; not independently investigated."


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def number(text: str | None) -> float | None:
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def country_columns(base: str) -> dict[str | None, tuple]:
    return {c["geo_code"]: (c["iso_alpha2"], c["country_name"], c["is_eu_member"], c["is_aggregate"]) for c in rows(base, "countries")}


def silver(base: str, labels: dict[tuple[str, str], str], detail: bool) -> list[tuple]:
    """One row per observation; ``labels`` by codelist and code."""
    countries, out = country_columns(base), []
    for o in rows(base, "obs_detail" if detail else "obs_totals"):
        flag = o["OBS_FLAG"]
        row = [o["DATAFLOW"], o["geo"], *countries.get(o["geo"], (None,) * 4), int(o["TIME_PERIOD"])]
        row += [o["wst_oper"], labels.get(("WST_OPER", o["wst_oper"]))]
        if detail:
            waste = o["waste"]
            row += [waste, labels.get(("WASTE", waste)), None if waste is None else waste == "EXP"]
        row += [o["unit"], labels.get(("UNIT", o["unit"])), number(o["OBS_VALUE"]), *(flag == f for f in "eiu")]
        row += [flag == "p"] * detail + [flag, labels.get(("OBS_FLAG", flag))]
        out.append(tuple(row))
    return out


def gold(base: str) -> list[tuple]:
    """One row per dataflow, geo and year, and per matching note."""
    indicators = [("RCY_REU", "PC"), ("RCV_REU", "PC"), ("GEN", "NR"), ("GEN", "T")]
    groups = defaultdict(lambda: ([None] * 4, [False] * 3))
    for o in rows(base, "obs_totals"):
        values, flags = groups[o["DATAFLOW"], o["geo"], int(o["TIME_PERIOD"])]
        value = number(o["OBS_VALUE"])
        if value is not None and (o["wst_oper"], o["unit"]) in indicators:
            i = indicators.index((o["wst_oper"], o["unit"]))
            values[i] = value if values[i] is None else max(values[i], value)
        for i, flag in enumerate("eiu"):
            flags[i] |= o["OBS_FLAG"] == flag
    notes = defaultdict(list)
    for note in rows(base, "anomaly_notes"):
        notes[note["country_code_iso"], note["year"]].append(note["cause_note"])
    countries, out, last = country_columns(base), [], {}
    for (flow, geo, year), (values, flags) in sorted(groups.items(), key=lambda g: (g[0][0] or "", g[0][1] or "", g[0][2])):
        rates, before = values[:2], last.get((flow, geo), [None, None])
        last[flow, geo] = rates
        odd = any(r is not None and (r > 100 or (b is not None and abs(r - b) > 15)) for r, b in zip(rates, before, strict=True))
        met = [None if r is None else r >= least for r, least in zip(rates, (85, 95), strict=True)]
        both = False if False in met else None if None in met else True
        count = None if values[2] is None else int(Decimal(values[2]).quantize(Decimal(1), ROUND_HALF_UP))
        country = countries.get(geo, (None,) * 4)
        known = notes.get((country[0], year), []) if country[0] is not None else []
        for kind, note in [("documented", n) for n in known] or [("flagged_undiagnosed", UNDIAGNOSED) if odd else (None, None)]:
            out.append((flow, geo, *country, year, *rates, *met, both, count, values[3], *flags, kind, note))
    return out
