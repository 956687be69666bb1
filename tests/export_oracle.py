"""A brute-force, single-process reading of export rows, used only to check the Spark jobs."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

M2M = "ManyToManyRel"


def parse(xml: str):
    """(model, pk, fields) for a well-formed object, else None. Fields are dicts like the records frame."""
    try:
        root = ET.fromstring(xml.strip())
    except ET.ParseError:
        return None
    if root.tag != "object" or "model" not in root.attrib or "pk" not in root.attrib:
        return None
    fields = []
    for f in root:
        if f.tag != "field":
            continue
        objects = [o for o in f if o.tag == "object"]
        is_m2m = f.get("rel") == M2M or bool(objects)
        is_null = any(c.tag == "None" for c in f) and not is_m2m
        value = None if (is_m2m or is_null) else (f.text or "")
        refs = [o.get("pk") for o in objects] if is_m2m else None
        fields.append({"name": f.get("name"), "type": f.get("type"), "rel": f.get("rel"), "to": f.get("to"),
                       "value": value, "is_null": is_null, "refs": refs})
    return root.get("model"), root.get("pk"), fields


def text(f) -> str | None:
    return ",".join(f["refs"]) if f["refs"] is not None else f["value"]


def records(rows):
    """[(object_id, source_file, parsed-or-None, xml)]"""
    return [(oid, src, parse(xml), xml) for oid, src, xml in rows]


def model_counts(recs):
    n, keys = Counter(), defaultdict(set)
    for _, _, p, _ in recs:
        if p:
            n[p[0]] += 1
            keys[p[0]].add(p[1])
    return Counter((m, n[m], len(keys[m])) for m in n)


def pk_ranges(recs):
    import re
    out = {}
    for _, _, p, _ in recs:
        if not p:
            continue
        m, pk, _ = p
        lo, hi, bad = out.get(m, (None, None, 0))
        if re.fullmatch(r"-?[0-9]{1,18}", pk):
            v = int(pk)
            lo = v if lo is None else min(lo, v)
            hi = v if hi is None else max(hi, v)
        else:
            bad += 1
        out[m] = (lo, hi, bad)
    return Counter((m, *v) for m, v in out.items())


def field_catalog(recs):
    occ, objs, types = Counter(), Counter(), defaultdict(set)
    for _, _, p, _ in recs:
        if not p:
            continue
        seen = set()
        for f in p[2]:
            k = (p[0], f["name"])
            occ[k] += 1
            if f["name"] not in seen:
                objs[k] += 1
                seen.add(f["name"])
            if f["type"] is not None:
                types[k].add(f["type"])
    return Counter((m, n, occ[(m, n)], objs[(m, n)], tuple(sorted(types[(m, n)]))) for m, n in occ)


def null_stats(recs):
    objects = Counter(p[0] for _, _, p, _ in recs if p)
    occ, nulls, empties = Counter(), Counter(), Counter()
    for _, _, p, _ in recs:
        if not p:
            continue
        seen = set()
        for f in p[2]:
            if f["name"] in seen:
                continue
            seen.add(f["name"])
            k = (p[0], f["name"])
            occ[k] += 1
            nulls[k] += f["is_null"]
            empties[k] += (f["value"] == "" and f["refs"] is None) or (f["refs"] is not None and not f["refs"])
    return Counter((m, n, objects[m], occ[(m, n)], nulls[(m, n)], empties[(m, n)], objects[m] - occ[(m, n)],
                    round(nulls[(m, n)] / objects[m], 9)) for m, n in occ)


def samples(recs, k=5, width=100):
    vals = defaultdict(set)
    names = set()
    for _, _, p, _ in recs:
        if not p:
            continue
        for f in p[2]:
            names.add((p[0], f["name"]))
            t = text(f)
            if t:
                vals[(p[0], f["name"])].add(t)
    # Python orders str by code point, which is the order asked for.
    return Counter((m, n, tuple(v[:width] for v in sorted(vals[(m, n)])[:k])) for m, n in names)


def max_lengths(recs):
    best = {}
    for _, _, p, _ in recs:
        if not p:
            continue
        for f in p[2]:
            if f["rel"] is not None:
                continue
            k = (p[0], f["name"])
            cur = best.get(k, (None, None))
            if f["value"] is not None:
                ln = len(f["value"])
                if cur[0] is None or ln > cur[0] or (ln == cur[0] and p[1] < cur[1]):
                    cur = (ln, p[1])
            best[k] = cur
    return Counter((m, n, *v) for (m, n), v in best.items())


def duplicates(recs):
    groups = defaultdict(list)
    for oid, _, p, _ in recs:
        if p:
            groups[(p[0], p[1])].append((oid, json.dumps(p[2], sort_keys=True)))
    out = Counter()
    for (m, pk), copies in groups.items():
        if len(copies) >= 2:
            out[(m, pk, len(copies), len({c for _, c in copies}) == 1, min(o for o, _ in copies),
                 max(o for o, _ in copies))] += 1
    return out


def json_docs(recs):
    out = {}
    for oid, _, p, _ in recs:
        if p:
            fields = {}
            for f in p[2]:
                fields[f["name"]] = f["refs"] if f["refs"] is not None else f["value"]
            out[oid] = {"model": p[0], "pk": p[1], "fields": fields}
    return out


def staged(recs):
    latest = {}
    for oid, _, p, _ in recs:
        if p and ((p[0], p[1]) not in latest or oid > latest[(p[0], p[1])][0]):
            latest[(p[0], p[1])] = (oid, p[2])
    out = Counter()
    for (m, pk), (oid, fields) in latest.items():
        values = {}
        for f in fields:
            if f["name"] is not None:
                values[f["name"]] = text(f)
        out[(m, pk, oid, tuple(sorted(values.items())))] += 1
    return out


def dangling(recs):
    """References (key fields and nested keys) whose target model holds no object with that pk."""
    import re
    keys = {(p[0], p[1]) for _, _, p, _ in recs if p}
    models = {p[0] for _, _, p, _ in recs if p}
    out = set()
    for _, _, p, _ in recs:
        if not p:
            continue
        for f in p[2]:
            if f["rel"] is None or f["to"] is None:
                continue
            for k in (f["refs"] if f["refs"] is not None else [f["value"]]):
                if k is None or re.fullmatch(r"[ \t\n\x0b\f\r]*", k):
                    continue
                if (f["to"], k) not in keys:
                    out.add((p[0], p[1], f["name"], f["to"], k, f["to"] in models))
    return Counter(out)
