"""Plain-Python statements of the roster and booking-text rules, row by row.

They are deliberately naive (loops over rows, Python's own regex and unicodedata) and
serve as brute-force references for the Spark jobs on small tables.
"""

from __future__ import annotations

import datetime
import json
import re
import unicodedata

ZERO_WIDTH = "​‌‍﻿"
PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)")


def strip_ws(s):
    return None if s is None else "".join(ch for ch in s if not ch.isspace())


def clean(s):
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFKC", s) if not ch.isspace() and ch not in ZERO_WIDTH)


def plain_number(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if PLAIN.fullmatch(t) else None


def _date(y, m, d):
    try:
        return datetime.date(int(y), int(m), int(d))
    except ValueError:
        return None


def roster_date(s, year=2025):
    if s is None:
        return None
    t = s.strip()
    head = t.split(" ")[0]
    if re.match(r"[0-9]{1,2}/[0-9]{1,2}", t):
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})", head)
        return _date(year, m.group(1), m.group(2)) if m else None
    m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})|([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", head)
    if not m:
        return None
    g = [x for x in m.groups() if x is not None]
    return _date(*g)


def alias_map(synonyms):
    best = {}
    for row_id, canonical, alias in sorted(synonyms, key=lambda r: r[0]):
        best[clean(alias)] = clean(canonical)
    return best


def standardize(lines, synonyms):
    """lines: (row_id, roster_id, side, name, start, end, room_type, price) -> standardized rows."""
    amap = alias_map(synonyms)
    out = []
    for row_id, roster_id, side, name, start, end, room_type, price in lines:
        if name is None:
            continue
        for part_no, part in enumerate(re.split("[、,，/]", name), start=1):
            n = clean(part).lower()
            if not n:
                continue
            room = clean(room_type)
            if side == 2 and room is not None:
                room = amap.get(room, room)
            out.append((row_id, part_no, roster_id, side, n, roster_date(start), roster_date(end), room,
                        plain_number(price)))
    return out


def document_text(text, payload):
    if text is not None:
        return "text", text
    if payload is not None:
        try:
            obj = json.loads(payload)
        except ValueError:
            obj = None
        if isinstance(obj, dict) and isinstance(obj.get("content"), str):
            return "payload", obj["content"]
    return "none", ""


TEAM = re.compile(r"((?:CON|FIT|WA)\d+)\s*/\s*(\w+)", re.I)
DATE = re.compile(r"\d{1,2}/\d{1,2}")
PRICE = re.compile(r"\b\d+\.\d{2}\b")


def extract(text, codes):
    """-> (team_name, team_type, arrival, departure, lines, error, room_tokens, price_tokens, pairs)."""
    m = TEAM.search(text)
    team = f"{m.group(1)}/{m.group(2)}" if m else None
    kind = None
    if team:
        kind = {"CON": "会议团", "FIT": "散客团"}.get(team[:3].upper(), "旅游团")
    toks = sorted(set(DATE.findall(text)))

    def md(tok):
        a, b = tok.split("/")
        return f"{int(a)}月{int(b)}日"

    room_re = re.compile(r"(" + "|".join(sorted(codes, key=lambda c: (-len(c), c))) + r")\s*(\d+)", re.I)
    rooms = [(r.start(), r.end(), r.group(1).upper(), int(r.group(2))) for r in room_re.finditer(text)]
    prices = [(p.start(), p.end(), float(p.group(0))) for p in PRICE.finditer(text)]
    used, pairs = set(), []
    for start, end, code, n in rooms:
        nxt = [p for p in prices if p[0] > end and p[0] not in used]
        if not nxt:
            continue
        p = min(nxt)
        if p[2] > 0:
            used.add(p[0])
            pairs.append((start, code, n, p[0], int(p[2])))
    lines = [(c, n, pr) for _, c, n, _, pr in sorted(pairs, key=lambda x: (x[2], x[0]))]
    error = None if team else "no_team"
    if error is None and not toks:
        error = "no_date"
    if error is None and not lines:
        error = "no_room"
    ok = error is None
    return (team, kind if ok else None, md(toks[0]) if ok else None, md(toks[-1]) if ok else None,
            lines if ok else None, error, rooms, prices, pairs, toks)
