"""Brute-force Python versions of the jobs, for comparison on small tables.

Everything here runs record by record on the driver over a few thousand rows;
it restates the rules directly (no Spark, no shared code with the library).
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from decimal import Decimal

UTC = dt.timezone.utc
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})\Z")
UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\Z")


class Bad(Exception):
    pass


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse_instant(v):
    """JSON value of a time field -> aware datetime (UTC, microseconds) or None."""
    if v is None:
        return None
    if isinstance(v, bool):
        raise Bad("bool")
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        micros = int((d * 1000000).to_integral_value(rounding="ROUND_DOWN"))
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)
    if isinstance(v, str):
        m = ISO.match(v)
        if not m:
            raise Bad("not iso")
        y, mo, d, h, mi, s, frac, zone = m.groups()
        try:
            base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                               int((frac or "0").ljust(9, "0")[:6]))
        except ValueError as e:
            raise Bad(str(e))
        if zone == "Z":
            off = dt.timedelta(0)
        else:
            sign = 1 if zone[0] == "+" else -1
            off = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return (base - off).replace(tzinfo=UTC)
    raise Bad("type")


def _load(value):
    if value is None or value == "":
        raise Bad("empty")
    try:
        obj = json.loads(value, parse_float=Decimal, parse_int=Decimal, parse_constant=_no_constant)
    except ValueError:
        raise Bad("json")
    if not isinstance(obj, dict):
        raise Bad("not object")
    return obj


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def decode_message(value):
    """Dict of the five message fields, or raise Bad."""
    obj = _load(value)
    out = {f: _text(obj.get(f)) for f in ("id", "senderId", "recipientId", "text")}
    out["timestamp"] = parse_instant(obj.get("timestamp"))
    return out


def decode_order(value):
    obj = _load(value)
    i = obj.get("id")
    if not isinstance(i, str) or not UUID.match(i):
        raise Bad("id")
    u = obj.get("username")
    if u is not None and not isinstance(u, str):
        raise Bad("username")
    return {"id": i.lower(), "username": u, "createdAt": parse_instant(obj.get("createdAt"))}


def distinct_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["partition"], r["seq"]), r)
    return list(seen.values())


# --- masking -------------------------------------------------------------------

def is_word(c: str) -> bool:
    cat = unicodedata.category(c)
    return cat[0] in "LM" or cat in ("Nd", "Pc") or c in "‌‍"


def fold(c: str) -> str:
    u = c.upper()
    u = u if len(u) == 1 else c
    lo = u.lower()
    return lo if len(lo) == 1 else u


def mask(text, words, hits=None):
    if text is None:
        return None
    for w in sorted(set(words), key=lambda s: s.encode("utf-8")):
        if not w:
            continue
        n = len(w)
        fw = "".join(fold(c) for c in w)
        folded = "".join(fold(c) for c in text)
        stars = "*" * (len(w.encode("utf-16-le")) // 2)
        out, i = [], 0
        while True:
            j = folded.find(fw, i)
            while j >= 0:
                before = text[j - 1] if j > 0 else None
                after = text[j + n] if j + n < len(text) else None
                start_ok = is_word(w[0]) != (before is not None and is_word(before))
                end_ok = is_word(w[-1]) != (after is not None and is_word(after))
                if start_ok and end_ok:
                    break
                j = folded.find(fw, j + 1)
            if j < 0:
                out.append(text[i:])
                break
            out.append(text[i:j])
            out.append(stars)
            i = j + n
        new = "".join(out)
        if hits is not None and new != text:
            hits.append(w)
        text = new
    return text


# --- rules -----------------------------------------------------------------------

def latest(rule_rows):
    """key -> latest record (tombstones kept)."""
    best = {}
    for r in rule_rows:
        if r["key"] is None:
            continue
        cur = best.get(r["key"])
        if cur is None or (r["seq"], r["partition"]) > (cur["seq"], cur["partition"]):
            best[r["key"]] = r
    return best


def active(rule_rows):
    return {k for k, r in latest(rule_rows).items() if r["value"] == "true"}


def with_effective(rule_rows):
    rows = sorted(rule_rows, key=lambda r: r["seq"])
    by_seq = {}
    for r in rows:
        by_seq[r["seq"]] = max(by_seq.get(r["seq"], r["ts"]), r["ts"])
    run, eff = None, {}
    for s in sorted(by_seq):
        run = by_seq[s] if run is None else max(run, by_seq[s])
        eff[s] = run
    return [dict(r, eff=eff[r["seq"]]) for r in rule_rows]


def state_at(eff_rows, t):
    return latest([r for r in eff_rows if r["eff"] <= t])


def block_key(m):
    r = m["recipientId"] if m["recipientId"] is not None else "null"
    s = m["senderId"] if m["senderId"] is not None else "null"
    return f"{r}:{s}"


def moderate(messages, block_rows, word_rows):
    blocks = active(block_rows)
    words = active(word_rows)
    out = []
    for m in messages:
        if block_key(m) in blocks:
            continue
        out.append(dict(m, text=mask(m["text"], words), original=m["text"]))
    return out


def moderate_asof(messages, block_rows, word_rows):
    beff, weff = with_effective(block_rows), with_effective(word_rows)
    out = []
    for m in messages:
        t = m["ts"]
        bstate = state_at(beff, t)
        b = bstate.get(block_key(m))
        if b is not None and b["value"] == "true":
            continue
        words = {k for k, r in state_at(weff, t).items() if r["value"] == "true"}
        out.append(dict(m, text=mask(m["text"], words), original=m["text"]))
    return out


def decode_all(chat_rows):
    good, bad = [], []
    for r in distinct_records(chat_rows):
        try:
            d = decode_message(r["value"])
        except Bad:
            bad.append(r)
            continue
        good.append({"key": r["key"], "partition": r["partition"], "seq": r["seq"], "ts": r["ts"], **d})
    return good, bad
