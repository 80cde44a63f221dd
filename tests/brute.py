"""A plain-Python model of the job semantics, row by row, used as the expected
result for the Spark jobs on small inputs.  Deliberately simple and slow."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from starkeep import spec

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
DATE_RE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def to_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def to_decimal(text, precision, scale):
    if text is None:
        return None
    t = text.strip(" ")
    if not DEC_RE.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** (precision - scale):
        return None
    return v


def to_date(text):
    if text is None:
        return None
    m = DATE_RE.fullmatch(text)
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def _field_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def decode(value):
    """The declared fields of a message, or None when the value is not one."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_int=str, parse_float=str)  # numbers keep their text
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return {f: _field_text(obj.get(f)) for f in spec.MESSAGE_FIELDS}


def reason(value):
    if value is None:
        return "null"
    if value.strip() == "":
        return "empty"
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    return "not_object" if not isinstance(obj, dict) else None


def typed(msg):
    out = {}
    for f in spec.MESSAGE_FIELDS:
        if f in spec.DROPPED_FIELDS:
            continue
        name = spec.typed_column_name(f)
        if f in spec.INT_FIELDS:
            out[name] = to_int(msg[f])
        elif f in spec.DECIMAL_FIELDS:
            out[name] = to_decimal(msg[f], *spec.DECIMAL_FIELDS[f])
        elif f in spec.DATE_FIELDS:
            out[name] = to_date(msg[f])
        else:
            out[name] = msg[f]
    return out


def messages(records):
    """[(seq, raw fields)] for records given as dicts with seq and value."""
    out = []
    for r in sorted(records, key=lambda r: r["seq"]):
        m = decode(r["value"])
        if m is not None:
            out.append((r["seq"], m))
    return out


def star(typed_messages):
    """{table: {key: row}} with the last arrival winning per key."""
    tables = {t.name: {} for t in spec.STAR}
    for seq, tm in sorted(typed_messages, key=lambda x: x[0]):
        for t in spec.STAR:
            row = {c.name: tm[c.source] for c in t.columns}
            key = tuple(row[k] for k in t.keys)
            if all(k is not None for k in key):
                tables[t.name][key] = row
    return tables
