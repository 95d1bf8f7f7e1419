"""Brute-force models of the jobs in plain Python, for tests.

Each function takes rows as Python values and computes the expected result
the slow, obvious way with the standard ``json`` module, so tests can compare
the Spark jobs against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
from collections import Counter, defaultdict

WS = " \t\r\n"
BLOCKED = {"Оружие", "Алкоголь"}


def _no_constants(name):
    raise ValueError(f"non-standard constant {name}")


def strict_object(text):
    """The parsed dict when ``text`` is exactly one standard JSON object."""
    if text is None or text == "":
        return None
    if text[:1] == "﻿":
        return None
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return value


def decode(value):
    """(text, bad_utf8) of topic bytes."""
    if value is None:
        return None, False
    try:
        return bytes(value).decode("utf-8"), False
    except UnicodeDecodeError:
        return None, True


def json_string(doc, key):
    v = doc.get(key) if doc is not None else None
    return v if isinstance(v, str) else None


def moderation(goods, blocked=BLOCKED):
    """{offset: (outcome, doc)} for goods rows (dicts with offset, value)."""
    out = {}
    for row in goods:
        text, bad = decode(row["value"])
        if bad:
            out[row["offset"]] = ("invalid_utf8", None)
            continue
        doc = strict_object(text)
        if doc is None:
            out[row["offset"]] = ("malformed_json", None)
        elif "category" not in doc:
            out[row["offset"]] = ("missing_key", doc)
        elif isinstance(doc["category"], str) and doc["category"] in blocked:
            out[row["offset"]] = ("blocked_category", doc)
        else:
            out[row["offset"]] = ("allowed", doc)
    return out


def search_message(value):
    """The message of a search event, or (None, reason)."""
    if value is None:
        return None, "null_value"
    text, bad = decode(value)
    if bad:
        return None, "invalid_utf8"
    doc = strict_object(text)
    if doc is None:
        return None, "malformed_json"
    if "message" not in doc:
        return None, "no_message"
    m = doc["message"]
    if isinstance(m, bool):
        return ("true" if m else "false"), None
    if isinstance(m, str):
        return m, None
    if isinstance(m, (int, float)):
        return json.dumps(m), None
    return None, "no_message"


def distinct_valid_events(events):
    """{(topic, partition, offset): (message, timestamp)} of valid events."""
    seen = {}
    for row in events:
        message, reason = search_message(row["value"])
        if reason is None:
            seen[(row["topic"], row["partition"], row["offset"])] = (message, row["timestamp"])
    return seen


def counts(events):
    return Counter(m for m, _ in distinct_valid_events(events).values())


def ranked(counter, k):
    items = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return items[:k]


def catalog_rows(lines, strict=True):
    """[(line_no, doc)] for non-empty lines; raises on a bad line if strict."""
    rows = []
    for line_no, line in lines:
        if line == "":
            continue
        doc = strict_object(line)
        if doc is None:
            if strict:
                raise ValueError(f"bad line {line_no}")
            continue
        rows.append((line_no, doc))
    return rows


def name_text(doc):
    if "name" not in doc or doc["name"] is None:
        return None
    n = doc["name"]
    if isinstance(n, str):
        return n
    return json.dumps(n, ensure_ascii=False, separators=(",", ":"))


def hits(rows, term):
    t = term.lower()
    return [(ln, doc) for ln, doc in rows
            if name_text(doc) is not None and t in name_text(doc).lower()]


def daily_leaders(events):
    per_day = defaultdict(Counter)
    for message, ts in distinct_valid_events(events).values():
        per_day[ts.astimezone(dt.timezone.utc).date()][message] += 1
    total = Counter()
    out = {}
    for day in sorted(per_day):
        total.update(per_day[day])
        out[day] = ranked(total, 1)[0]
    return out


def sha256(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def canonical(value):
    """A text form equal for equal parsed JSON values (numbers by value)."""
    def norm(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            f = float(v)
            return int(f) if f.is_integer() and not math.isinf(f) else f
        if isinstance(v, list):
            return [norm(x) for x in v]
        return {k: norm(x) for k, x in v.items()}
    return json.dumps(norm(value), sort_keys=True, ensure_ascii=False)


# The metric rewrite rules as (pattern, name, type, labels), for Python's re.
def normalize_bean(bean, rules):
    for pattern, name, kind, labels in rules:
        m = re.fullmatch(pattern, bean, flags=re.ASCII)
        if m:
            def fill(t):
                return re.sub(r"\$(\d+)", lambda g: m.group(int(g.group(1))) or "", t)
            out_name = re.sub(r"[^a-z0-9_:]", "_", fill(name).lower())
            out_labels = {}
            for k, v in labels:
                out_labels[fill(k)] = fill(v)
            return out_name, kind, out_labels
    return None
