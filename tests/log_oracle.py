"""A brute-force, row-by-row Python version of the log job's validation and flag
correction, used to check the Spark plans on real and odd tables."""

from __future__ import annotations

import datetime as dt
import json


class _Bad(ValueError):
    pass


def _no_dup_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Bad("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise _Bad(name)


def strict_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dup_pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return None  # fractional numbers do not occur in these fields


def ts_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and v and all("0" <= c <= "9" for c in v):
        n = int(v)
        return n if n < 2**63 else None
    return None


def day_of(ts):
    if ts is None:
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).strftime("%Y%m%d")


def check(doc):
    """(fields, reason) of one message."""
    if doc is None:
        return None, "not_json_object"
    common = doc.get("common")
    if not isinstance(common, dict):
        return None, "no_common"
    mid = text(common.get("mid")) if "mid" in common else None
    if mid is None:
        return None, "no_mid"
    is_new = text(common.get("is_new")) if "is_new" in common else None
    ts = ts_value(doc.get("ts"))
    if is_new == "1" and ts is None:
        return None, "claim_without_ts"
    start = doc.get("start")
    is_start = isinstance(start, dict) and len(start) > 0
    displays = doc.get("displays")
    if not is_start and isinstance(displays, list) and displays:
        if not isinstance(doc.get("page"), dict):
            return None, "displays_without_page"
        if any(not isinstance(e, dict) for e in displays):
            return None, "bad_display_element"
    return {"mid": mid, "is_new_in": is_new, "ts": ts, "day": day_of(ts), "is_start": is_start}, None


def run(rows):
    """rows: iterable of (seq, value). Returns (flags, rejects) as dicts keyed by seq."""
    seen = {}
    for seq, value in rows:
        seen.setdefault(seq, value)
    accepted, rejects = {}, {}
    for seq, value in seen.items():
        fields, reason = check(strict_object(value))
        if reason:
            rejects[seq] = reason
        else:
            accepted[seq] = fields
    first = {}
    for seq in sorted(accepted):
        f = accepted[seq]
        if f["is_new_in"] == "1" and f["mid"] not in first:
            first[f["mid"]] = f["day"]
    flags = {}
    for seq, f in accepted.items():
        fd = first.get(f["mid"])
        is_new = "0" if f["is_new_in"] == "1" and f["day"] != fd else f["is_new_in"]
        flags[seq] = (f["mid"], f["ts"], f["day"], f["is_new_in"], fd, is_new)
    return flags, rejects, accepted
