"""A plain-Python decoder of topic payloads, written directly from the decoding rules.

Slow and single-machine on purpose: the tests use it as an independent
statement of what the Spark decoder must return.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def parse_ts(text: str):
    m = _TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int((frac or ".0")[1:].ljust(6, "0")[:6])
    base += dt.timedelta(microseconds=micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _number(v):
    if isinstance(v, bool):
        return None, True
    if isinstance(v, (int, float)):
        return float(v), False
    if isinstance(v, str):
        if v in ("NaN", "+NaN", "-NaN"):
            return math.nan, False
        return None, True
    return None, True


def decode(value: bytes | None):
    """(vehicle_id, timestamp, temp, speed, fuel, brake, (lat, lon) or None, corrupt_record)."""
    empty = (None, None, None, None, None, None, None, None)
    if value is None:
        return empty
    text = value.decode("utf-8", "replace")
    if text == "":
        return empty
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 7 + (text,)
    if not isinstance(obj, dict):
        return (None,) * 7 + (text,)
    bad = False
    vid = obj.get("vehicle_id")
    if vid is not None and not isinstance(vid, str):
        bad, vid = True, None
    ts = obj.get("timestamp")
    if ts is not None:
        parsed = parse_ts(ts) if isinstance(ts, str) else None
        bad |= parsed is None
        ts = parsed
    nums = []
    for k in ("engine_temperature", "vehicle_speed", "fuel_level"):
        v = obj.get(k)
        if v is None:
            nums.append(None)
        else:
            n, b = _number(v)
            bad |= b
            nums.append(n)
    brake = obj.get("brake_status")
    if brake is not None and not isinstance(brake, bool):
        bad, brake = True, None
    loc = obj.get("location")
    if loc is not None:
        if isinstance(loc, dict):
            pair = []
            for k in ("latitude", "longitude"):
                v = loc.get(k)
                if v is None:
                    pair.append(None)
                else:
                    n, b = _number(v)
                    bad |= b
                    pair.append(n)
            loc = tuple(pair)
        else:
            bad, loc = True, None
    return (vid, ts, *nums, brake, loc, text if bad else None)
