"""Row comparison helpers for tests."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone


def norm(v, json_text: bool = False):
    if isinstance(v, dict):
        return tuple(norm(x, json_text) for x in v.values())
    if isinstance(v, tuple):
        return tuple(norm(x, json_text) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if json_text and isinstance(v, str) and v[:1] in ("{", "["):
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    return v


def bag(rows, json_text: bool = False) -> Counter:
    return Counter(tuple(norm(x, json_text) for x in r) for r in rows)
