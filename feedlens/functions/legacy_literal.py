"""Decoding the legacy archive's Python 2 dict literals.

The older collector wrote each change as the ``repr`` of a Python 2 dict:
``u'…'`` strings with escapes, ``True``/``False``/``None`` and longs such as
``12L``.  JSON readers cannot read these lines, so they are decoded with
the standard library's ``ast.literal_eval`` in an Arrow-batched pandas UDF;
the per-line helper is small and everything after it runs in Spark.
"""

from __future__ import annotations

import ast
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

LEGACY_ROW = StructType([
    StructField("reason", StringType()),
    StructField("edited_page", StringType()),
    StructField("editor", StringType()),
    StructField("bot", BooleanType()),
    StructField("minor", BooleanType()),
    StructField("server", StringType()),
    StructField("timestamp", LongType()),
    StructField("old_length", LongType()),
    StructField("new_length", LongType()),
])

# A Python string literal (any prefix, either quote), or anything else.
_STRING_OR_OTHER = re.compile(
    r"""([uUbBrR]{0,2}'(?:\\.|[^'\\])*'|[uUbBrR]{0,2}"(?:\\.|[^"\\])*")|([^'"]+)""",
    re.S,
)
_LONG_SUFFIX = re.compile(r"(?<![\w.])(\d+)[lL]\b")


def _drop_long_suffix(line: str) -> str:
    """``12L`` -> ``12`` outside string literals (Python 3 has no long suffix)."""
    if "L" not in line and "l" not in line:
        return line
    out = []
    for m in _STRING_OR_OTHER.finditer(line):
        if m.group(1) is not None:
            out.append(m.group(1))
        else:
            out.append(_LONG_SUFFIX.sub(r"\1", m.group(2)))
    return "".join(out)


def _side(length: dict, key: str) -> int:
    value = length[key]
    return int(value) if value else 0


def decode_legacy_line(line: str | None) -> tuple:
    """One archive line to a legacy edit row, or a row whose ``reason`` says why not.

    The row keeps ``title, user, bot, server_name, timestamp``; ``minor``
    defaults to false; ``length`` None or empty gives ``-1, -1`` and a None
    side 0.  A missing ``length`` key, a missing side key or an unreadable
    line is rejected.
    """
    if line is None or not line.strip():
        return ("empty line",) + (None,) * 8
    try:
        data = ast.literal_eval(_drop_long_suffix(line))
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError) as exc:
        return (f"not a Python literal: {type(exc).__name__}",) + (None,) * 8
    if not isinstance(data, dict):
        return ("not a dict",) + (None,) * 8
    for key in ("title", "user", "bot", "server_name", "timestamp", "length"):
        if key not in data:
            return (f"missing field {key}",) + (None,) * 8
    title, user, server = data["title"], data["user"], data["server_name"]
    if not all(isinstance(v, str) for v in (title, user, server)):
        return ("title, user or server_name is not text",) + (None,) * 8
    try:
        for value in (title, user, server):
            value.encode()
    except UnicodeEncodeError:
        return ("title, user or server_name is not valid Unicode",) + (None,) * 8
    ts = data["timestamp"]
    if isinstance(ts, bool) or not isinstance(ts, int):
        return ("timestamp is not an integer",) + (None,) * 8
    length = data["length"]
    try:
        if length:
            old, new = _side(length, "old"), _side(length, "new")
        else:
            old, new = -1, -1
    except (KeyError, TypeError, ValueError, IndexError, OverflowError) as exc:
        return (f"unreadable length: {type(exc).__name__}",) + (None,) * 8
    if any(abs(number) >= 1 << 63 for number in (ts, old, new)):
        return ("a number is out of range",) + (None,) * 8
    return (None, title, user, bool(data["bot"]), bool(data.get("minor", False)), server, ts, old, new)


@F.pandas_udf(LEGACY_ROW)
def _decode_batch(lines: pd.Series) -> pd.DataFrame:
    rows = [decode_legacy_line(x) for x in lines]
    frame = pd.DataFrame(rows, columns=LEGACY_ROW.fieldNames())
    for c in ("timestamp", "old_length", "new_length"):
        frame[c] = frame[c].astype("Int64")
    for c in ("bot", "minor"):
        frame[c] = frame[c].astype("boolean")
    return frame


# Marked non-deterministic only so the optimizer evaluates it once per line
# instead of copying it into every filter and projection that reads a field.
_decode_once = _decode_batch.asNondeterministic()


def decode_legacy(line: Column) -> Column:
    """Struct of the decoded legacy row (``reason`` null when the line is readable)."""
    return _decode_once(line)
