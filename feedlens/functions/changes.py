"""Column expressions that read one JSON change line.

A change line is parsed once by ``from_json`` with a fixed schema, inside
the JVM.  Scalars are read as text and cast with ``try_cast``, so a quoted
number or boolean counts as its value and a value that cannot be cast
reads as missing.  Absent and JSON-null fields both read as SQL null,
except for the fields read as ``VARIANT`` where the JSON type or presence
matters: ``uuid`` (must be a string), ``length`` and ``revision`` (null
sides allowed; key presence for the legacy rows) and ``log_params`` (any
JSON value, kept as JSON text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Typed fields of a change event and the Spark type each is read as.
EVENT_FIELDS: dict[str, str] = {
    "type": "string",
    "timestamp": "bigint",
    "id": "bigint",
    "namespace": "int",
    "title": "string",
    "comment": "string",
    "user": "string",
    "bot": "boolean",
    "minor": "boolean",
    "patrolled": "boolean",
    "server_url": "string",
    "server_name": "string",
    "server_script_path": "string",
    "wiki": "string",
    "log_id": "bigint",
    "log_type": "string",
    "log_action": "string",
    "log_action_comment": "string",
}

# Fields that an edit (types edit and new) must carry, non-null.
EDIT_REQUIRED = (
    "id", "namespace", "title", "user", "bot", "minor", "comment",
    "server_url", "server_name", "server_script_path", "wiki", "length", "revision",
)

# Fields that a log event must carry, non-null.
LOG_REQUIRED = (
    "namespace", "title", "user", "bot", "comment",
    "server_url", "server_name", "server_script_path", "wiki",
    "log_id", "log_action", "log_action_comment",
)

EDIT_TYPES = ("edit", "new")
LOG_TYPE = "log"

_J = "_j"

# Fields read as VARIANT: their JSON type or null-versus-absent matters.
_VARIANT_FIELDS = ("uuid", "length", "revision", "log_params")

# The read schema: scalars as text (a quoted or unquoted value reads the
# same and is cast afterwards), and the fields above as VARIANT.
_READ_SCHEMA = ", ".join(
    [f"`{name}` string" for name in EVENT_FIELDS]
    + [f"`{name}` variant" for name in _VARIANT_FIELDS]
)

# Epoch seconds of the years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def marked_array(line: Column, schema: str) -> Column:
    """The line's fields as the first of two array elements; the second is a marker.

    A JSON reader stops at the end of the first object and ignores what
    follows.  Only if the marker is read as the second element, the line was
    one whole value: see ``whole_object``.
    """
    return F.from_json(
        F.concat(F.lit("["), line, F.lit(',{"_end":"1"}]')),
        f"array<struct<{schema.replace(' string', ':string').replace(' variant', ':variant')}, `_end`:string>>",
        {"allowSingleQuotes": "false"},
    )


def whole_object(line: Column, marked: Column) -> Column:
    """The fields in ``marked`` when the line holds exactly one JSON object, else null."""
    whole = line.rlike(r"^[ \t\r\n]*\{") & (F.size(marked) == 2) & (F.get(marked, F.lit(1))["_end"] == "1")
    return F.when(whole, F.get(marked, F.lit(0)))


def json_boolean(text: Column) -> Column:
    """``true`` or ``false``, quoted or not; anything else is null."""
    return F.when(text.isin("true", "false"), text == "true")


def _field(name: str, type_: str) -> Column:
    text = F.col(f"{_J}.`{name}`")
    if type_ == "boolean":
        return json_boolean(text)
    if name == "timestamp":
        seconds = text.try_cast(type_)
        return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    return text if type_ == "string" else F.expr(f"try_cast({_J}.`{name}` as {type_})")


def _side(obj: str, side: str) -> Column:
    return F.expr(f"try_variant_get({_J}.`{obj}`, '$.{side}', 'bigint')")


def _present(name: str) -> Column:
    """True when the field exists and is not JSON null."""
    v = F.col(f"{_J}.`{name}`")
    return v.isNotNull() & ~F.expr(f"is_variant_null({_J}.`{name}`)")


def nonce_of(line: Column, uuid_value: Column) -> Column:
    """An event's identity: its uuid when a non-empty JSON string, else SHA-256 of the line.

    Hashing the whole line makes a producer retry, a replayed record and a
    second import of the same file land on the same key, so writes keyed on
    the nonce are idempotent.
    """
    return F.when(
        (uuid_value.isNotNull()) & (uuid_value != ""), uuid_value
    ).otherwise(F.sha2(line, 256))


def _uuid_text() -> Column:
    """The field ``uuid`` when it is a JSON string."""
    return F.when(
        F.expr(f"schema_of_variant({_J}.uuid)") == "STRING",
        F.expr(f"variant_get({_J}.uuid, '$', 'string')"),
    )


def identify_changes(df: DataFrame, line_col: str = "value") -> DataFrame:
    """``line, nonce, is_event`` as in ``parse_changes``, for jobs that need no other field.

    Only the three fields behind them are read, which takes half the time.
    """
    line = F.col(line_col)
    read = df.select(line.alias("line"), marked_array(line, "`uuid` variant, `type` string, `timestamp` string").alias(_J))
    parsed = fields_barrier(read).withColumn(_J, whole_object(F.col("line"), F.col(_J)))
    is_object = F.col(_J).isNotNull()
    is_event = is_object & _field("timestamp", "bigint").isNotNull() & _field("type", "string").isNotNull()
    return fields_barrier(parsed.select("line", nonce_of(F.col("line"), F.when(is_object, _uuid_text())).alias("nonce"), is_event.alias("is_event")))


def accepted_edits(df: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns, ``nonce`` and the required scalar fields of each line that ``reject_reason`` takes as an edit.

    For jobs that need nothing else of a line: only these fields are read.
    """
    line, scalars = F.col(line_col), ("type", "timestamp", *(name for name in EDIT_REQUIRED if name in EVENT_FIELDS))
    schema = ", ".join([f"`{name}` string" for name in scalars] + [f"`{name}` variant" for name in _VARIANT_FIELDS])
    read = df.select(*[F.col(c) for c in keep], line.alias("line"), marked_array(line, schema).alias(_J))
    parsed = fields_barrier(read).withColumn(_J, whole_object(F.col("line"), F.col(_J))).where(F.col(_J).isNotNull())
    fields = fields_barrier(parsed.select(
        *[F.col(c) for c in keep], nonce_of(F.col("line"), _uuid_text()).alias("nonce"), *[_field(name, EVENT_FIELDS[name]).alias(name) for name in scalars],
        _present("length").alias("has_length"), _present("revision").alias("has_revision"),
    ))
    accepted = F.col("timestamp").isNotNull() & F.col("type").isin(*EDIT_TYPES) & _missing(EDIT_REQUIRED).isNull()
    return fields.where(accepted).drop("has_length", "has_revision")


def parse_changes(df: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse JSON change lines into typed event columns.

    Output columns: the ``keep`` columns, ``line`` (the text unchanged),
    ``nonce``, ``is_event`` (a JSON object with a usable ``timestamp`` and
    ``type``), every field of ``EVENT_FIELDS``, ``editor`` (from ``user``),
    the four sides ``length_old/new`` and ``revision_old/new``, presence
    flags ``has_length`` / ``has_revision`` / ``has_length_key``, ``log_params``
    as JSON text, ``event_timestamp`` and the UTC hour parts.
    Nothing is filtered; callers choose with ``is_event`` and ``reject_reason``.

    Each line is parsed once, by ``from_json`` with a fixed schema, into a
    column of its own that everything else is taken from.
    """
    line = F.col(line_col)
    read = df.select(*[F.col(c) for c in keep], line.alias("line"), marked_array(line, _READ_SCHEMA).alias(_J))
    parsed = fields_barrier(read).withColumn(_J, whole_object(F.col("line"), F.col(_J)))
    is_object = F.col(_J).isNotNull()
    cols = [F.col(c) for c in keep] + [
        F.col("line"),
        nonce_of(F.col("line"), F.when(is_object, _uuid_text())).alias("nonce"),
    ]
    cols += [F.when(is_object, _field(name, t)).alias(name) for name, t in EVENT_FIELDS.items()]
    cols += [
        _side("length", "old").alias("length_old"),
        _side("length", "new").alias("length_new"),
        _side("revision", "old").alias("revision_old"),
        _side("revision", "new").alias("revision_new"),
        _present("length").alias("has_length"),
        _present("revision").alias("has_revision"),
        F.col(f"{_J}.length").isNotNull().alias("has_length_key"),
        F.expr(f"to_json({_J}.log_params)").alias("log_params"),
        is_object.alias("is_object"),
    ]
    out = parsed.select(*cols)
    out = out.withColumn("editor", F.col("user"))
    out = out.withColumn(
        "is_event",
        F.col("is_object") & F.col("timestamp").isNotNull() & F.col("type").isNotNull(),
    )
    return fields_barrier(with_event_time(out, "timestamp"))


def fields_barrier(df: DataFrame) -> DataFrame:
    """The same rows, passed through a one-row ``inline``.

    Later filters on parsed fields stay above it.  Pushed below, each
    reference to a field would parse the line again inside the filter,
    which has no common-subexpression elimination.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_event_time(df: DataFrame, seconds_col: str) -> DataFrame:
    """Add ``event_timestamp`` and the UTC parts ``year, month, day, hour``.

    The parts are computed from epoch seconds arithmetically, so they do not
    depend on the session time zone.
    """
    secs = F.col(seconds_col)
    day = F.expr(f"date_from_unix_date(cast(floor(`{seconds_col}` / 86400) as int))")
    return df.select(
        "*",
        F.timestamp_seconds(secs).alias("event_timestamp"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        (F.pmod(secs, F.lit(86400)) / 3600).cast("int").alias("hour"),
    )


def _missing(fields: tuple[str, ...]) -> Column:
    """Name of the first missing required field, or null when all are present."""
    checks = []
    for name in fields:
        if name == "length":
            ok = F.col("has_length")
        elif name == "revision":
            ok = F.col("has_revision")
        else:
            ok = F.col(name).isNotNull()
        checks.append((ok, name))
    expr = None
    for ok, name in reversed(checks):
        expr = F.when(~ok, F.lit(f"missing field {name}")).otherwise(expr if expr is not None else F.lit(None))
    return expr


def reject_reason() -> Column:
    """Why a parsed line cannot be stored, or null when it can.

    A line must be a JSON object with a usable ``timestamp`` and ``type``;
    edits and logs must also carry their required fields.  Other event
    types need nothing more.
    """
    return (
        F.when(~F.col("is_object"), F.lit("not a JSON object"))
        .when(F.col("timestamp").isNull(), F.lit("missing or unusable field timestamp"))
        .when(F.col("type").isNull(), F.lit("missing field type"))
        .when(F.col("type").isin(*EDIT_TYPES), _missing(EDIT_REQUIRED))
        .when(F.col("type") == LOG_TYPE, _missing(LOG_REQUIRED))
    )


def is_minor_line(line_col: str) -> Column:
    """True when a raw line is a JSON object whose ``minor`` is true.

    Used by the live counters, which count every line and must not drop
    broken ones.
    """
    line = F.col(line_col)
    return F.coalesce(json_boolean(whole_object(line, marked_array(line, "`minor` string"))["minor"]), F.lit(False))
