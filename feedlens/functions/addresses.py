"""Recognising IP addresses in text, and hiding them behind pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_BYTE}(?:\.{_BYTE}){{3}}"
_GROUP = "(?:[0-9A-Fa-f]{1,4})"


def _groups(most: int) -> str:
    """One to ``most`` groups at the end of an IPv6 address; an IPv4 address can stand for the last two."""
    if most < 2:
        return _GROUP
    return f"(?:(?:{_GROUP}:){{0,{most - 1}}}{_GROUP}|(?:{_GROUP}:){{0,{most - 2}}}{_IPV4})"


def _ipv6() -> str:
    """Eight groups, or fewer around a double colon."""
    spellings = [f"(?:{_GROUP}:){{6}}(?:{_GROUP}:{_GROUP}|{_IPV4})", f"::{_groups(7)}?"]
    for before in range(1, 8):
        start = _GROUP + f"(?::{_GROUP}){{{before - 1}}}::"
        spellings.append(start + (f"{_groups(7 - before)}?" if before < 7 else ""))
    return "|".join(spellings)


ADDRESS = rf"\A(?:{_IPV4}|{_ipv6()})\z"
#: What any JSON text with an address in a string has: three dots, two colons or an escape.
_HINT = r"[0-9]\.[0-9]+\.[0-9]+\.|:[0-9A-Fa-f]{0,4}:|\\u"
#: A whole string of a JSON text, or what stands between two of them.
_TOKEN = r'"(?:[^"\\]|\\.)*"|[^"]+|"'


def is_address(text: Column) -> Column:
    """Whether a whole text is an IPv4 or IPv6 address, in any valid spelling, without a zone."""
    return F.coalesce(text.rlike(ADDRESS), F.lit(False))


def pseudonym(text: Column, key: str) -> Column:
    """The same name for the same text; without the key it can't be worked out from the text."""
    inner = F.sha2(F.concat(F.lit(f"{key}/"), text), 256)
    return F.concat(F.lit("~"), F.sha2(F.concat(F.lit(f"{key}:"), inner), 256))


def hide_in_text(text: Column, key: str) -> Column:
    """A text that is an address, or is one after its first colon, with that replaced; any other as it is."""
    colon = F.instr(text, ":")
    rest = F.substring(text, colon + 1, F.length(text))
    named = F.concat(F.substring(text, F.lit(1), colon), pseudonym(rest, key))
    return F.when(is_address(text), pseudonym(text, key)).when((colon > 0) & is_address(rest), named).otherwise(text)


def hide_in_json(json: Column, key: str) -> Column:
    """JSON text with ``hide_in_text`` applied to every string value, however deep; names of fields stay."""
    tokens = F.regexp_extract_all(json, F.lit(_TOKEN), F.lit(0))

    def hidden(token: Column, at: Column) -> Column:
        value = F.get_json_object(F.concat(F.lit("["), token, F.lit("]")), "$[0]")
        new = hide_in_text(value, key)
        is_name = F.coalesce(F.get(tokens, at + 1).rlike(r"\A\s*:"), F.lit(False))
        written = F.regexp_extract(F.to_json(F.array(new)), r"(?s)\A\[(.*)\]\z", 1)
        return F.when(token.startswith('"') & ~is_name & (new != value), written).otherwise(token)

    return F.when(json.rlike(_HINT), F.array_join(F.transform(tokens, hidden), "")).otherwise(json)
