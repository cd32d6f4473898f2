"""Row filters shared by the current and the legacy views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE_SUFFIX = "wikipedia.org"

# Title prefixes the legacy content-page report drops (namespace names of
# several language editions), as the legacy report lists them: 32 entries,
# "Wikipedia talk:" twice, and the Hebrew entry with its colon first.
LEGACY_NAMESPACE_PREFIXES: tuple[str, ...] = (
    "Wikipedia:", "User:", "File:", "Commons:",
    "Wikipédia:", "Special:", "Draft:", "Wikipedysta:",
    "Συζήτηση χρήστη:", "Vorlage:", "Talk:", "کاربر:",
    "Portal:", "Wikipedia Diskussion:", "Usuario:",
    "User talk:", "Template:", "Wikiprojekt:", "Benutzer:",
    "Benutzer Diskussion:", "초안:", "Користувач:", "Utente:",
    "Wikipedia talk:", "Обсуждение:", "Anexo:", "Википедия:",
    "Wikipedia talk:", "Diskussion:", "Участник:", "Utilisateur:",
    ":ויקיפדיה",
)


def site_condition(host_col: str = "server_name", suffix: str = SITE_SUFFIX) -> Column:
    """A host belongs to the site when it ends with the suffix (case-sensitive, no dot needed)."""
    return F.col(host_col).endswith(suffix)


def filter_site(df: DataFrame, host_col: str = "server_name", suffix: str = SITE_SUFFIX) -> DataFrame:
    return df.where(site_condition(host_col, suffix))


def filter_content(df: DataFrame, namespace_col: str = "namespace") -> DataFrame:
    """Articles: namespace 0."""
    return df.where(F.col(namespace_col) == 0)


def filter_humans(df: DataFrame, bot_col: str = "bot") -> DataFrame:
    """Drops bot edits (legacy reports only)."""
    return df.where(~F.col(bot_col))


def minor_condition(minor_col: str = "minor") -> Column:
    """Minor edits; a missing flag counts as not minor."""
    return F.coalesce(F.col(minor_col), F.lit(False))


def filter_minor(df: DataFrame, minor_col: str = "minor") -> DataFrame:
    return df.where(minor_condition(minor_col))


def title_prefix_condition(title_col: str, prefixes: Sequence[str]) -> Column:
    """True when the title starts with none of the prefixes (case-sensitive)."""
    cond = F.lit(True)
    for p in dict.fromkeys(prefixes):
        cond = cond & ~F.col(title_col).startswith(p)
    return cond


def filter_title_prefixes(
    df: DataFrame, title_col: str = "title", prefixes: Sequence[str] = LEGACY_NAMESPACE_PREFIXES
) -> DataFrame:
    return df.where(title_prefix_condition(title_col, prefixes))
