"""Small column expressions for ids and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def player_key(gsis_id: Column) -> Column:
    """Roster id text as the stat-line player key: surrounding white space removed."""
    return strip_ws(gsis_id)


def id_text(player_id: Column) -> Column:
    """Decimal text of a numeric player id, for matching roster ids."""
    return player_id.cast("string")


def squeeze_name(c: Column) -> Column:
    """Trim a name and collapse inner runs of spaces to one space; case stays."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")
