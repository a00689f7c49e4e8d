"""Season and season-type arguments of the export jobs.

A seasons argument is one year (``2025``) or an inclusive range of two years
joined by one colon (``2022:2025``, also given backwards as ``2025:2022``).
Years are ASCII digits, optionally surrounded by spaces; anything else is an
error. The season type is exactly ``REG``, ``POST`` or ``REG+POST``.

The same rules exist twice: as plain Python for job parameters, checked before
any Spark work starts, and as Column expressions for validating a whole table
of requests on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEASONS = "2025"
DEFAULT_SEASON_TYPE = "REG"
SEASON_TYPES = ("REG", "POST", "REG+POST")
STATS_KINDS = ("season", "weekly")
EXPORT_KINDS = ("season", "weekly", "roster", "schedule")

# One year, or two years around one colon; spaces allowed around each year. The end is the
# very end of the text, as ``$`` would let a line break follow.
SEASONS_PATTERN = r"^ *([0-9]+) *(?:: *([0-9]+) *)?(?![\s\S])"
_SEASONS_RE = re.compile(SEASONS_PATTERN)

SEASONS_ERROR = "invalid seasons argument: use one year like 2025 or a range like 1999:2025"
SEASON_TYPE_ERROR = "invalid season type: must be REG, POST or REG+POST"


def parse_seasons(text: str | None = None) -> tuple[int, int]:
    """Return the inclusive (low, high) season range of a seasons argument."""
    if text is None:
        text = DEFAULT_SEASONS
    if isinstance(text, int):
        return int(text), int(text)
    if isinstance(text, (tuple, list)) and len(text) == 2:
        lo, hi = int(text[0]), int(text[1])
        return min(lo, hi), max(lo, hi)
    match = _SEASONS_RE.fullmatch(str(text))
    if not match:
        raise ValueError(f"{SEASONS_ERROR}: {text!r}")
    first = int(match.group(1))
    second = int(match.group(2)) if match.group(2) is not None else first
    if max(first, second) > 2**31 - 1:
        raise ValueError(f"{SEASONS_ERROR}: {text!r}")
    return min(first, second), max(first, second)


def check_season_type(season_type: str | None = None) -> str:
    """Return the season type, or raise if it is not one of the three values."""
    if season_type is None:
        return DEFAULT_SEASON_TYPE
    if season_type not in SEASON_TYPES:
        raise ValueError(f"{SEASON_TYPE_ERROR}: {season_type!r}")
    return season_type


def season_type_values(season_type: str) -> list[str]:
    """Row values of ``season_type`` that a requested type selects."""
    return ["REG", "POST"] if season_type == "REG+POST" else [season_type]


def seasons_bounds(seasons_arg: Column) -> tuple[Column, Column, Column]:
    """Column form of :func:`parse_seasons`: (valid, low, high) for a raw argument.

    A null argument means the default season.
    """
    text = F.coalesce(seasons_arg, F.lit(DEFAULT_SEASONS))
    matched = text.rlike(SEASONS_PATTERN)
    first = F.regexp_extract(text, SEASONS_PATTERN, 1).try_cast("int")
    second_text = F.regexp_extract(text, SEASONS_PATTERN, 2)
    second = F.when(second_text == "", first).otherwise(second_text.try_cast("int"))
    valid = matched & first.isNotNull() & second.isNotNull()
    lo = F.when(valid, F.least(first, second))
    hi = F.when(valid, F.greatest(first, second))
    return valid, lo, hi


def season_type_check(kind: Column, season_type_arg: Column) -> tuple[Column, Column]:
    """Column form of :func:`check_season_type`: (valid, season_type) per request.

    Only the statistics exports take a season type; roster and schedule
    requests ignore the argument and get a null type.
    """
    is_stats = kind.isin(*STATS_KINDS)
    typed = F.coalesce(season_type_arg, F.lit(DEFAULT_SEASON_TYPE))
    valid = F.when(is_stats, typed.isin(*SEASON_TYPES)).otherwise(F.lit(True))
    season_type = F.when(is_stats & valid, typed)
    return valid, season_type
