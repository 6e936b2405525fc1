"""Decoding positional genre flags into genre names.

The genre dictionary is a fixed, small table (one row per genre), so it is
read once to the driver and inlined as a literal map; decoding then runs as a
per-row expression with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GENRES = 10_000


def genre_dictionary(genres_df: DataFrame) -> dict[int, str]:
    """Read the genre dictionary (name by index), refusing oversized input."""
    rows = genres_df.select("genre_idx", "genre").limit(MAX_GENRES + 1).collect()
    if len(rows) > MAX_GENRES:
        raise ValueError(f"genre dictionary has more than {MAX_GENRES} rows")
    return {int(r["genre_idx"]): r["genre"] for r in rows}


def genre_map_literal(dictionary: dict[int, str]) -> Column:
    if not dictionary:
        return F.create_map().cast("map<int,string>")
    parts = []
    for idx in sorted(dictionary):
        parts += [F.lit(idx), F.lit(dictionary[idx])]
    return F.create_map(*parts)


def flagged_positions(flags) -> Column:
    """0-based positions whose flag equals 1, ascending."""
    flags = F.col(flags) if isinstance(flags, str) else flags
    positions = F.transform(flags, lambda f, i: F.when(f == 1, i))
    return F.filter(positions, lambda p: p.isNotNull())


def decode_flags(flags, dictionary: dict[int, str]) -> Column:
    """Names of flagged genres that the dictionary has, in ascending index order."""
    gmap = genre_map_literal(dictionary)
    names = F.transform(flagged_positions(flags), lambda p: F.try_element_at(gmap, p))
    return F.filter(names, lambda n: n.isNotNull())


def unknown_flag_count(flags, dictionary: dict[int, str]) -> Column:
    """How many flagged positions have no dictionary entry."""
    gmap = genre_map_literal(dictionary)
    return F.size(F.filter(flagged_positions(flags),
                           lambda p: F.try_element_at(gmap, p).isNull()))
