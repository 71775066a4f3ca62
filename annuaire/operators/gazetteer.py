"""Commune gazetteer: deduplication and numeric geocoding.

Rows match the gazetteer when the actor's postcode and the gazetteer key both
read as numbers and are equal, so '01450' matches '1450' and non-numeric text
('N/A', '2A004') never matches. By default the key is the INSEE commune code;
postcodes and INSEE codes are different code systems that look alike, so pass
``key="code_postal"`` to match on the postal code column instead.

The gazetteer is a fixed reference of at most a few tens of thousands of rows,
so it is broadcast -- after a bounded check of its row count -- and actor rows
are never shuffled for geocoding. Counting jobs go further: they aggregate actor
rows by postcode first and geocode the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import as_number
from .joins import row_count_at_most
from .ordering import first_per_key

INSEE_KEY = "code_commune_INSEE"
GEO_COLUMNS = ("latitude", "longitude", "nom_departement", "nom_region")
# Largest gazetteer broadcast as is; a bigger one is shuffle-joined.
GAZETTEER_BROADCAST_ROWS = 500_000

_AKEY = "__geo_actor_key"
_GKEY = "__geo_key"


def dedupe_communes(communes: DataFrame, key: str = INSEE_KEY) -> DataFrame:
    """One row per distinct ``key`` text; the survivor has the smallest other
    columns compared in schema order, ascending, NULLs last."""
    return first_per_key(communes, [key])


def _maybe_broadcast(small: DataFrame, source: DataFrame) -> DataFrame:
    return F.broadcast(small) if row_count_at_most(source, GAZETTEER_BROADCAST_ROWS) else small


def _keyed_gazetteer(communes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    g = dedupe_communes(communes, key)
    g = g.select(as_number(key).alias(_GKEY), *columns).where(F.col(_GKEY).isNotNull())
    return _maybe_broadcast(g, communes)


def geocode(actors: DataFrame, communes: DataFrame, cp: str = "CP", key: str = INSEE_KEY,
            columns: Sequence[str] = GEO_COLUMNS) -> DataFrame:
    """Left-join each actor row with the deduplicated gazetteer on the numeric
    value of ``cp`` and ``key``; a row matching two surviving codes ('1450' and
    '01450') appears twice, unmatched rows once with NULL ``columns``."""
    g = _keyed_gazetteer(communes, key, columns)
    a = actors.withColumn(_AKEY, as_number(cp))
    out = a.join(g, a[_AKEY] == g[_GKEY], "left")
    return out.select(*actors.columns, *[g[c] for c in columns])


def geocode_counts(counts: DataFrame, communes: DataFrame, cp: str = "CP", key: str = INSEE_KEY,
                   columns: Sequence[str] = GEO_COLUMNS) -> DataFrame:
    """:func:`geocode` for pre-aggregated rows (one row per postcode and
    dimensions, with counts): identical fan-out, far fewer rows to join."""
    return geocode(counts, communes, cp, key, columns)


def matched_communes(actors: DataFrame, communes: DataFrame, cp: str = "CP",
                     key: str = INSEE_KEY, columns: Sequence[str] = (INSEE_KEY, "nom_commune_postal",
                                                                     "nom_departement")) -> DataFrame:
    """Inner geocoding: each actor row with every surviving gazetteer row it matches."""
    g = dedupe_communes(communes, key)
    g = g.select(as_number(key).alias(_GKEY), *columns).where(F.col(_GKEY).isNotNull())
    g = _maybe_broadcast(g, communes)
    a = actors.withColumn(_AKEY, as_number(cp))
    out = a.join(g, a[_AKEY] == g[_GKEY], "inner")
    return out.select(*actors.columns, *[g[c] for c in columns])
