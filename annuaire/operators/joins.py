"""Key-first lookups: join registries once per distinct key, then fan back out.

Actor lists are the big side; registries and the gazetteer are bounded by the
real world. A naive ``actors LEFT JOIN registry`` shuffles every actor row and
puts a hot key (one national head office may carry a large share of all rows,
the 'N/A' marker another) into a single task. Instead:

1. count actor rows per key -- a partial aggregate, so hot keys collapse on the
   map side before any shuffle;
2. resolve the lookups on the distinct keys only;
3. checkpoint the per-key result (reliable storage under the cluster's
   checkpoint folder), which cuts lineage and lets its size be checked cheaply;
4. attach it back to the actor rows: broadcast when its checked row count is
   small enough, so actor rows never shuffle; otherwise split hot keys off (they
   are few by construction and are broadcast) and shuffle-join the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, int_setting

# Row-count column of the per-key tables.
KEY_ROWS = "__key_rows"

# Default bound on the rows of a per-key table broadcast to every executor
# (a key and a few short texts per row: some hundred megabytes at most);
# session setting annuaire.lookup.broadcastRows.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Keys carrying more actor rows than this are treated as hot when not
# broadcasting; session setting annuaire.lookup.hotKeyRows.
DEFAULT_HOT_KEY_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; counted in parallel, so ``df`` should be a saved table."""
    return df.count() <= limit


def key_counts(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows per key, NULL keys included; computed partially before the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(KEY_ROWS))


def attach_per_key(left: DataFrame, keys: str | Sequence[str], per_key: Callable[[DataFrame], DataFrame],
                   how: str = "left", max_broadcast_rows: int | None = None,
                   hot_key_rows: int | None = None) -> DataFrame:
    """Join ``left`` with a table built once per distinct key.

    ``per_key(counts)`` receives one row per distinct key (with its row count
    in ``KEY_ROWS``) and returns rows with the key columns, ``KEY_ROWS`` and the
    payload columns. With ``how="left"`` it must return at least one row per
    key; several rows for a key fan the actor rows out, as a join with repeated
    registry keys would. With ``how="inner"`` keys it leaves out drop their
    rows. The result has the columns of ``left`` followed by the payload.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    spark = left.sparkSession
    if max_broadcast_rows is None:
        max_broadcast_rows = int_setting(spark, "annuaire.lookup.broadcastRows", DEFAULT_BROADCAST_ROWS)
    if hot_key_rows is None:
        hot_key_rows = int_setting(spark, "annuaire.lookup.hotKeyRows", DEFAULT_HOT_KEY_ROWS)
    checkpoint_root(spark)
    # The distinct keys are checkpointed too: lookups read them several times.
    counts = key_counts(left, keys).checkpoint(eager=True)
    matches = per_key(counts).checkpoint(eager=True)
    payload = [c for c in matches.columns if c not in keys and c != KEY_ROWS]
    out_cols = [*left.columns, *payload]
    if row_count_at_most(matches, max_broadcast_rows):
        return left.join(F.broadcast(matches.drop(KEY_ROWS)), keys, how).select(*out_cols)
    hot = matches.where(F.col(KEY_ROWS) > hot_key_rows)
    if not row_count_at_most(hot, max_broadcast_rows):
        return _shuffle_join(left, matches.drop(KEY_ROWS), keys, how, out_cols)
    hot_keys = F.broadcast(hot.select(*keys).distinct())
    hot_rows = left.join(hot_keys, keys, "left_semi").join(F.broadcast(hot.drop(KEY_ROWS)), keys, how)
    cold = matches.where(F.col(KEY_ROWS) <= hot_key_rows).drop(KEY_ROWS)
    cold_rows = _shuffle_join(left.join(hot_keys, keys, "left_anti"), cold, keys, how, out_cols)
    return hot_rows.select(*out_cols).unionByName(cold_rows)


def _shuffle_join(left: DataFrame, matches: DataFrame, keys: list[str], how: str, out_cols: list[str]) -> DataFrame:
    """Shuffle-join rows with their per-key table as an inner join.

    Every non-NULL key has at least one per-key row, so for those rows a left
    join equals an inner join, and adaptive execution can split a skewed
    partition on either side of an inner join (a key with a large fan-out
    included). Rows with a NULL key match nothing; a left join keeps them with
    an empty payload.
    """
    has_keys = None
    for k in keys:
        cond = F.col(k).isNotNull()
        has_keys = cond if has_keys is None else has_keys & cond
    joined = left.where(has_keys).join(matches, keys, "inner").select(*out_cols)
    if how == "inner":
        return joined
    payload = [c for c in out_cols if c not in left.columns]
    types = dict(matches.dtypes)
    no_key = left.where(~has_keys).select(*left.columns, *[F.lit(None).cast(types[c]).alias(c) for c in payload])
    return joined.unionByName(no_key.select(*out_cols))


def left_lookup(keys: DataFrame, key_map: dict, registry: DataFrame, columns: dict,
                flag: str | None = None, how: str = "left") -> DataFrame:
    """Join a per-key table with a registry projected to ``columns``.

    ``key_map`` maps each key column of ``keys`` to the registry expression it
    must equal; ``columns`` maps output names to registry expressions. A
    constant 'OUI' column named ``flag`` marks matches; misses get NULL.
    Registry rows with a NULL key can never match and are dropped first.

    The left lookup is an inner join plus the unmatched keys (an anti-join,
    which cannot fan out): adaptive execution can split a skewed partition on
    either side of an inner join, so a registry key repeated on a large share
    of the registry does not end up in one task.
    """
    def as_col(c):
        return F.col(c) if isinstance(c, str) else c

    projected = [as_col(c).alias(n) for n, c in columns.items()]
    if flag:
        projected.append(F.lit("OUI").alias(flag))
    key_cols = [as_col(expr).alias(k) for k, expr in key_map.items()]
    right = registry.select(*key_cols, *projected)
    for k in key_map:
        right = right.where(F.col(k).isNotNull())
    on = list(key_map)
    matched = keys.join(right, on, "inner")
    if how == "inner":
        return matched
    unmatched = keys.join(right.select(*on), on, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def key_flags(keys: DataFrame, key: str, registry: DataFrame, registry_key, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether some registry row has ``registry_key`` equal to ``key``.

    The registry side is reduced to its distinct keys first, so no fan-out.
    """
    rk = F.col(registry_key) if isinstance(registry_key, str) else registry_key
    distinct = registry.select(rk.alias(key)).where(F.col(key).isNotNull()).distinct()
    distinct = distinct.withColumn(flag, F.lit(True))
    return keys.join(distinct, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
