"""Packing feature columns into one name-to-value map, and back.

A map column lets a feature set grow without a schema change in the stores that hold
it.  Packing happens after aggregation, on one row per key, so it costs a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_features(
    df: DataFrame,
    keep: Sequence[str],
    map_name: str = "features",
    value_type: str = "double",
) -> DataFrame:
    """Fold every column not in ``keep`` into map ``map_name``, placed last.

    Values are cast to ``value_type``; a NULL value stays as an entry with a NULL value.
    """
    names = df.columns
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"duplicate column names: {dupes}")
    missing = [k for k in keep if k not in names]
    if missing:
        raise ValueError(f"columns to keep are missing: {missing}")
    packed = [c for c in names if c not in keep]
    if not packed:
        raise ValueError("no columns left to pack")
    pairs: list[Column] = []
    for c in packed:
        pairs += [F.lit(c), F.col(f"`{c}`").cast(value_type)]
    return df.select(*[F.col(f"`{k}`") for k in keep], F.create_map(*pairs).alias(map_name))


def unpack_features(df: DataFrame, names: Sequence[str], map_col: str = "features") -> DataFrame:
    """Replace map ``map_col`` with one column per feature name; absent entries give NULL."""
    others = [F.col(f"`{c}`") for c in df.columns if c != map_col]
    values = [F.try_element_at(F.col(map_col), F.lit(n)).alias(n) for n in names]
    return df.select(*others, *values)


def prefix_feature_names(df: DataFrame, namespace: str, map_col: str = "features") -> DataFrame:
    """Write every key ``k`` of map ``map_col`` as ``namespace.k``; values are unchanged."""
    prefix = F.lit(f"{namespace}.")
    return df.withColumn(map_col, F.transform_keys(map_col, lambda k, _v: F.concat(prefix, k)))


def flatten_windows(
    df: DataFrame,
    names: Sequence[str],
    window_col: str = "window",
    map_col: str = "features",
) -> DataFrame:
    """Window struct to ``window_start``/``window_end`` and the map to one column per name."""
    keep = [F.col(f"`{c}`") for c in df.columns if c not in (window_col, map_col)]
    return df.select(
        *keep,
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *[F.try_element_at(F.col(map_col), F.lit(n)).alias(n) for n in names],
    )
