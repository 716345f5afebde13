"""Relational building blocks shared by the rules.

They are thin, but they fix the semantics the rules depend on:

* a lookup never fans rows out: a dimension is first reduced to one row per
  key by an aggregate, which Spark combines map-side, so a key holding a
  large share of the rows costs no more than any other key;
* blank keys never match;
* a patch changes only the columns it supplies (NULL = leave alone,
  '' = clear), and inserted rows get blank strings and false flags;
* which side of a join is broadcast is left to the planner and adaptive
  execution, which know the sizes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions.columns import is_empty, is_white

def one_per_key(dim: DataFrame, key: str, values: Sequence[str], as_key: str | None = None,
                blank_values: bool = True) -> DataFrame:
    """Reduce a lookup to one row per non-blank key.

    Where a key has several rows, the row whose ``values`` (compared in the
    order given, missing as blank) are greatest wins.  The aggregate is
    partial, so a hot key is combined on the map side before the shuffle.
    """
    vals = [F.coalesce(F.col(v), F.lit("")) if blank_values else F.col(v) for v in values]
    best = F.max(F.struct(*[c.alias(v) for c, v in zip(vals, values)])).alias("_best")
    out = (
        dim.where(~is_empty(key))
        .groupBy(F.col(key).alias(as_key or key))
        .agg(best)
        .select(as_key or key, *[F.col("_best")[v].alias(v) for v in values])
    )
    return out


def flag_member(df: DataFrame, keys: DataFrame, left_key: Column, right_key: str, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``left_key`` occurs among ``keys[right_key]``."""
    distinct = keys.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return df.join(distinct, left_key == F.col("_k"), "left").withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null strings to blank and null flags to false."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(F.col(f.name), F.lit("")).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.coalesce(F.col(f.name), F.lit(False)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def to_patch(df: DataFrame, key: str, omit: Iterable[str] = (), keep_blank: Iterable[str] = ()) -> DataFrame:
    """Turn full rows into a sparse patch: blank and null values become NULL ("leave alone").

    Columns in ``omit`` are dropped; those in ``keep_blank`` keep '' so that
    applying the patch clears them.
    """
    omit, keep_blank = set(omit), set(keep_blank)
    cols = []
    for f in df.schema.fields:
        if f.name in omit:
            continue
        c = F.col(f.name)
        if f.name != key and f.name not in keep_blank and isinstance(f.dataType, T.StringType):
            c = F.when(~is_empty(c), c)
        elif f.name != key and isinstance(f.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def apply_patch(target: DataFrame, patch: DataFrame, key: str, insert: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Keyed upsert of the columns ``patch`` supplies.

    A NULL patch value leaves the target's value; any other value, '' and
    false included, replaces it.  With ``insert`` new keys become rows whose
    unsupplied strings are blank and flags false; without it they are
    ignored.  The patch must hold one row per key.  Its columns in ``carry``
    are no part of the target; they stand beside the result, null where a row
    has no patch.
    """
    tcols = target.columns
    pcols = [c for c in patch.columns if c != key and c not in carry]
    unknown = [c for c in pcols if c not in tcols]
    if unknown:
        raise ValueError(f"patch columns not in target: {unknown}")
    t = target.withColumn("_in_target", F.lit(True))
    p = patch.select(F.col(key), *[F.col(c).alias(f"_p_{c}") for c in pcols], *carry).withColumn("_in_patch", F.lit(True))
    joined = t.join(p, key, "full" if insert else "left")
    types = dict((f.name, f.dataType) for f in target.schema.fields)
    out = []
    for c in tcols:
        if c == key:
            out.append(F.col(key))
            continue
        base = F.col(c)
        if c in pcols:
            base = F.coalesce(F.col(f"_p_{c}").cast(types[c]), F.col(c))
        if insert:
            default = None
            if isinstance(types[c], T.StringType):
                default = F.lit("")
            elif isinstance(types[c], T.BooleanType):
                default = F.lit(False)
            if default is not None:
                base = F.when(F.col("_in_target").isNull(), F.coalesce(base, default)).otherwise(base)
        out.append(base.alias(c))
    return joined.select(*out, *carry)


def delete_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is not among ``keys``."""
    return target.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (a total order is the caller's duty).

    ``max_by`` over a struct is a partial aggregate, so a hot key never sends
    all of its rows to one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.struct(*order)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name; columns missing on one side are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def keep(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols``, ignoring names the frame does not have."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def drop_existing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop every listed column that exists."""
    return df.drop(*[c for c in cols if c in set(df.columns)])


def rename(df: DataFrame, mapping: dict[str, str], inverse: bool = False) -> DataFrame:
    """Rename by ``mapping`` (or its inverse) in one projection, so renames never chain."""
    m = {v: k for k, v in mapping.items()} if inverse else mapping
    return df.select(*[F.col(c).alias(m.get(c, c)) for c in df.columns])


def stamp(df: DataFrame, **values) -> DataFrame:
    """Add constant columns (status, run date, flags)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def filter_values(df: DataFrame, col: str, values: Sequence, exclude: bool = False) -> DataFrame:
    """Rows whose ``col`` is (or, with ``exclude``, is not) in ``values``; with ``exclude`` a null stays in."""
    hit = F.coalesce(F.col(col).isin(*values), F.lit(False))
    return df.where(~hit if exclude else hit)


def min_populated(df: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    """Rows with at least ``n`` of ``cols`` neither null nor white space only."""
    filled = sum((F.when(~is_white(c), 1).otherwise(0) for c in cols), F.lit(0))
    return df.where(filled >= n)


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count per group; rows with a null key are left out."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their counts."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def with_group_size(df: DataFrame, key: str, name: str = "group_size") -> DataFrame:
    """Each row with the number of rows sharing its key, counted by an aggregate joined back."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(sizes, df[key].eqNullSafe(sizes[key]), "left").drop(sizes[key])


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``."""
    return a.subtract(b)
