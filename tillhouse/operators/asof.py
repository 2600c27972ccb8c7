"""Point-in-time (as-of) lookup of a versioned dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_lookup(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_time: str,
    version_key: str = "customer_id",
    take: Sequence[str] = ("customer_sk",),
    default: dict | None = None,
    hot: Sequence[str] = (),
    salts: int | None = None,
) -> DataFrame:
    """Attach to each fact the version valid at its time, or ``default`` values.

    A version matches when its key equals the fact's key and
    ``valid_from <= time < valid_to`` (an open ``valid_to`` never ends).
    Versions of one key do not overlap, so the row count is unchanged.

    Planned as an equi-join on the key with the range as a residual
    condition: a hash or sort-merge join, never a nested loop. The dimension
    grows with the customer base, so no broadcast is forced; adaptive
    execution broadcasts it when its runtime size is small and splits skewed
    key partitions otherwise. Keys listed in ``hot`` (see ``frequent_keys``)
    are salted over ``salts`` tasks explicitly, by default as many as a shuffle has.
    """
    salts = salts or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    default = default if default is not None else {"customer_sk": -1}
    v = versions.select(
        F.col(version_key).alias("_v_key"),
        F.col("valid_from").alias("_v_from"),
        F.col("valid_to").alias("_v_to"),
        *[F.col(c).alias(f"_v_{c}") for c in take],
    )
    t = F.col(fact_time)
    cond = (
        (F.col(fact_key) == F.col("_v_key"))
        & (t >= F.col("_v_from"))
        & (F.col("_v_to").isNull() | (t < F.col("_v_to")))
    )
    if hot:
        # Salting: facts of hot keys (a house account with a large share of
        # sales) get a salt from a hash of the row, and the hot keys'
        # versions are copied once per salt, so the join on (key, salt)
        # spreads a hot key over ``salts`` tasks. The copies are bounded by
        # hot keys x versions x salts; other keys keep salt 0.
        hot_fact = F.coalesce(F.col(fact_key).isin(list(hot)), F.lit(False))
        row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
        salted = facts.withColumn("_salt", F.when(hot_fact, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
        spread = F.when(
            F.col("_v_key").isin(list(hot)), F.sequence(F.lit(0), F.lit(salts - 1))
        ).otherwise(F.array(F.lit(0)))
        v = v.withColumn("_v_salt", F.explode(spread))
        joined = salted.join(v, cond & (F.col("_salt") == F.col("_v_salt")), "left")
    else:
        joined = facts.join(v, cond, "left")
    out = [F.col(c) for c in facts.columns]
    for c in take:
        value = F.col(f"_v_{c}")
        if c in default:
            value = F.coalesce(value, F.lit(default[c]))
        out.append(value.alias(c))
    return joined.select(*out)


def frequent_keys(df: DataFrame, key: str, support: float = 0.01, fraction: float = 0.05, seed: int = 17) -> list:
    """Keys that may hold at least ``support`` of the rows of ``df``.

    Spark's one-pass frequent-items sketch over a sample of one column: at
    most ``1 / support`` candidates, never missing a key above the support
    (extra candidates only take the broadcast path).
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed)
    row = sample.stat.freqItems([key], support).first()
    return sorted(k for k in (row[0] if row else []) if k is not None)
