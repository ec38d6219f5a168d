"""Shards by jump consistent hashing.

Every row's shard follows from its key and the number of shards alone, so no
table of shard ranges has to be kept.  When a shard is appended, only the
rows that move into it change their place: about one in ``shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Constants of the published algorithm (Lamping and Veach, 2014): a 64-bit
#: linear congruential generator whose upper 31 bits drive the jumps.
JUMPS_SQL = """
aggregate(
  sequence(1, {most}),
  named_struct('state', cast(pmod(cast({key} as decimal(38, 0)), 18446744073709551616) as decimal(20, 0)),
               'next', 0L, 'now', 0L, 'grown', 0L),
  (a, i) -> if(a.next >= {most}, a, transform(
    array(cast(pmod(a.state * 2862933555777941757 + 1, 18446744073709551616) as decimal(20, 0))),
    state -> named_struct(
      'state', state,
      'next', cast(floor((a.next + 1) * (2147483648D / cast((state div 8589934592) + 1 as double))) as bigint),
      'now', if(a.next < {shards}, a.next, a.now),
      'grown', a.next))[0]),
  a -> named_struct('shard', cast(a.now as int), 'grown_shard', cast(a.grown as int)))
"""


def jump_shards(key: str, shards: int) -> Column:
    """Struct of ``shard`` (among ``shards``) and ``grown_shard`` (with one more).

    ``key`` is a SQL expression of a 64-bit integer; both shards come out of
    the same chain of jumps.
    """
    return F.expr(JUMPS_SQL.format(key=key, shards=shards, most=shards + 1))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``grown_shard`` (the shard once one more is appended).

    Equal keys share a shard and null keys form one such group.  Columns that
    already have these names are replaced; an empty table stays empty.
    """
    placed = jump_shards(f"xxhash64(`{key}`)", shards)
    return rows.withColumn("shard", placed).withColumns(
        {"grown_shard": F.col("shard.grown_shard"), "shard": F.col("shard.shard")})


def number_slots(rows: DataFrame, order: list[str], buckets: int = 4096) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each ``shard``.

    A shard is numbered in ``buckets`` parts at once: each part counts its own
    rows and starts after the parts before it, so no task holds a whole shard.
    ``order`` names the columns that identify a row; rows equal in all of them
    are numbered in no particular order.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")
    rows = rows.withColumn("slot", part)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "slot").count()
              .select("shard", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "slot").orderBy(*order)
    return (rows.withColumn("_rank", F.row_number().over(within))
            .join(F.broadcast(starts), ["shard", "slot"])
            .withColumn("slot", (F.col("_start") + F.col("_rank") - 1).cast("long"))
            .drop("_start", "_rank"))
