"""Mixing sources to target weights by Sainte-Lague apportionment.

A mix takes blocks of equally many words from every source.  How many blocks
each source gives, and how many each shard of a source, follows from highest
quotients: the next block always goes to the party with the largest
``votes / (2 * seats + 1)``.  Inside a shard, documents stand in a seeded
random order, and its quota is taken from the front of that order, going
round again when a shard gives more blocks than it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.sources.sinks import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 50
# A source is cut into shards of about this many words, so that a large one
# never has to be put in order by one task.
SHARD_WORDS = 500_000


def apportion(parties: DataFrame, group: str, votes: str, seats: str, tie: str) -> DataFrame:
    """Add the column ``quota``: each group's ``seats`` shared out by highest quotients.

    ``seats`` is the same in all rows of a group.  Every party first gets the
    seats that it has in any outcome; quotients are compared only for the few
    seats left, at most two for each party.  Ties go to the smaller ``tie``.
    Groups without votes share out nothing.
    """
    whole = Window.partitionBy(group)
    share = F.col(votes) / F.sum(votes).over(whole)
    half = F.count("*").over(whole) / 2
    sure = F.greatest(F.lit(0), F.ceil(share * (F.col(seats) - half) - 0.5))
    most = F.floor(share * (F.col(seats) + half) + 0.5)
    bounded = parties.withColumns({"__sure": F.when(F.col(votes) > 0, sure).otherwise(0),
                                   "__most": F.when(F.col(votes) > 0, most).otherwise(0)})
    bounded = bounded.withColumn("__left", F.col(seats) - F.sum("__sure").over(whole))
    open_seats = bounded.where("__most > __sure").select(
        group, tie, "__left", votes, F.explode(F.sequence(F.col("__sure") + 1, F.col("__most"))).alias("__seat")
    )
    order = Window.partitionBy(group).orderBy((F.col(votes) / (2 * F.col("__seat") - 1)).desc(), tie, "__seat")
    won = (
        open_seats.withColumn("__place", F.row_number().over(order)).where("__place <= __left")
        .groupBy(group, tie).agg(F.count("*").alias("__won"))
    )
    return (
        bounded.join(won, [group, tie], "left")
        .withColumn("quota", F.col("__sure") + F.coalesce("__won", F.lit(0)))
        .drop("__sure", "__most", "__left", "__won")
    )


def targets(sources: DataFrame, total: float, most: float = 2.0) -> DataFrame:
    """Add the column ``target``: ``total`` words shared by ``weight``, up to ``most`` times ``source_size``.

    What a source cannot take is shared again by weight among the others
    until no target is above its bound.
    """
    bound = F.col("source_size") * F.lit(float(most))
    level = None
    while True:
        full = F.lit(False) if level is None else bound <= F.col("weight") * F.lit(level)
        given, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, bound)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        if not weight:
            return sources.withColumn("target", bound)
        before, level = level, max(level or 0.0, (total - given) / float(weight))
        if level == before:
            return sources.withColumn("target", F.least(bound, F.col("weight") * F.lit(level)))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, seed: int = 7) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes.

    Sources in code-point order, null last, have the given weights in turn.
    Together they give ``share`` times the words of the whole corpus, but
    none more than twice its own.  Returns, for every row of ``docs``,
    ``doc_id, source, size, source_size, target, taken, text_hash``: its words,
    those of its source, the words its source should give and the words the mix
    takes from the document, repeats counted, at most twice its size.
    ``text_hash`` tells rows with one id apart.

    The same rows always give the same result.  Null and empty texts have
    size 0 and give nothing; repeated rows count each on their own; other
    columns are not read; an empty table gives no rows.
    """
    sized = saved(
        docs.select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    in_turn = F.array(*map(F.lit, weights))[(F.col("place") % len(weights)).cast("int")]
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    )
    sources = saved(sources.withColumn("weight", in_turn), "source-sizes")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = targets(sources, total).withColumns({
        "__all": F.lit(0), "__blocks": F.lit(round(total / BLOCK_WORDS)),
        "shards": F.ceil((F.col("source_size") + 1) / SHARD_WORDS).cast("int"),
    })
    sources = saved(
        apportion(sources, "__all", "target", "__blocks", "place").select(
            F.col("source").alias("of_source"), "place", "source_size", "target", "shards", F.col("quota").alias("source_quota")
        ),
        "source-quotas",
    )
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")).cast("int")
    ).drop("of_source")
    shards = placed.groupBy("place", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota")
    )
    quotas = saved(
        apportion(shards, "place", "shard_size", "source_quota", "shard").select("place", "shard", "shard_size", "quota"),
        "shard-quotas",
    )
    order = Window.partitionBy("place", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", "text_hash")
    blocks = F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1))
    front = F.pmod("quota", "blocks") * BLOCK_WORDS
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), F.col("front") - F.col("start")))
    return (
        placed.join(quotas, ["place", "shard"]).withColumn("blocks", blocks)
        .withColumns({"start": start, "rounds": F.floor(F.col("quota") / F.col("blocks")), "front": front})
        .withColumn("taken", F.least(2 * F.col("size"), F.col("size") * F.col("rounds") + partly).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "text_hash")
    )


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, seed: int = 7) -> DataFrame:
    """``docs`` as the mix takes them: each whole document not at all, once or twice.

    A document that the mix takes in part is rounded to the nearer number of
    copies.  All columns stay.  Of a row repeated whole, the copies are counted
    together, so it can come back more often.
    """
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)
    plan = saved(
        mix(docs, weights, share, seed)
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.sum(times).cast("int").alias("__times"))
        .where(F.col("__times") > 0),
        "mix",
    )
    hashed = docs.withColumn("__text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "__text_hash"])
    same = hashed["doc_id"].eqNullSafe(plan["__id"]) & (hashed["__text_hash"] == plan["__hash"])
    return hashed.join(plan, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns)
