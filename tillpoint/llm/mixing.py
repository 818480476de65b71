"""Mixing sources to target weights by Sainte-Laguë apportionment.

Tokens are handed out in equal blocks.  A claim of weight w makes the
quotients w/1, w/3, w/5, ... and the blocks go to the highest quotients.  The
rule is applied twice: blocks to sources by target, then each source's blocks
to its shards by size.  In a shard the documents stand in a seeded order, and
the quota is taken from the front, going round again if it exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.common import read_documents
from tillpoint.sources.sinks import materialize

BLOCK = 8  # words that are handed out at a time
SHARD = 5_000_000  # words in a shard, about
WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
SHARE = 1.5  # size of the mix relative to the corpus
REPEATS = 2  # times that a source may be used at most


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and ASCII controls 9 to 13; 0 for NULL."""
    gaps = F.split(text, r"[\x20\x09-\x0D]+")
    blank_ends = (F.element_at(gaps, 1) == "").cast("long") + ((F.size(gaps) > 1) & (F.element_at(gaps, -1) == "")).cast("long")
    return F.coalesce(F.size(gaps) - blank_ends, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``sizes(source, source_size)`` with the words to take from each source as ``target``.

    Sources take the weights in turn, by code point with NULL last, and share
    ``share`` times all words.  None gets more than ``repeats`` times its size:
    the excess goes to the others by weight.  That is one level for all, ``level``
    words per unit of weight, cut off at each source's limit.
    """
    in_order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    place = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeats))
    # With sources in order of limit per weight, the first ones are cut off.  Whatever
    # is left over, shared by the rest, gives the level; the highest one that holds is right,
    # since each further source cut off at a limit above it only lowers it.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(F.sum("limit").over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * float(share) - cut) / open_weight
    holds = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(holds).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit"))
        .select("source", "source_size", "target")
    )


def apportion(claims: DataFrame, key: str, weight: str, blocks: str, within: list[str] = ()) -> DataFrame:
    """``claims`` with each row's number of blocks as ``quota``, by highest quotients.

    ``blocks`` is the number to hand out in each group of ``within``; rows are
    told apart by ``key``, which also settles ties.  With ``n`` claims the
    quotients above (blocks + n) / all weights certainly win and those below
    (blocks - n) / all weights certainly lose, so at most about ``2 n`` of them
    need ranking, however many blocks there are.
    """
    group = Window.partitionBy(*within)
    named = claims.withColumn("_all", F.sum(weight).over(group)).withColumn("_n", F.count(F.lit(1)).over(group))

    def seats(number: Column) -> Column:
        return F.when((number > 0) & (F.col("_all") > 0), F.floor(F.col(weight) * number / F.col("_all") + 0.5)).otherwise(0).cast("long")

    named = named.withColumn("_sure", seats(F.col(blocks) - F.col("_n"))).withColumn("_most", seats(F.col(blocks) + F.col("_n")))
    named = named.withColumn("_left", F.col(blocks) - F.sum("_sure").over(group))
    open_seats = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_most") - 1))
    quotients = named.withColumn("_seat", F.explode_outer(open_seats))
    quotient = F.col(weight) / (2 * F.col("_seat") + 1)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(quotient.desc_nulls_last(), F.col(key).asc_nulls_last(), "_seat"))
    won = (F.col("_seat").isNotNull() & (rank <= F.col("_left"))).cast("long")
    return (
        quotients.withColumn("_won", won)
        .groupBy(*claims.columns, "_sure")
        .agg(F.sum("_won").alias("_won"))
        .withColumn("quota", F.col("_sure") + F.col("_won"))
        .drop("_sure", "_won")
    )


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """One row per document: id, ``size`` in words, its source's ``source_size`` and ``target``,
    and ``taken``, the words that the mix takes, which for a repeated document exceeds its size.

    NULL and blank texts have size 0 and give nothing; a NULL source is a source
    of its own.  The same rows give the same plan in any order.  A source's words
    come within a block of its target, or one block per shard at its limit.
    """
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    sized = materialize(sized, "sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(words // SHARD + 1))
    sized = sized.withColumn("shard", shard)
    shards = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    targets = source_targets(shards.groupBy("source").agg(F.sum("shard_size").alias("source_size")))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), "source", "target", "blocks")
    shares = shards.join(quotas.withColumnRenamed("quota", "source_blocks"), shards.source.eqNullSafe(quotas.source)).drop(quotas.source)
    shares = apportion(shares, "shard", "shard_size", "source_blocks", ["source"]).withColumn("quota", F.least(F.col("quota") * BLOCK, F.col("shard_size") * REPEATS))
    shares = shares.select(F.struct("source", "shard").alias("place"), "shard_size", "source_size", "target", "quota")
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0))).withColumn("place", F.struct("source", "shard"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", F.col("quota") - F.col("rounds") * F.col("shard_size") - F.col("before")))
    return (
        placed.join(shares, placed.place.eqNullSafe(shares.place))
        .withColumn("rounds", rounds)
        .select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"))
    )


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 7) -> DataFrame:
    """The mix itself: ``docs`` with a row for each use of a document.

    The last use of a document may hold only its first words.  Rows that share
    an id are told apart by size only; ids should be unique.  Further columns of
    ``docs`` are kept, whatever their names.
    """
    plan = mix_plan(docs, id_column, text_column, source_column, seed).where("taken > 0")
    plan = plan.select(F.col(id_column).alias("id"), "size", "taken").dropDuplicates(["id", "size"])
    # The row travels as one value, so that its columns can't clash with those of the plan.
    row = docs.select(F.struct(*docs.columns).alias("row"), word_count(F.col(text_column)).alias("words"))
    used = row.join(plan, F.col("row")[id_column].eqNullSafe(F.col("id")) & (F.col("words") == F.col("size")))
    used = used.withColumn("before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("taken") - 1, F.col("size"))))
    whole = F.col("row")[text_column]
    # Each part is a word with the space before it.
    parts = F.split(whole, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    left = (F.col("taken") - F.col("before")).cast("int")
    text = F.when(left < F.col("size"), F.array_join(F.slice(parts, F.lit(1), left), "")).otherwise(whole)
    return used.select(*((text if name == text_column else F.col("row")[name]).alias(name) for name in docs.columns))


def source_mix(spark, data_dir):
    """How many words of each document a training mix takes, sources weighing 5, 2, 1 in turn."""
    return mix_plan(read_documents(spark, data_dir))
