"""Mixes the documents of several sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.text import word_array
from marketlake.session import workspace

#: Words of a block; a source's text is cut into blocks of about this size.
BLOCK_WORDS = 1000
#: Rows that one ordered part holds about.
PART = 1 << 16


def running_total(rows: DataFrame, group: str, part: Column, order: list, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the group's earlier rows, by ``part`` and then ``order``.

    Each part is summed on its own and starts from the sum of the parts before
    it, so a group of any size is spread over as many tasks as it has parts.
    """
    rows = rows.withColumn("part", part)
    ahead = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "part").agg(F.sum(value).alias("held"))
              .select(group, "part", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("base")))
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, [group, "part"])
            .withColumn(name, F.col("base") + F.col("within")).drop("part", "within", "base"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """The words that the mix is to take from each source.

    Sources in code point order, NULL last, have the given weights in turn and
    share ``share`` times all words by weight. None gets more than ``most``
    times its own words; what it leaves goes to the others by weight. There is
    one row per source, so these few rows are handled as one.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy(F.lit(0))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(
                   everything.orderBy(F.col("source").asc_nulls_last())).cast("long"))
               .withColumn("weight", F.element_at(listed, ((F.col("number") - 1) % len(weights) + 1).cast("int")))
               .withColumn("cap", most * F.col("source_size")))
    # Sources reach their caps in this order as the amount per unit of weight
    # rises; the amount that spends the budget is the largest of these levels.
    filling = everything.orderBy(F.col("cap") / F.col("weight"), "number")
    budget = share * F.sum("source_size").over(everything)
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", (budget - capped) / open_weight)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "number", "source_size", "target"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes.

    Returns per row of ``docs``: ``key``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of its source, see ``source_targets``) and
    ``taken``, with repeats counted; no document gives more than ``most`` times
    its words. Other columns are ignored.

    A source's documents are put in a shuffled order and cut into equal blocks.
    The mix is a row of slots. The van der Corput point of a slot, taken through
    the cumulative slot counts of the sources, names the slot's source, so any
    stretch of the mix holds the sources in near their final shares. The slots
    of a source are ranked and take its blocks in turn, more than once if need
    be; the last takes what the target leaves. Everything follows from the rows
    themselves, so reruns agree.

    Missing and wordless texts give 0 words. A NULL source is a source. Rows
    that repeat a key count as documents of their own.
    """
    spark = docs.sparkSession
    workspace(spark)
    sizes = docs.select(F.col(key).alias("row_key"), F.col(source).alias("source"),
                        F.size(word_array(F.col(text))).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share, most).checkpoint()
    plan = _plan(targets).checkpoint()

    parts = max(1, sizes.count() // PART)
    shuffled = F.xxhash64("row_key")
    owned = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("row_key", "d.source", "size", "number", "source_size", "target"))
    placed = running_total(owned, "number", F.pmod(shuffled, F.lit(parts)),
                           [shuffled, "row_key", "size"], F.col("size"), "start").checkpoint()

    pieces = (placed.where("size > 0").select("number", "start", "size")
              .join(plan.select("number", "long_blocks", "block_words"), "number")
              .withColumn("block", F.explode(F.sequence(
                  _block_at(F.col("start")), _block_at(F.col("start") + F.col("size") - 1)))))
    words = F.least(F.col("start") + F.col("size"), F.col("upto")) - F.greatest("start", "from")
    taken = (pieces.select("number", "start", "size", "block").join(_slots(plan), ["number", "block"])
             .withColumn("words", words).where("words > 0")
             .groupBy("number", F.col("start").alias("at")).agg(F.sum("words").alias("taken")))
    return (placed.withColumn("at", F.when(F.col("size") > 0, F.col("start")))
            .join(taken, ["number", "at"], "left")
            .select(F.col("row_key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def _plan(targets: DataFrame) -> DataFrame:
    """Per source with words: its blocks, its slots, and the slots of the sources before it.

    The first ``long_blocks`` blocks have one word more than ``block_words``.
    """
    rest = F.col("words") % F.col("source_size")
    before = Window.partitionBy(F.lit(0)).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (targets.where("source_size > 0")
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("source_size") / BLOCK_WORDS)).cast("long"))
            .withColumn("block_words", F.expr("source_size div blocks"))
            .withColumn("long_blocks", F.col("source_size") % F.col("blocks"))
            .withColumn("slots", F.expr("words div source_size") * F.col("blocks")
                        + F.when(rest > 0, _block_at(rest - 1) + 1).otherwise(0))
            .withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0))))


def _edge(block: Column) -> Column:
    """The first word of a block in its source's order."""
    return block * F.col("block_words") + F.least(block, F.col("long_blocks"))


def _block_at(word: Column) -> Column:
    """The block that holds a word of its source's order."""
    longer = F.col("block_words") + 1
    behind = word - F.col("long_blocks") * longer
    return F.when(behind < 0, F.floor(word / longer)).otherwise(
        F.col("long_blocks") + F.floor(behind / F.col("block_words"))).cast("long")


def _slots(plan: DataFrame) -> DataFrame:
    """The mix's slots: the source, the block, and the words of it that each takes."""
    total = plan.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, int(total - 1).bit_length())
    last = F.col("slots") - 1
    number = F.col("first") + F.col("slot")
    # Reversing the bits of a slot's place in the cumulative counts undoes the
    # van der Corput step, which gives the slot's place in the mix.
    place = F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")
    slots = (plan.where("slots > 0")
             .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(PART).cast("long"))))
             .repartition("number", "run")
             .withColumn("slot", F.explode(F.sequence("run", F.least(F.col("run") + PART - 1, last))))
             .withColumn("place", place))
    ranked = running_total(slots, "number", F.floor(F.col("place") / PART), ["place"], F.lit(1), "rank")
    passed = F.expr("rank div blocks") * F.col("source_size")
    return (ranked.withColumn("block", F.col("rank") % F.col("blocks"))
            .withColumn("from", _edge(F.col("block")))
            .withColumn("upto", F.least(_edge(F.col("block") + 1), F.col("words") - passed))
            .select("number", "block", "rank", "place", "from", "upto"))
