"""Mixing document sources to target weights by order sampling.

Each source has a target in words.  Against its size that is a number of whole
copies of every document plus a part of the documents once more.  For that part
longer documents are likelier to be taken, since they hold more connected text:
up to four times as likely as the shortest of their source.  Those whose
inclusion probability reaches one are certain.  The others are ranked by their
random odds divided by their inclusion odds (Pareto sampling, Rosen 1997), and
the first in that order are taken until the words of the extra copies meet the
target, which makes the sample's size fixed and not random.

The place in the order where the target is met is found by counting words per
slice of the order, then per slice of the slice it falls in, and so on.  So no
source is ever sorted in one task, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscope.llm.tables import SMALL_ROWS, documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3

CLASSES = 4  # by size; a document of class k is k times as likely to be taken as one of class 1

_LEVELS, _SLICE_BITS = 4, 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Share the sum of all sizes among the sources by weight, none above ``max_copies`` times its size.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, weigh ``weights``, repeating.  What a full source cannot take is
    shared again among the others until none is above its limit.  Only sums
    over all sources reach the driver.
    """
    ranked = sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    kind = sizes.schema["source"].dataType.simpleString()
    table = stored(
        ranked.map(lambda x: (x[0]["source"], x[0]["source_size"], x[1])).toDF(f"source {kind}, source_size long, place long")
    ).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * float(max_copies)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:  # each pass fills at least one more source, so it ends
        full = F.col("weight") * level >= limit
        taken, open_weight = table.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        risen = (total - taken) / open_weight if open_weight else level
        if risen <= level:
            break
        level = risen
    return table.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def size_class(size: Column, typical: Column) -> Column:
    """1 for documents under half the typical size of their source, up to 4 for those over twice that."""
    return F.when(size < typical / 2, 1).when(size < typical, 2).when(size < typical * 2, 3).otherwise(CLASSES)


def inclusion_rate(words: list[Column], wanted: Column) -> Column:
    """The rate at which documents of class ``k`` are taken with probability ``rate * k``, at most 1,
    so that ``wanted`` words are expected; ``words`` are those of each class."""
    rates = []
    for top in range(CLASSES, 0, -1):  # classes above ``top`` are certain
        rest = sum((words[k] * (k + 1) for k in range(top)), F.lit(0.0))
        rate = F.when(rest > 0, (wanted - sum(words[top:], F.lit(0.0))) / rest).otherwise(0.0)
        rates.append(F.when((rate >= 0) & (rate * top <= 1), rate))
    return F.coalesce(*rates, F.lit(1.0))


def _same_source():
    return F.col("d.source").eqNullSafe(F.col("s.source"))


def _walk(ranked: DataFrame, gaps: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The place in each source's order where the words still wanted run out.

    Only documents from ``start`` on with at most ``cap`` words count.  Returns
    ``gaps`` with that place as ``slice``, the words ``wanted`` before and those
    still ``left`` there.
    """
    edge = gaps.withColumns({"wanted": F.col("left"), "slice": F.lit(0).cast("long")})
    for level in range(1, _LEVELS + 1):
        shift = (_LEVELS - level) * _SLICE_BITS
        inside = F.shiftright("order", shift + _SLICE_BITS) == F.col("s.slice")
        words = (
            ranked.where("order is not null").alias("d")
            .join(sent(edge).alias("s"), _same_source() & inside & (F.col("order") >= F.col("start")) & (F.col("size") <= F.col("cap")))
            .groupBy("d.source", "start", "cap", "wanted", "left", F.shiftright("order", shift).alias("slice"))
            .agg(F.sum("size").alias("words"))
        )
        # At most 4,096 slices of one source meet in this window.
        run = Window.partitionBy("source").orderBy("slice")
        sums = words.withColumn("before", F.sum("words").over(run) - F.col("words"))
        edge = stored(
            sums.where("before < left").groupBy("source", "start", "cap", "wanted").agg(
                F.max("slice").alias("slice"), F.max_by(F.col("left") - F.col("before"), "slice").alias("left")
            )
        )
    return edge


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 42,
    draw_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """How many copies of each document a mix by source weights takes.

    Returns one row per input row: the id column, ``source``, ``size`` (words
    of the text), ``source_size``, ``target`` (words wanted of its source),
    ``chance`` (the probability of one more copy than the document's whole ones),
    ``copies`` and ``taken`` (``copies`` times ``size``).  A document that
    would overshoot a source's target is passed over for later ones that fit,
    and the one that fits the last gap best closes it.  So a source misses its
    target by less than one typical document, as long as enough of them are left.

    The same rows and seed give the same mix: the draw depends on the columns
    ``draw_by``, by default the id and the text.  Only rows that are equal in
    both are told apart by their place in the table.  Null and empty texts have size
    0; a null source is a source of its own.  Null ids and very long texts are
    allowed; an empty table gives an empty result.  Other columns are ignored.
    """
    lot = F.xxhash64(F.lit(seed), *(draw_by or (doc_id, text)))
    sized = docs.select(
        F.col(doc_id).alias("_id"), F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), lot.alias("lot")
    )
    sized = stored(sized)
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("typical")))
    # Tables with a row per source go to every task if a count shows that they are small.
    sent = F.broadcast if sizes.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else (lambda frame: frame)
    targets = stored(source_targets(sizes.drop("typical"), weights, max_copies))

    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    kind = size_class(F.col("size"), F.col("typical"))
    by_class = sized.alias("d").join(sent(sizes).alias("s"), _same_source()).groupBy("d.source").agg(
        *(F.sum(F.when(kind == k + 1, F.col("size")).otherwise(0)).alias(f"words_{k}") for k in range(CLASSES)), F.first("typical").alias("typical")
    )
    words = [F.col(f"words_{k}").cast("double") for k in range(CLASSES)]
    part = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    certain = sum((F.when(F.col("rate") * (k + 1) >= 1 - 1e-9, words[k]).otherwise(0.0) for k in range(CLASSES)), F.lit(0.0))
    plans = stored(
        targets.alias("d").join(by_class.alias("s"), _same_source()).drop(F.col("s.source")).withColumn("whole", F.floor(wanted + 1e-9))
        .withColumn("part", part).withColumn("rate", inclusion_rate(words, F.col("part"))).withColumn("left", F.col("part") - certain)
        .select("source", "source_size", "target", "typical", "whole", "rate", "left")
    )

    chance = F.least(F.col("rate") * kind, F.lit(1.0))
    sure = chance >= 1 - 1e-9
    luck = (F.shiftrightunsigned(F.col("lot"), 11) + 0.5) / float(1 << 53)
    odds = luck / (1 - luck) / (chance / (1 - chance))
    # The last slice of the order tells equal rows apart, which have the same luck.
    order = F.shiftleft(F.floor(odds / (1 + odds) * float(1 << (_LEVELS - 1) * _SLICE_BITS)), _SLICE_BITS) + F.monotonically_increasing_id() % (1 << _SLICE_BITS)
    ranked = stored(
        sized.alias("d")
        .join(sent(plans).alias("s"), _same_source())
        .select(
            "_id", "d.source", "size", "source_size", "target", chance.alias("chance"), (F.col("whole") + F.when(sure, 1).otherwise(0)).alias("whole"),
            F.when((chance > 0) & ~sure, order).alias("order"),
        )
    )

    # Take documents down the order until one does not fit. Pass over it, and go
    # on with those that fit until the gap is smaller than a typical document.
    typical = plans.select("source", "typical").alias("s")
    gaps = plans.select("source", "left", F.lit(0).cast("long").alias("start"), F.lit((1 << 63) - 1).alias("cap"))
    passes = []
    while not passes or not gaps.isEmpty():
        passes.append(_walk(ranked, gaps, sent))
        open_gaps = passes[-1].alias("d").join(typical, _same_source()).where((F.col("left") > F.col("typical")) & ((F.col("start") == 0) | (F.col("left") < F.col("wanted"))))
        gaps = stored(open_gaps.select("d.source", "left", F.col("slice").alias("start"), F.floor("left").alias("cap")))
    walked = reduce(DataFrame.unionAll, passes).groupBy("source").agg(
        F.collect_list(F.struct("start", "slice", "cap")).alias("passes"), F.min("slice").alias("first"), F.min("left").alias("left")
    )
    walked = stored(walked)
    fits = F.exists("passes", lambda x: (F.col("order") >= x["start"]) & (F.col("order") < x["slice"]) & (F.col("size") <= x["cap"]))

    # Of what was passed over or comes after, the set of equal places whose
    # words fit the remaining gap best closes it.
    after = ranked.where("size > 0").alias("d").join(sent(walked).alias("s"), _same_source() & (F.col("order") >= F.col("first"))).where(~fits)
    sets = after.groupBy("d.source", "order").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    miss = F.abs(F.col("left") - F.col("words"))
    closed = sets.groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "order", "left")).alias("best"))
    closing = closed.select("source", F.when(F.col("best.miss") < F.col("best.left"), F.col("best.order")).alias("closing")).alias("d")
    last = stored(walked.alias("s").join(closing, _same_source(), "left").select("s.source", "passes", "closing"))
    extra = F.coalesce(fits | F.coalesce(F.col("order") == F.col("closing"), F.lit(False)), F.lit(False)).cast("long")
    return (
        ranked.alias("d")
        .join(sent(last).alias("s"), _same_source(), "left")
        .select(F.col("_id").alias(doc_id), F.col("d.source").alias("source"), "size", "source_size", "target", "chance", (F.col("whole") + extra).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes of it."""
    return mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
