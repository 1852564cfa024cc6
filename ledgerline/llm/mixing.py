"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import fresh_name, stored, word_count

#: Ranges of the shuffle order into which each source is cut, so that a hot source is summed by many tasks.
RANGES = 1024
#: Steps of one unit of virtual time, and units beyond which copies are not told apart while the end is searched.
STEPS, LAST_UNIT = 1024, 64


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: int, budget: int | None = None) -> DataFrame:
    """Share the budget out to sources: add ``target`` to ``totals`` (source, source_size).

    Sources in code-point order, NULL last, take the ``weights`` in turn, again and again. A target stops at
    ``max_repeats`` times its source's size; what is left over is shared out by weight among the others until none is
    above. Each target is then the smaller of that stop and weight times one common rate; the rate is the largest
    that any split into stopped and open sources gives. The default budget is the total of all sizes. The windows
    run over one row for each source.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    stop = F.col("source_size") * max_repeats
    ranked = totals.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), (rank - 1) % len(weights)))
    by_stop = everything.orderBy(stop / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum(stop).over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.lit(budget) if budget is not None else F.sum("source_size").over(everything)
    rates = ranked.withColumn("rate", (total - stopped) / open_weight)
    rate = F.max("rate").over(everything)
    return rates.select("source", "source_size",
                        F.least(stop.cast("double"), F.greatest(F.col("weight") * rate, F.lit(0.0))).alias("target"))


def _end_of_mix(copies: DataFrame, budget: Column) -> float:
    """The latest finish time at which the copies finished so far still fit the budget.

    Sizes are summed for steps of virtual time first; only the step in which the budget runs out is looked at closer.
    """
    step = F.floor(F.least(F.col("finish"), F.lit(float(LAST_UNIT))) * STEPS)
    steps = copies.groupBy(step.alias("step")).agg(F.sum("size").alias("size"), F.max("finish").alias("finish"))
    in_order = Window.orderBy("step")
    steps = steps.withColumn("total", F.sum("size").over(in_order)).withColumn(
        "reached", F.max("finish").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    full = steps.filter(F.col("total") > budget).orderBy("step").select(
        "step", "reached", (F.col("total") - F.col("size")).alias("before")).first()
    if full is None:
        return float("inf")
    crossing = copies.filter(step == full["step"]).groupBy("finish").agg(F.sum("size").alias("size"))
    crossing = crossing.withColumn("total", F.lit(full["before"]) + F.sum("size").over(Window.orderBy("finish")))
    last = crossing.filter(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    if last is None:  # the mix ends with the steps before this one, or is empty
        last = full["reached"]
    return last if last is not None else -1.0


def _order(id_column: Column) -> Column:
    """A document's place in the shuffled order of its source."""
    return F.xxhash64(id_column.cast("string"))


def _queue(documents: DataFrame, weights: Sequence[float], max_repeats: int, budget: int | None, id_column: str,
           source_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes (id, source, order, range, size), and how far each source's queue gets (``last``)."""
    sizes = stored(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"),
    ).withColumn("order", _order(F.col("id"))).withColumn("range", F.shiftright("order", 54).cast("int")), "mix")
    cells = sizes.groupBy("source", "range").agg(F.sum("size").alias("cell_size"))
    targets = stored(source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")),
                                    weights, max_repeats, budget), "mix")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0))).drop("cell_size")

    in_cell = Window.partitionBy("source", "range").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    queued = sizes.withColumn("running", F.sum("size").over(in_cell))
    queued = queued.join(cells.withColumnsRenamed({"source": "s", "range": "r"}),
                         F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))).drop("s", "r")
    queued = queued.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    position = F.col("before") + F.col("running")
    copies = stored(queued.filter("target > 0").select(
        "source", "order", "id", "size",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: F.struct(
            turn.alias("turn"), ((position + turn * F.col("source_size")) / F.col("target")).alias("finish")))).alias("copy"),
    ).select("source", "order", "id", "size", "copy.*"), "mix")

    words = budget if budget is not None else targets.agg(F.sum("source_size")).first()[0]
    end = _end_of_mix(copies, F.lit(words or 0))
    ends = targets.join(
        copies.filter(F.col("finish") <= end).groupBy(F.col("source").alias("s"))
        .agg(F.max(F.struct("turn", "order", "id")).alias("last")), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    return sizes, stored(ends, "mix")


def _copies(source: Column, order: Column, id_column: Column, ends: DataFrame) -> tuple[Column, Column]:
    """Join condition with ``ends``, and how often a document is taken: full turns and, if the last one got so far, one more."""
    reached = F.struct(order, id_column) <= F.struct(ends["last"]["order"], ends["last"]["id"])
    return source.eqNullSafe(ends["source"]), F.coalesce(ends["last"]["turn"] + reached.cast("int"), F.lit(0))


def mix(documents: DataFrame, weights: Sequence[float], max_repeats: int = 3, budget: int | None = None,
        id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Choose how often each document goes into a mix in which every source comes near its target number of words.

    Documents of a source are queued in a shuffled order (by a hash of the id, so reruns agree), the whole source up
    to ``max_repeats`` times over. A queued copy finishes at the virtual time (words of its source up to and with it)
    / (the source's target); the copies of all sources are taken by finish time until the budget is used up. Targets:
    see ``source_targets``.

    Returns one row for each input row: the id column, ``size`` (words, 0 for NULL or empty text), ``source_size``,
    ``target`` and ``copies`` (0 to ``max_repeats``). NULL is a source like any other; rows without words are never
    taken alone and follow their neighbours in the queue; repeated rows count each; an empty table gives an empty
    result; other columns do not matter.
    """
    sizes, ends = _queue(documents, weights, max_repeats, budget, id_column, source_column, text_column)
    same, copies = _copies(sizes["source"], sizes["order"], sizes["id"], ends)
    return sizes.join(ends, same).select(sizes["id"].alias(id_column), "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(documents: DataFrame, weights: Sequence[float], max_repeats: int = 3, budget: int | None = None,
                    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mix itself: each row of ``documents``, all columns kept, as often as ``mix`` takes it.

    Only the small table of the sources' ends is joined, so texts are not shuffled.
    """
    _, ends = _queue(documents, weights, max_repeats, budget, id_column, source_column, text_column)
    same, copies = _copies(documents[source_column], _order(documents[id_column]), documents[id_column], ends)
    turn = fresh_name(documents, "turn")
    return documents.join(ends, same).select(
        *(documents[c] for c in documents.columns), F.explode(F.array_repeat(F.lit(True), copies)).alias(turn)).drop(turn)
