"""Streaming jobs over the invoice and invoice-line change logs.

Change logs arrive at least once and partly out of order: a ``seq`` may be delivered twice, and late, after
larger ones. Every job below is written so that its final output does not depend on how rows are split into
micro-batches, on their arrival order, or on a stop and restart between batches:

* de-duplicated logs use Spark's streaming ``dropDuplicates`` on ``seq`` (its state lives in the checkpoint);
* per-change verdicts that depend only on static tables are stream-static joins, appended once per seq;
* order-free sums look up the changes seen before by commit day and keep no streaming state (``totals``);
* merges and ordered admission run in ``foreachBatch`` with exactly-once batch output (``batches``) and keep
  their own state as written tables, so a restart resumes from the last committed batch.

Each ``start_*`` function returns the running ``StreamingQuery``; ``trigger`` is passed to
``DataStreamWriter.trigger`` (default ``availableNow``: process what is there, then stop).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schema as S
from ledgerline.operators import admission, merge
from ledgerline.operators.changes import (
    DELETE,
        LINE_KEYS,
    default_invoice_date,
    flatten_line_changes,
)
from ledgerline.functions.dates import utc_date
from ledgerline.operators.stock import change_article, stock_delta
from ledgerline.sources.tables import nullable, write_and_read
from ledgerline.streaming import batches, totals
from ledgerline.streaming.current import apply_to_current, read_current

AVAILABLE_NOW = {"availableNow": True}


def read_change_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet change files as a stream, under the declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _sink(df: DataFrame, out: str, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW)).start(out)
    )


# --- de-duplication and stateless verdicts -----------------------------------------------------------------------


def start_dedupe(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every new seq once to a de-duplicated log table."""
    return _sink(stream.dropDuplicates(["seq"]), out, checkpoint, trigger)


def start_validate_invoices(stream: DataFrame, customers: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append a verdict per inserted or updated header: -20001 for a NULL or unknown customer."""
    known = customers.select("customer_id", F.lit(True).alias("known"))
    changes = stream.dropDuplicates(["seq"]).filter(F.col("op") != DELETE)
    judged = changes.join(known, "customer_id", "left")
    unknown = F.col("known").isNull()
    verdicts = judged.select(
        "seq", "op", "invoice_id",
        F.when(unknown, F.lit(S.UNKNOWN_CUSTOMER_CODE)).cast("int").alias("error_code"),
        F.when(unknown, F.lit(S.UNKNOWN_CUSTOMER_MESSAGE)).alias("error_message"),
    )
    return _sink(verdicts, out, checkpoint, trigger)


# --- order-free stock balance ------------------------------------------------------------------------------------

MOVED_SCHEMA = T.StructType([T.StructField("article_id", T.StringType()), T.StructField("moved", T.LongType()),
                             T.StructField("null_moves", T.LongType())])


def start_stock_balance(stream: DataFrame, articles: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep what the changes of an accepted log moved of each article (``stock_balances`` adds the opening stock).

    Each micro-batch writes the articles that it moved (see ``totals``).
    """

    def moves(changes: DataFrame) -> DataFrame:
        moved = changes.select(change_article().alias("article_id"), stock_delta().cast("long").alias("moved"))
        known = moved.join(articles.select("article_id"), "article_id", "left_semi")
        return known.withColumn("null_moves", F.col("moved").isNull().cast("long"))

    return totals.start_totals(stream, moves, ["article_id"], MOVED_SCHEMA, out, checkpoint, trigger or AVAILABLE_NOW)


def stock_balances(spark: SparkSession, articles: DataFrame, out: str) -> DataFrame:
    """Every article's stock as it stands; NULL once a quantity that moved it is NULL."""
    moved = totals.read_totals(spark, out, ["article_id"], MOVED_SCHEMA)
    balance = F.when(F.coalesce("null_moves", F.lit(0)) == 0, F.col("stock").cast("long") + F.coalesce("moved", F.lit(0)))
    return articles.select("article_id", "stock").join(moved, "article_id", "left").select("article_id", balance.alias("stock"))


# --- daily article sales -----------------------------------------------------------------------------------------

SALES_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("article_id", T.StringType()), T.StructField("net_units", T.LongType()),
    T.StructField("net_value", T.DecimalType(38, 1))])


def _sold(changes: DataFrame) -> DataFrame:
    """Units and value that each change adds to its day with its new image and takes back with its old one."""
    images = changes.select(utc_date("changed_at").alias("day"), F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("image")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("image"))
    )).alias("moved")).select("day", "moved.*").filter(F.col("image").isNotNull())
    units = F.col("sign") * F.col("image.quantity")
    return images.select("day", F.col("image.article_id").alias("article_id"), units.cast("long").alias("net_units"),
                         (units * F.col("image.unit_price")).alias("net_value"))


def start_daily_sales(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep net units and value per article and day; every change counts once, whatever its validity or order."""
    return totals.start_totals(stream, _sold, ["day", "article_id"], SALES_SCHEMA, out, checkpoint, trigger or AVAILABLE_NOW)


def daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """The sales table as it stands."""
    return totals.read_totals(spark, out, ["day", "article_id"], SALES_SCHEMA)


# --- invoice header merge ----------------------------------------------------------------------------------------

INVOICE_REJECT_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()), T.StructField("invoice_id", T.LongType()),
     T.StructField("error_code", T.IntegerType()), T.StructField("error_message", T.StringType())]
)


def start_apply_invoice_changes(stream: DataFrame, invoices: DataFrame, customers: DataFrame, invoice_lines: DataFrame,
                                out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Judge header changes as they arrive; each batch appends its rejects and merges the rest into the invoices table.

    A header verdict depends only on the stored customers and lines, never on other changes, so it is final on
    arrival. The merged table (``invoices_after_stream``) holds, per invoice, the accepted change of largest seq seen
    so far: a late change with a smaller seq never overrides a newer one. Of the lines, a batch reads only the id
    range of its deletes.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = batches.commits(spark, out)
        attempt = batches.new_attempt()
        arrived = write_and_read(batch, f"{out}/arrived/{attempt}")
        if log and log[-1].batch_id >= batch_id:
            return
        lo, hi = arrived.filter(F.col("op") == DELETE).agg(F.min("invoice_id"), F.max("invoice_id")).first()
        in_reach = invoice_lines.filter(F.col("invoice_id").between(lo, hi)) if lo is not None else invoice_lines.limit(0)
        judged = merge.judge_invoice_changes(arrived, customers, in_reach).withColumn("invoice_date", default_invoice_date())
        judged = write_and_read(judged, f"{out}/judged/{attempt}")
        accepted = judged.filter(F.col("error_code").isNull())
        apply_to_current(invoices.select(*S.INVOICES.fieldNames()), accepted, ["invoice_id"], f"{out}/invoices",
                         log[-1].attempt if log else None, attempt)
        batches.commit(spark, out, log, batch_id, attempt)

    return (
        stream.dropDuplicates(["seq"]).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply).trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def rejected_invoice_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every header change rejected so far, with code and message."""
    judged = batches.read_attempts(spark, f"{out}/judged", batches.commits(spark, out), INVOICE_REJECT_SCHEMA)
    return judged.filter(F.col("error_code").isNotNull())


def invoices_after_stream(spark: SparkSession, invoices: DataFrame, out: str) -> DataFrame:
    """The invoices table as merged so far by ``start_apply_invoice_changes``."""
    log = batches.commits(spark, out)
    return read_current(spark, f"{out}/invoices", log[-1].attempt, S.INVOICES, ["invoice_id"]) if log else invoices


# --- ordered admission, exact --------------------------------------------------------------------------------------

STOCK_SCHEMA = T.StructType(
    [T.StructField("article_id", T.StringType()), T.StructField("stock", T.IntegerType()),
     T.StructField("stock_before", T.IntegerType()), T.StructField("seal", T.LongType())]
)

#: Changes not judged before a seal; those due are judged by it, the next one finds the others.
PENDING_SCHEMA = T.StructType([*nullable(S.LINE_CHANGES).fields, T.StructField("due", T.BooleanType())])


def current_stock(spark: SparkSession, articles: DataFrame, out: str) -> DataFrame:
    """Each article's stock after the changes sealed so far (opening stock when none)."""
    last = batches.commits(spark, out)[-1:]
    return batches.read_attempts(spark, f"{out}/stock", last, STOCK_SCHEMA).select("article_id", "stock") if last else \
        articles.select("article_id", "stock")


def _seal(spark: SparkSession, articles: DataFrame, out: str, arriving: DataFrame | None, batch_id: int | None,
          lateness: dt.timedelta, invoice_lines: DataFrame | None) -> None:
    """Take in a micro-batch and admit, in seq order, every open change committed ``lateness`` before the newest one.

    A seal reads the changes that the last one left open and its stock table, never older ones. The commit holds the
    time up to which changes are sealed and the newest time seen, in microseconds.
    """
    log = batches.commits(spark, out)
    last = log[-1] if log else None
    if batch_id is not None and last and last.batch_id >= batch_id:
        return
    attempt = batches.new_attempt()
    empty = spark.createDataFrame([], nullable(S.LINE_CHANGES))
    arrived = empty if arriving is None else write_and_read(arriving.dropDuplicates(["seq"]), f"{out}/arrived/{attempt}")
    committed_at = F.unix_micros("changed_at")
    sealed_upto, newest = last.marks if last else (None, None)
    seen = [t for t in (newest, arrived.agg(F.max(committed_at)).first()[0]) if t is not None]
    if not seen:
        return
    newest = max(seen)
    upto = max(newest - lateness // dt.timedelta(microseconds=1), sealed_upto if sealed_upto is not None else -(1 << 62))

    on_time = arrived.filter(committed_at > sealed_upto) if last else arrived
    left_open = batches.read_attempts(spark, f"{out}/pending", log[-1:], PENDING_SCHEMA).filter(~F.col("due")).drop("due")
    pending = left_open.unionByName(on_time).dropDuplicates(["seq"]).withColumn("due", committed_at <= upto)
    pending = write_and_read(pending, f"{out}/pending/{attempt}", "due")
    due = pending.filter("due").drop("due")
    opening = current_stock(spark, articles, out)
    verdicts = admission.admit_line_changes(opening, due)
    if last:
        # Deliveries later than the allowance find their time sealed: unless they repeat a judged change, they are
        # rejected as out of order, at the stock that their article has now.
        late = arrived.filter(committed_at <= sealed_upto)
        lo, hi = late.agg(F.min("seq"), F.max("seq")).first()
        if lo is not None:
            judged = admitted_verdicts(spark, out).filter(F.col("seq").between(lo, hi)).select("seq")
            verdicts = verdicts.unionByName(
                late.join(judged, "seq", "left_anti").select("seq", "op", change_article().alias("article_id"))
                .join(opening.withColumnRenamed("stock", "stock_after"), "article_id", "left")
                .select("seq", "op", "article_id", F.lit(S.OUT_OF_ORDER_CODE).alias("error_code"),
                        F.lit(S.OUT_OF_ORDER_MESSAGE).alias("error_message"), "stock_after"))
    verdicts = write_and_read(verdicts, f"{out}/verdicts/{attempt}")
    moved = verdicts.groupBy("article_id").agg(F.max_by(F.struct("stock_after"), "seq").alias("last"))
    stock = F.when(F.col("last").isNull(), F.col("stock")).otherwise(F.col("last.stock_after"))
    opening.join(moved, "article_id", "left").select(
        "article_id", stock.alias("stock"), F.col("stock").alias("stock_before"),
        F.lit(log[-1].number + 1 if log else 0).cast("long").alias("seal"),
    ).write.parquet(f"{out}/stock/{attempt}")
    if invoice_lines is not None:
        accepted = flatten_line_changes(due).join(verdicts.filter(F.col("error_code").isNull()).select("seq"), "seq", "left_semi")
        apply_to_current(invoice_lines.select(*S.INVOICE_LINES.fieldNames()), accepted, LINE_KEYS, f"{out}/invoice_lines",
                         last.attempt if last else None, attempt)
    batches.commit(spark, out, log, batch_id if batch_id is not None else last.batch_id if last else -1, attempt, upto, newest)


def start_ordered_admission(stream: DataFrame, articles: DataFrame, out: str, checkpoint: str, lateness: dt.timedelta,
                            trigger: dict | None = None, invoice_lines: DataFrame | None = None) -> StreamingQuery:
    """Admit line changes in seq order as they arrive, exactly as the batch admission would.

    A change is judged only once no change with a smaller seq can still arrive: every micro-batch seals the changes
    committed at least ``lateness`` before the latest commit time seen (``changed_at`` grows with ``seq``, and
    ``lateness`` bounds how late a delivery can be) and keeps the others open. Sealed changes go through the batch
    admission, starting from the stock that the seal before left. A delivery later than ``lateness`` finds its time
    sealed and is rejected as out of order (-20004), never dropped. ``flush_ordered_admission`` seals the rest when the
    stream is known to be complete. With ``invoice_lines``, each seal also merges its accepted changes into a current
    copy of that table (``lines_after_stream``).
    """

    def receive(batch: DataFrame, batch_id: int) -> None:
        _seal(batch.sparkSession, articles, out, batch, batch_id, lateness, invoice_lines)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(receive)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def flush_ordered_admission(spark: SparkSession, articles: DataFrame, out: str, invoice_lines: DataFrame | None = None) -> None:
    """Seal every change still open (use once the change stream is complete). Flushing again, or going on with the
    stream after it, repeats no verdict."""
    _seal(spark, articles, out, None, None, dt.timedelta(0), invoice_lines)


def admitted_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """Every verdict written so far by ordered admission."""
    return batches.read_attempts(spark, f"{out}/verdicts", batches.commits(spark, out), admission.VERDICTS)


def reorder_alerts(spark: SparkSession, articles: DataFrame, out: str) -> DataFrame:
    """Every reorder alert raised so far by ordered admission: an article whose stock fell under its minimum
    in a seal, with the stock before and after that seal, the units needed to reach the minimum, and the seal's number."""
    sealed = batches.read_attempts(spark, f"{out}/stock", batches.commits(spark, out), STOCK_SCHEMA)
    return admission.reorder_crossings(articles, sealed.withColumnRenamed("stock", "stock_after"))


def lines_after_stream(spark: SparkSession, invoice_lines: DataFrame, out: str) -> DataFrame:
    """The invoice lines with every change merged that ordered admission has accepted so far."""
    log = batches.commits(spark, out)
    return read_current(spark, f"{out}/invoice_lines", log[-1].attempt, S.INVOICE_LINES, LINE_KEYS) if log else invoice_lines


# --- ordered admission, low latency ------------------------------------------------------------------------------

_ARRIVAL_STATE = T.StructType([T.StructField("article_id", T.StringType()), T.StructField("stock_now", T.IntegerType()),
                               T.StructField("last_seq", T.LongType())])


def start_arrival_order_admission(stream: DataFrame, articles: DataFrame, out: str, checkpoint: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Judge each change in the micro-batch it arrives in, against the stock that earlier micro-batches left.

    No change waits for stragglers: within a batch an article's changes are judged in seq order, and a change
    arriving after a later change of its article (seq not above the last judged one) is rejected as out of order
    (-20004) without moving stock. A batch goes through the batch admission, so that a hot article is spread over tasks.
    ``out`` is a Parquet folder of verdicts by ``batch``. Inside each batch's folder, hidden from readers of the
    verdicts, lies the stock of every article judged so far; renaming the folder makes both visible at once.
    """

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = batches.numbered(spark, out, "batch")
        if done and done[-1] >= batch_id:
            return
        attempt = batches.new_attempt()
        state = spark.read.schema(_ARRIVAL_STATE).parquet(f"{out}/batch={done[-1]}/_stock") if done else \
            spark.createDataFrame([], _ARRIVAL_STATE)
        opening = articles.select("article_id", "stock").join(state, "article_id", "left").select(
            "article_id", F.when(F.col("last_seq").isNull(), F.col("stock")).otherwise(F.col("stock_now")).alias("stock"),
            "last_seq", F.lit(True).alias("known"))
        arrived = batch.dropDuplicates(["seq"]).withColumn("article_id", change_article())
        arrived = write_and_read(arrived.join(opening, "article_id", "left"), f"{out}/_arrived/{attempt}")
        late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
        if done:
            # Only late changes and those of unknown articles can repeat a change that has its verdict.
            lo, hi = arrived.filter(late | F.col("known").isNull()).agg(F.min("seq"), F.max("seq")).first()
            if lo is not None:
                judged = spark.read.schema(admission.VERDICTS).parquet(out).filter(F.col("seq").between(lo, hi))
                arrived = arrived.join(judged.select("seq"), "seq", "left_anti")
        on_time = arrived.filter(~late).select(*S.LINE_CHANGES.fieldNames())
        rejected = arrived.filter(late).select(
            "seq", "op", "article_id", F.lit(S.OUT_OF_ORDER_CODE).alias("error_code"),
            F.lit(S.OUT_OF_ORDER_MESSAGE).alias("error_message"), F.col("stock").alias("stock_after"))
        verdicts = write_and_read(admission.admit_line_changes(opening, on_time).unionByName(rejected), f"{out}/_judged/{attempt}")
        moved = verdicts.join(articles.select("article_id"), "article_id", "left_semi").select(
            "article_id", F.col("stock_after").alias("stock_now"), F.col("seq").alias("last_seq"))
        last = F.max_by(F.struct("stock_now", "last_seq"), "last_seq").alias("last")
        state.unionByName(moved).groupBy("article_id").agg(last).select("article_id", "last.*").write.parquet(
            f"{out}/_judged/{attempt}/_stock")
        batches.publish(spark, f"{out}/_judged/{attempt}", f"{out}/batch={batch_id}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(judge)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )
