"""Card security: merchants where card data was likely stolen, and holds on cards after a fraud.

Both jobs read the pipe-delimited transaction feed.  A transaction counts if it has
all fields up to the fraud flag, a card number and a readable time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.functions import text
from feedline.operators.enrich import enrich
from feedline.plans.transactions import CARD_FIELD, FLAG_FIELD, MERCHANT_FIELD, txn_topic, with_fields, written_seconds
from feedline.session import run_dir
from feedline.sinks.topics import write_topic
from feedline.sources.topics import Topic, file_topic, read_topic, read_topic_batch
from feedline.streaming.controls import drain

DAY_SECONDS = 86_400


def dated_transactions(messages: DataFrame) -> DataFrame:
    """``partition``, ``offset``, ``cc_num``, ``merchant``, ``at`` (epoch seconds), ``is_flagged`` and ``value``.

    Repeated deliveries are still there.  Works on batches and streams.
    """
    rows = with_fields(messages, ["partition", "offset"]).filter(F.size("fields") > FLAG_FIELD)
    return rows.select(
        "partition", "offset", text.field("fields", CARD_FIELD).alias("cc_num"),
        text.field("fields", MERCHANT_FIELD).alias("merchant"), written_seconds("fields").alias("at"),
        text.flag_equals(text.field("fields", FLAG_FIELD)).alias("is_flagged"), "value").filter(
        "cc_num != '' and at is not null")


def merchant_exposure(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Merchants that cards used within ``days`` before their first fraud, with the share of their cards for which that holds.

    Where card data is stolen, many of the merchant's cards see their first fraud soon
    after.  Transactions are first reduced to one row per card and merchant inside each
    task, so neither a busy card nor a busy merchant gathers in one task; repeated
    deliveries change nothing.
    """
    used = transactions.filter("merchant != ''").select("cc_num", "merchant", "at", "is_flagged")
    first = used.filter("is_flagged").groupBy("cc_num").agg(F.min("at").alias("first_fraud"))
    before = F.col("first_fraud") - F.col("at")
    exposed = F.coalesce((before > 0) & (before <= days * DAY_SECONDS), F.lit(False))
    per_card = enrich(used, first, "cc_num", ["first_fraud"]).groupBy("merchant", "cc_num").agg(F.max(exposed).alias("exposed"))
    return per_card.groupBy("merchant").agg(
        F.count("*").alias("n_cards"), F.count_if("exposed").alias("n_exposed")).filter("n_exposed > 0").withColumn(
        "exposed_share", F.col("n_exposed") / F.col("n_cards"))


def compromised_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where cards of the transaction topic were used in the 30 days before their first fraud."""
    return merchant_exposure(dated_transactions(read_topic_batch(spark, txn_topic(tables_dir))))


HOLD_KEY = "partition int, offset bigint, cc_num string"


def held_transactions(transactions: DataFrame, seconds: int = DAY_SECONDS) -> DataFrame:
    """Transactions whose card had a flagged one at most ``seconds`` before: ``partition``, ``offset``, ``cc_num``, ``value``.

    On a stream, both sides of the join are kept as state, so a flag that arrives after
    the transactions it holds still finds them, however late, and each is returned once.
    Card and time window together are the key: a busy card's state is spread
    over its windows.  State grows with the feed; use a state store that keeps it on disk.
    """
    window = F.floor(F.col("at") / seconds)
    flags = transactions.filter("is_flagged").select(
        F.col("cc_num").alias("_card"), F.col("at").alias("_flagged_at"), F.explode(F.array(window, window + 1)).alias("_window"))
    since = F.col("at") - F.col("_flagged_at")
    held = transactions.select("partition", "offset", "cc_num", "at", "value", window.alias("window")).join(
        flags, (F.col("cc_num") == F.col("_card")) & (F.col("window") == F.col("_window")) & (since > 0) & (since <= seconds))
    return held.select("partition", "offset", "cc_num", "value").dropDuplicates(["partition", "offset"])


def hold_cards(spark: SparkSession, source: Topic, target: Topic, checkpoint: str, starting_offsets: str = "latest",
               interval: str | None = None, drain: bool = False) -> StreamingQuery:
    """Publish each transaction made within a day after a fraud on its card to the hold topic, text unchanged.

    The message key is a JSON object that names the record's partition, offset and card,
    so that consumers can tell a repeated delivery.
    """
    held = held_transactions(dated_transactions(read_topic(spark, source, starting_offsets)))
    out = held.select(F.to_json(F.struct("partition", "offset", "cc_num")).alias("key"), "value")
    return write_topic(out, target, checkpoint, "append", interval, drain)


def hold_cards_after_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the transaction topic through the card hold; return what was published."""
    run = run_dir(spark, "hold_cards_after_fraud")
    target = file_topic("hold", f"{run}/topic")
    drain(hold_cards(spark, txn_topic(tables_dir), target, f"{run}/checkpoint", "earliest", drain=True))
    published = spark.read.schema("key string, value string").parquet(target.path)
    return published.select(F.from_json("key", HOLD_KEY).alias("k"), "value").select("k.*", "value")
