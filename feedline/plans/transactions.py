"""Card transaction feed: pipe-delimited records, fraud routing, card summaries
and a fraud-scoring model.

Field layout (numbered from 0): card number, time, merchant, category, amount,
city, state, zip, latitude, longitude, fraud flag, transaction number.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.functions import text
from feedline.functions.geo import great_circle_km
from feedline.operators.dedupe import DELIVERY_KEY, dedupe_deliveries
from feedline.operators.latest import latest_per_key
from feedline.session import materialize, run_dir
from feedline.sinks.topics import write_topic
from feedline.sources.topics import Topic, file_topic, read_topic, read_topic_batch, table_topic
from feedline.streaming.controls import drain

TXN_TABLE = "txn_messages"
FLAG_FIELD = 10
CARD_FIELD = 0
TIME_FIELD = 1
MERCHANT_FIELD = 2
AMOUNT_FIELD = 4
LATITUDE_FIELD = 8
LONGITUDE_FIELD = 9
TRANS_NUM_FIELD = 11


def txn_topic(tables_dir: str) -> Topic:
    return table_topic(tables_dir, TXN_TABLE, name="transactions")


def with_fields(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages with the record text in ``value`` and its pipe-split ``fields``.

    The two columns come out of a one-row generator, so later filters on the
    fields stay above it and each record is split once.
    """
    keep = list(keep if keep is not None else DELIVERY_KEY)
    decoded = messages.select(*keep, text.utf8_text("value").alias("_text"))
    row = F.struct(F.col("_text").alias("value"), text.split_fields("_text", "|").alias("fields"))
    return decoded.select(*keep, F.inline(F.array(row)))


def split_transactions(messages: DataFrame) -> DataFrame:
    """Card number, raw fraud flag and field count of every record, repeats included."""
    rows = with_fields(messages, ["partition", "offset"])
    n_fields = F.when(F.col("value").isNotNull(), F.size("fields").cast("int"))
    return rows.select(
        "partition", "offset",
        text.field("fields", CARD_FIELD).alias("cc_num"),
        F.when(n_fields > FLAG_FIELD, text.field("fields", FLAG_FIELD)).alias("is_fraud"),
        n_fields.alias("n_fields"))


def split_transaction_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card number, fraud flag and field count for each transaction record."""
    return split_transactions(read_topic_batch(spark, txn_topic(tables_dir)))


def written_seconds(fields: str) -> Column:
    """The record's time (``yyyy-MM-dd HH:mm:ss``, taken as UTC) in epoch seconds, null if it is not one."""
    written = text.field(fields, TIME_FIELD)
    return F.unix_seconds(F.when(written.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
                                 F.try_to_timestamp(F.concat(written, F.lit("Z")))))


def located_transactions(messages: DataFrame) -> DataFrame:
    """Card, time in epoch seconds and place of each delivered record that has a valid time and coordinates."""
    return with_fields(messages, ["partition", "offset"]).select(
        "partition", "offset", text.field("fields", CARD_FIELD).alias("cc_num"), written_seconds("fields").alias("at"),
        text.strict_decimal(text.field("fields", LATITUDE_FIELD)).alias("lat"),
        text.strict_decimal(text.field("fields", LONGITUDE_FIELD)).alias("lon")).filter(
        F.col("at").isNotNull() & F.col("cc_num").isNotNull() & F.col("lat").between(-90, 90)
        & F.col("lon").between(-180, 180)).dropDuplicates(["partition", "offset"])


def impossible_trips(located: DataFrame, least_km: float = 100.0, most_kmh: float = 900.0) -> DataFrame:
    """Records too far from the card's record before them to be reached in the time between.

    Records are compared within each card and hour, and the first of an hour with the
    last of the card's hour before it, so a card with very many records is still
    spread over many tasks.
    """
    order = ["at", "partition", "offset"]
    record = F.struct(*order, "lat", "lon")
    hours = located.withColumn("hour", F.floor(F.col("at") / 3600)).withColumn("record", record)
    lasts = hours.groupBy("cc_num", "hour").agg(F.max("record").alias("last"))
    carried = lasts.select("cc_num", "hour", F.lag("last").over(Window.partitionBy("cc_num").orderBy("hour")).alias("carried"))
    within = F.lag("record").over(Window.partitionBy("cc_num", "hour").orderBy(*order))
    pairs = hours.withColumn("before", within).join(carried, ["cc_num", "hour"]).withColumn(
        "before", F.coalesce("before", "carried"))
    trips = pairs.select(
        "partition", "offset", "cc_num", F.col("before.partition").alias("prev_partition"),
        F.col("before.offset").alias("prev_offset"), (F.col("at") - F.col("before.at")).alias("seconds"),
        great_circle_km(F.col("lat"), F.col("lon"), F.col("before.lat"), F.col("before.lon")).alias("km"))
    return trips.filter((F.col("km") > least_km) & (F.col("km") * 3600 > F.col("seconds") * most_kmh))


def impossible_card_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card transactions that their card cannot have travelled to since the one before."""
    return impossible_trips(located_transactions(read_topic_batch(spark, txn_topic(tables_dir))))


def flagged(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records with at least 11 fields whose flag (field 10) is the integer 1.

    The flag is trimmed of spaces and must be an optional sign and digits, so
    ``1``, `` 1`` and ``01`` pass while ``1.0``, ``x``, empty and ``0`` do not.
    Short or null records are dropped without error.
    """
    rows = with_fields(messages, keep)
    keep_rows = (F.size("fields") > FLAG_FIELD) & text.flag_equals(text.field("fields", FLAG_FIELD), 1)
    return rows.filter(F.col("value").isNotNull() & keep_rows)


def route_flagged(spark: SparkSession, source: Topic, target: Topic, checkpoint: str,
                  starting_offsets: str = "latest", interval: str | None = None,
                  drain: bool = False) -> StreamingQuery:
    """Forward flagged records, text unchanged, keyed by card number, to the fraud topic."""
    rows = flagged(read_topic(spark, source, starting_offsets), keep=[])
    out = rows.select(text.field("fields", CARD_FIELD).alias("key"), "value")
    return write_topic(out, target, checkpoint, "append", interval, drain)


def route_flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the transaction topic's flagged records; return what was published."""
    run = run_dir(spark, "route_flagged_transactions")
    target = file_topic("fraud", f"{run}/topic")
    drain(route_flagged(spark, txn_topic(tables_dir), target, f"{run}/checkpoint",
                        "earliest", drain=True))
    return spark.read.schema("key string, value string").parquet(target.path).select(
        F.col("key").alias("cc_num"), "value")


def card_summary(messages: DataFrame) -> DataFrame:
    """Per card with a flagged record: its records, flagged records and flagged amount.

    Counts distinct deliveries with at least 11 fields.  The aggregation is
    partial per task, so one card holding many records stays cheap.
    """
    rows = with_fields(messages)
    rows = rows.filter(F.col("value").isNotNull() & (F.size("fields") > FLAG_FIELD))
    rows = rows.select(*DELIVERY_KEY,
                       text.field("fields", CARD_FIELD).alias("cc_num"),
                       text.flag_equals(text.field("fields", FLAG_FIELD), 1).alias("is_flagged"),
                       text.strict_decimal(text.field("fields", AMOUNT_FIELD)).alias("amount"))
    per_card = dedupe_deliveries(rows).groupBy("cc_num").agg(
        F.count("*").alias("n_records"),
        F.sum(F.col("is_flagged").cast("long")).alias("n_flagged"),
        F.sum(F.when(F.col("is_flagged"), F.col("amount"))).alias("flagged_amount"))
    return per_card.filter(F.col("n_flagged") > 0)


def flagged_card_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction and flagged counts and flagged amount per card with any flag."""
    return card_summary(read_topic_batch(spark, txn_topic(tables_dir)))


# --- Fraud model -----------------------------------------------------------

CATEGORY_FIELD = 3
TIME_FIELD = 1
# Inputs of the fraud model: spending category and hour of day (one-hot) and
# log amount.  Per-state indicators were tried and lowered held-out accuracy.
ONE_HOT_FEATURES = ["category", "hour"]


def transaction_features(rows: DataFrame) -> DataFrame:
    """Model inputs from the record fields other than the flag and transaction number:
    spending category, hour of day and log amount."""
    f = F.col("fields")
    amount = text.strict_decimal(text.field(f, AMOUNT_FIELD))
    stamp = text.field(f, TIME_FIELD)
    valid = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    # The hour as written: reading it back from a timestamp would shift it in
    # daylight-saving gaps of the session time zone.
    hour = F.when(valid, F.substring(stamp, 12, 2).cast("int").cast("string"))
    return rows.withColumns({
        "category": F.coalesce(text.field(f, CATEGORY_FIELD), F.lit("")),
        "hour": F.coalesce(hour, F.lit("")),
        "log_amount": F.coalesce(F.log1p(F.greatest(amount, F.lit(0.0))), F.lit(0.0)),
    })


def transaction_number() -> Column:
    """The transaction number in ``fields``, without white space around it."""
    return F.regexp_replace(text.field("fields", TRANS_NUM_FIELD), r"^\s+|\s+$", "")


def labelled_transactions(messages: DataFrame) -> DataFrame:
    """Distinct records with at least 12 fields and a 0/1 label, one per transaction
    number (the last delivered), with ``trans_num``, ``label`` and ``fields``."""
    rows = with_fields(messages)
    rows = rows.filter(F.col("value").isNotNull() & (F.size("fields") > TRANS_NUM_FIELD))
    flag = F.trim(text.field("fields", FLAG_FIELD))
    rows = rows.filter(flag.isin("0", "1")).select(
        *DELIVERY_KEY,
        transaction_number().alias("trans_num"),
        flag.cast("int").alias("label"),
        "fields")
    return latest_per_key(rows, ["trans_num"], ["partition", "offset"], ["label", "fields"])


def is_test_record(trans_num: str = "trans_num") -> Column:
    """The held-out set: transaction numbers ending in 0, 1, 2 or 3."""
    return F.substring(F.col(trans_num), -1, 1).isin("0", "1", "2", "3")


def fraud_estimator() -> Pipeline:
    """One-hot category and hour plus log amount into a logistic regression,
    weighted so the rare fraud class counts as much as the rest."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in ONE_HOT_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in ONE_HOT_FEATURES],
                            outputCols=[f"{c}_vec" for c in ONE_HOT_FEATURES],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in ONE_HOT_FEATURES] + ["log_amount"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=30, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_fraud_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled training rows (``fields`` and ``label``)."""
    feats = transaction_features(train)
    rate = feats.agg(F.avg("label")).first()[0]
    if rate in (None, 0.0, 1.0):
        rate = 0.5  # one class only: nothing to balance
    weighted = feats.withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(0.5 / rate)).otherwise(F.lit(0.5 / (1 - rate))))
    return fraud_estimator().fit(weighted)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score``, the fraud probability, added."""
    scored = model.transform(transaction_features(rows))
    return scored.withColumn("score", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double")))


def train_and_score(messages: DataFrame, model_path: str) -> DataFrame:
    """Train on the training split, save the fitted model to ``model_path`` and
    score the held-out split: ``trans_num``, ``label``, ``score``."""
    labelled = materialize(labelled_transactions(messages))
    model = fit_fraud_model(labelled.filter(~is_test_record()))
    model.write().overwrite().save(model_path)
    scored = score(model, labelled.filter(is_test_record()))
    return scored.select("trans_num", "label", "score")


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the fraud model on the transaction topic and score its held-out records."""
    run = run_dir(spark, "train_fraud_model")
    return train_and_score(read_topic_batch(spark, txn_topic(tables_dir)), f"{run}/model")


def score_stream(spark: SparkSession, source: Topic, model_path: str, target: Topic,
                 checkpoint: str, threshold: float = 0.5, starting_offsets: str = "latest",
                 interval: str | None = None, drain: bool = False) -> StreamingQuery:
    """Score arriving records with a saved model; publish those scoring at least
    ``threshold`` to the review topic, keyed by transaction number.

    The value is a JSON object with the transaction number, card, score and
    the record text.
    """
    model = PipelineModel.load(model_path)
    rows = with_fields(read_topic(spark, source, starting_offsets), keep=[])
    rows = rows.filter(F.col("value").isNotNull() & (F.size("fields") > TRANS_NUM_FIELD))
    scored = score(model, rows)
    review = scored.filter(F.col("score") >= F.lit(threshold)).select(
        transaction_number().alias("key"),
        F.to_json(F.struct(
            transaction_number().alias("trans_num"),
            text.field("fields", CARD_FIELD).alias("cc_num"),
            F.col("score"), F.col("value").alias("record"))).alias("value"))
    return write_topic(review, target, checkpoint, "append", interval, drain)


# Records scoring at least this are routed for review.  Training weights the
# classes equally, so scores are not fraud rates; 0.9 keeps the review queue short.
REVIEW_THRESHOLD = 0.9
REVIEW_SCHEMA = "trans_num string, cc_num string, score double, record string"


def score_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the model, then stream the whole transaction topic through it and
    return the records routed for review."""
    run = run_dir(spark, "score_transactions_stream")
    messages = read_topic_batch(spark, txn_topic(tables_dir))
    train_and_score(messages, f"{run}/model")
    target = file_topic("review", f"{run}/topic")
    drain(score_stream(spark, txn_topic(tables_dir), f"{run}/model", target, f"{run}/checkpoint",
                       threshold=REVIEW_THRESHOLD, starting_offsets="earliest", drain=True))
    published = spark.read.schema("key string, value string").parquet(target.path)
    return published.select(F.from_json("value", REVIEW_SCHEMA).alias("r")).select("r.*")
