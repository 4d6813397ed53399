"""Topic endpoints and readers.

A :class:`Topic` names a message topic and how to reach it.  In production it
is a Kafka topic (format ``kafka``) with broker and security options.  A topic
can also be backed by a folder of message-shaped files (the columns of Spark's
topic source), which is how recorded topics are replayed and how the jobs are
exercised without a broker.  Both give the same seven message columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedline.functions.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from feedline.sources.tables import table_files


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``format`` is ``kafka`` for a broker topic, or a file format (``parquet``)
    for a recorded topic stored under ``path``; ``pattern`` restricts the files
    read there.  ``options`` pass through to Spark (``kafka.*`` settings such as
    ``kafka.security.protocol`` or ``kafka.sasl.kerberos.service.name``).
    """

    name: str
    format: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None
    pattern: str | None = None

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def kafka_topic(name: str, brokers: str, security: Mapping[str, str] | None = None) -> Topic:
    """A broker topic; ``security`` holds ``kafka.*`` options shared by reader and writer."""
    opts = {"kafka.bootstrap.servers": brokers, **dict(security or {})}
    return Topic(name=name, format="kafka", options=opts)


def secured_options(service_name: str = "kafka", truststore: str | None = None,
                    truststore_password: str | None = None,
                    mechanism: str | None = None) -> dict[str, str]:
    """``kafka.*`` options for a SASL_SSL cluster with Kerberos or PLAIN login."""
    opts = {"kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.kerberos.service.name": service_name}
    if truststore:
        opts["kafka.ssl.truststore.location"] = truststore
    if truststore_password:
        opts["kafka.ssl.truststore.password"] = truststore_password
    if mechanism:
        opts["kafka.sasl.mechanism"] = mechanism
    return opts


def file_topic(name: str, path: str, pattern: str | None = None, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> Topic:
    """A recorded topic: message-shaped files under the folder ``path``.

    ``options`` pass to the file source, for example ``maxFilesPerTrigger``.
    """
    return Topic(name=name, format=fmt, path=path, pattern=pattern, options=dict(options or {}))


def table_topic(tables_dir: str, table: str, name: str | None = None) -> Topic:
    """The recorded topic kept as ``<tables_dir>/<table>.parquet``, a file or a folder of files."""
    return file_topic(name or table, table_files(tables_dir, table))


def kafka_source_options(topic: Topic, starting_offsets: str = "latest",
                         fail_on_data_loss: bool | None = None,
                         max_offsets_per_trigger: int | None = None,
                         starting_timestamp: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """The option map handed to Spark's Kafka source for ``topic``.

    ``min_partitions`` splits the offset ranges of a micro-batch into at least
    that many tasks, so a topic with few partitions still uses the cluster.
    Without ``fail_on_data_loss``, the topic's own ``failOnDataLoss`` option holds.
    """
    opts = {**dict(topic.options), "subscribe": topic.name}
    if fail_on_data_loss is not None:
        opts["failOnDataLoss"] = str(fail_on_data_loss).lower()
    if starting_timestamp is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp))
    else:
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def read_topic(spark: SparkSession, topic: Topic, starting_offsets: str = "latest",
               fail_on_data_loss: bool | None = None, max_offsets_per_trigger: int | None = None,
               max_files_per_trigger: int | None = None,
               starting_timestamp: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of message columns.

    For a broker topic this is Spark's Kafka source; ``starting_offsets`` is
    ``latest``, ``earliest`` or a JSON offset map, and ``starting_timestamp``
    (epoch ms) starts each partition at its first offset at or after that time.
    A recorded topic streams its files in arrival order; it always starts from
    its first file, and its progress lives in the query's checkpoint.
    """
    if topic.is_kafka:
        opts = kafka_source_options(topic, starting_offsets, fail_on_data_loss,
                                    max_offsets_per_trigger, starting_timestamp, min_partitions)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(topic.format).schema(MESSAGE_SCHEMA).options(**dict(topic.options))
    if topic.pattern:
        reader = reader.option("pathGlobFilter", topic.pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(topic.path).select(*MESSAGE_COLUMNS)


def read_topic_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """The whole retained content of a topic as a batch DataFrame."""
    if topic.is_kafka:
        opts = kafka_source_options(topic, "earliest")
        opts["endingOffsets"] = "latest"
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.format(topic.format).schema(MESSAGE_SCHEMA)
    if topic.pattern:
        reader = reader.option("pathGlobFilter", topic.pattern)
    return reader.load(topic.path).select(*MESSAGE_COLUMNS)
