"""Copy per-candidate tally updates from their changelog topic into the index.

The changelog is read as a stream from its earliest record.  Each micro-batch
becomes index documents and bulk bodies; the documents are committed to the
index folder under the batch id (a replay writes nothing twice) and the bodies
are sent when a search endpoint is configured.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotline import schemas, session
from ballotline.operators.changelog import latest_per_group
from ballotline.sinks.index import IndexSettings, bulk_bodies, documents, send_bulk
from ballotline.sinks.topics import BATCH_HEADER, TopicSink
from ballotline.sources.topics import TopicSource, read_record_stream
from ballotline.streaming.ledger import CommittedTable
from ballotline.streaming.runner import await_all, trigger_options

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("source", T.StringType()),
])
BODY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("documents", T.LongType()),
    T.StructField("body", T.StringType()),
])


@dataclass(frozen=True)
class IndexOutputs:
    documents: CommittedTable
    bodies: CommittedTable
    checkpoint: str
    settings: IndexSettings = IndexSettings()
    endpoint: str | None = None

    @staticmethod
    def under(root: str, settings: IndexSettings = IndexSettings(), endpoint: str | None = None) -> "IndexOutputs":
        return IndexOutputs(CommittedTable(f"{root}/index_documents", DOCUMENT_SCHEMA),
                            CommittedTable(f"{root}/bulk_bodies", BODY_SCHEMA),
                            f"{root}/checkpoints/index", settings, endpoint)


def changelog_stream(spark: SparkSession, changelog: TopicSink, max_per_trigger: int | None = None) -> DataFrame:
    """A changelog topic as a stream of (value text, offset).

    ``max_per_trigger`` bounds a micro-batch, in records for Kafka and files for
    folders.  A Kafka topic's partitions each count their own offsets, so there
    the id of the micro-batch that published an update takes the offset's place:
    a batch holds a group once, and later batches hold later totals.
    """
    if changelog.kafka_servers:
        records = read_record_stream(spark, TopicSource(
            topic=changelog.topic, kafka_servers=changelog.kafka_servers, max_records_per_trigger=max_per_trigger,
            options={"includeHeaders": "true"}))
        batch = F.filter("headers", lambda header: header["key"] == BATCH_HEADER)[0]["value"]
        return records.select(F.col("value").cast("string").alias("value"), batch.cast("string").cast("long").alias("offset"))
    schema = T.StructType(list(schemas.RECORD_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    stream = reader.parquet(changelog.folder)
    return stream.select(F.col("value").cast("string").alias("value"), "offset")


def index_batch(updates: DataFrame, batch_id: int, out: IndexOutputs) -> None:
    """Index one micro-batch of updates; safe to replay."""
    spark = updates.sparkSession
    if out.documents.has(spark, batch_id):
        return
    docs = documents(updates, out.settings).persist()
    try:
        bodies = bulk_bodies(docs, out.settings, batch_id)
        out.bodies.commit(bodies, batch_id)
        if out.endpoint:
            send_bulk(out.bodies.read_batch(spark, batch_id), out.endpoint)
        out.documents.commit(docs, batch_id)
    finally:
        docs.unpersist()


def start_index(spark: SparkSession, changelog: TopicSink, out: IndexOutputs,
                available_now: bool = True, interval: str | None = None,
                max_per_trigger: int | None = None) -> StreamingQuery:
    session.configure(spark)
    out.documents.create_if_absent(spark)
    writer = (changelog_stream(spark, changelog, max_per_trigger).writeStream
              .option("checkpointLocation", out.checkpoint)
              .foreachBatch(lambda df, bid: index_batch(df, bid, out)))
    trig = trigger_options(available_now, interval)
    if trig:
        writer = writer.trigger(**trig)
    return writer.start()


def run_index(spark: SparkSession, changelog: TopicSink, out: IndexOutputs) -> None:
    await_all([start_index(spark, changelog, out)])


def read_index(spark: SparkSession, out: IndexOutputs) -> DataFrame:
    """The index as a search engine holds it.

    With ids on: one document per id, the highest version.  With ids off:
    every document.  Columns are the document's JSON fields.
    """
    docs = out.documents.read(spark)
    if out.settings.document_ids:
        docs = latest_per_group(docs, ["doc_id"], value="source", version="version")
    parsed = F.from_json(F.col("source"), schemas.CANDIDATE_TALLY_SCHEMA)
    return docs.select(*[parsed[f].alias(f) for f in schemas.CANDIDATE_TALLY_SCHEMA.fieldNames()])
