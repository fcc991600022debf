"""The search-index sink: bulk request bodies for the index named ``votes``.

Each tally update becomes one document with its JSON fields unchanged.  With
document ids on, the id is derived from the group (candidate_id,
candidate_name, party) and the document carries the update's version (its
changelog offset) as an external version, so a later update replaces an
earlier one, an older or replayed one never does, and the index holds one
document per group.  With ids off every update is kept as history.

Bodies are built per micro-batch and chunk inside Spark; a chunk holds about
``docs_per_request`` documents, so no single request grows with the data.
"""

from __future__ import annotations

import json
import urllib.request
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline import schemas

INDEX_NAME = "votes"


@dataclass(frozen=True)
class IndexSettings:
    index: str = INDEX_NAME
    document_ids: bool = True
    docs_per_request: int = 500


def document_id(keys: list[str] = schemas.CANDIDATE_TALLY_KEYS) -> Column:
    """A stable id for a tally group; NULL key parts are part of the identity."""
    return F.sha2(F.to_json(F.array(*[F.col(k) for k in keys])), 256)


def documents(updates: DataFrame, settings: IndexSettings) -> DataFrame:
    """Index documents from changelog updates (``value`` JSON text and ``offset``)."""
    parsed = F.from_json(F.col("value"), schemas.CANDIDATE_TALLY_SCHEMA)
    keyed = updates.select(
        "value", F.col("offset").alias("version"),
        *[parsed[k].alias(k) for k in schemas.CANDIDATE_TALLY_KEYS])
    doc_id = document_id() if settings.document_ids else F.lit(None).cast("string")
    return keyed.select(doc_id.alias("doc_id"), "version", F.col("value").alias("source"))


def action_line(settings: IndexSettings) -> Column:
    """The bulk action preceding each document."""
    if settings.document_ids:
        meta = F.struct(F.lit(settings.index).alias("_index"), F.col("doc_id").alias("_id"),
                        F.col("version").alias("version"), F.lit("external_gte").alias("version_type"))
    else:
        meta = F.struct(F.lit(settings.index).alias("_index"))
    return F.to_json(F.struct(meta.alias("index")))


def bulk_bodies(docs: DataFrame, settings: IndexSettings, batch_id: int) -> DataFrame:
    """Newline-delimited bulk bodies, one per chunk of about ``docs_per_request`` documents."""
    n = docs.count()
    chunks = max(1, -(-n // settings.docs_per_request))
    lines = docs.select(
        F.pmod(F.xxhash64("source", "version"), F.lit(chunks)).alias("chunk"),
        F.concat(action_line(settings), F.lit("\n"), F.col("source"), F.lit("\n")).alias("pair"))
    return (lines.groupBy("chunk")
            .agg(F.count(F.lit(1)).alias("documents"), F.concat_ws("", F.collect_list("pair")).alias("body"))
            .select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "chunk", "documents", "body"))


def check_reply(reply: bytes) -> None:
    """Raise when the index refused a document.

    A bulk request succeeds as a whole even then.  A version conflict isn't a
    refusal: the index already holds this update or a later one.
    """
    answer = json.loads(reply)
    if not answer.get("errors"):
        return
    refused = [result["error"] for item in answer["items"] for result in item.values()
               if result.get("error") and result["error"].get("type") != "version_conflict_engine_exception"]
    if refused:
        raise RuntimeError(f"the index refused {len(refused)} documents, first: {refused[0]}")


def send_bulk(bodies: DataFrame, url: str, timeout_s: float = 30.0) -> None:
    """POST each body to ``<url>/_bulk`` from the executors, one request per chunk."""
    endpoint = url.rstrip("/") + "/_bulk"

    def post(rows):
        for row in rows:
            req = urllib.request.Request(endpoint, data=row.body.encode("utf-8"), method="POST",
                                         headers={"Content-Type": "application/x-ndjson"})
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                if resp.status >= 300:
                    raise RuntimeError(f"bulk request failed with status {resp.status}")
                check_reply(resp.read())

    bodies.select("body").foreachPartition(post)
