"""Repair of the vote topic after a crash between storing and publishing.

A vote is stored first and published afterwards.  If a job dies in between and
isn't restarted from its checkpoint, the ledger holds votes that no tally will
ever see.  The repair publishes those, and only those, so it can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.functions.times import whole_seconds
from ballotline.operators.broadcast import bounded_broadcast
from ballotline.operators.counted import stored_per_voter
from ballotline.sinks.tables import next_batch_id
from ballotline.sinks.topics import TopicSink, publish
from ballotline.streaming.record import vote_messages


def missing_votes(ledger: DataFrame, published: DataFrame, voters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored votes whose voter_id is on no ``published`` message, as the fifteen message fields.

    Voter and candidate details come from their tables and are NULL where the
    id isn't there.  Votes without a voter id can't be matched and stay out.
    """
    stored = stored_per_voter(ledger).withColumn("voting_time", whole_seconds(F.col("voting_time")))
    missing = stored.join(published.select("voter_id"), "voter_id", "left_anti")
    return (missing.join(voters, "voter_id", "left").join(bounded_broadcast(candidates), "candidate_id", "left")
            .select(*schemas.VOTE_FIELDS))


def republish_missing(missing: DataFrame, sink: TopicSink) -> int:
    """Publish ``missing`` votes keyed by voter; returns the batch id a folder topic got them under."""
    batch_id = 0 if sink.folder is None else next_batch_id(missing.sparkSession, sink.folder)
    publish(vote_messages(missing), sink, batch_id)
    return batch_id
