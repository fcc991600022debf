"""Declared schemas of the election tables and messages, each stated once."""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of the voter record: voters table, voter topic value, and the
# first seven members of a vote message.
VOTER_FIELDS = ["voter_id", "voter_name", "voter_age", "voter_gender", "email", "phone", "address"]

# Field order of the candidate record: candidates table and the candidate part
# of a vote message.
CANDIDATE_FIELDS = ["candidate_id", "candidate_name", "candidate_age", "candidate_gender", "party", "image_url"]

# The fifteen members of a vote message, in publishing order.
VOTE_FIELDS = VOTER_FIELDS + CANDIDATE_FIELDS + ["voting_time", "vote"]

# Columns of the votes ledger.
LEDGER_FIELDS = ["candidate_id", "voter_id", "voting_time", "vote"]

# Members that hold JSON integers; every other member except voting_time is text.
INTEGER_FIELDS = {"voter_age", "candidate_age", "vote"}

# Text columns of the voters table bounded at 255 characters, in table order.
VOTER_TEXT_FIELDS = ["voter_id", "voter_name", "voter_gender", "email", "phone", "address"]
MAX_TEXT_CHARS = 255

# Parties handed to the first three candidates, by position.
PARTIES = ["Republican", "Democrat", "Independent"]


def _field_type(name: str) -> T.DataType:
    if name in INTEGER_FIELDS:
        return T.IntegerType()
    if name == "voting_time":
        return T.TimestampType()
    return T.StringType()


VOTE_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in VOTE_FIELDS])
VOTER_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in VOTER_FIELDS])
CANDIDATE_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in CANDIDATE_FIELDS])
LEDGER_SCHEMA = T.StructType([T.StructField(f, _field_type(f), True) for f in LEDGER_FIELDS])

# A landed topic record, as a Kafka source produces it.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# One landed fetch from the person-profile service.  Only the first element
# of results is used.
PROFILE_RESULT = T.StructType([
    T.StructField("gender", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
    ])),
    T.StructField("location", T.StructType([
        T.StructField("street", T.StructType([
            T.StructField("number", T.IntegerType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postcode", T.StringType()),
    ])),
    T.StructField("email", T.StringType()),
    T.StructField("login", T.StructType([
        T.StructField("uuid", T.StringType()),
        T.StructField("username", T.StringType()),
    ])),
    T.StructField("dob", T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ])),
    T.StructField("phone", T.StringType()),
    T.StructField("cell", T.StringType()),
    T.StructField("picture", T.StructType([
        T.StructField("large", T.StringType()),
        T.StructField("thumbnail", T.StringType()),
    ])),
    T.StructField("nat", T.StringType()),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("purpose", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("results", T.ArrayType(PROFILE_RESULT), True),
])

# Tally changelog messages.
CANDIDATE_TALLY_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.StringType()),
    T.StructField("candidate_name", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("votes", T.LongType()),
])
GENDER_TALLY_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.StringType()),
    T.StructField("candidate_name", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("voter_gender", T.StringType()),
    T.StructField("votes", T.LongType()),
])

CANDIDATE_TALLY_KEYS = ["candidate_id", "candidate_name", "party"]
GENDER_TALLY_KEYS = ["candidate_id", "candidate_name", "party", "voter_gender"]

# Columns of an accepted first vote: the vote fields the tallies use, plus
# the record coordinates.
FIRST_VOTE_COLUMNS = ["voter_id", "candidate_id", "candidate_name", "party", "voter_gender",
                      "voting_time", "vote", "partition", "offset"]

# Arrival order of topic records.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
