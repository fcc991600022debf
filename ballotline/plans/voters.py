"""Jobs over the electorate: refreshed details, people registered twice, and where voters get lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.operators import constraints, profiles
from ballotline.operators.components import components
from ballotline.plans.common import decoded_voters, decoded_votes, table
from ballotline.plans.profiles import FLATTEN_VOTERS_SQL, TOO_LONG_LIST_SQL
from ballotline.plans.registration import VOTERS_AFTER_REGISTRATION_SQL, voters_after_registration
from ballotline.plans.sql_text import DECODED_VOTERS, DECODED_VOTES
from ballotline.sinks.tables import batch_path, commit_batch, next_batch_id

DETAILS = schemas.VOTER_FIELDS[1:]


def refreshed(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """``stored`` voters with the details of later ``fetched`` rows, and new voters; ``change`` says which is which.

    Rows count in order of fetched_at, then fetch_id.  Only the last non-NULL
    value of each column matters, so no row is replayed on its own.
    """
    order = F.struct("fetched_at", "fetch_id")
    latest = fetched.groupBy("voter_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"new_{c}") for c in DETAILS])
    joined = stored.withColumn("known", F.lit(True)).join(latest, "voter_id", "full")
    values = {c: F.coalesce(f"new_{c}", c) for c in DETAILS}
    differs = reduce(Column.__or__, [~values[c].eqNullSafe(F.col(c)) for c in DETAILS])
    change = F.when(F.col("known").isNull(), "added").when(differs, "updated").otherwise("kept")
    return joined.select("voter_id", *[value.alias(c) for c, value in values.items()], change.alias("change"))


def refresh_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole voters table brought up to date from newer profile fetches.

    The new table is written beside the old one and takes its place in one
    step, so readers see either of them whole.
    """
    fetched = profiles.flatten_voters(table(spark, tables_dir, "profile_responses"))
    too_long = constraints.too_long_columns(schemas.VOTER_TEXT_FIELDS, schemas.MAX_TEXT_CHARS)
    usable = fetched.where(F.col("voter_id").isNotNull() & (F.size(too_long) == 0))
    versions = session.fresh_work_dir(spark, "refresh_voters") + "/voters"
    version = next_batch_id(spark, versions)
    commit_batch(refreshed(table(spark, tables_dir, "registered_voters"), usable), versions, version)
    return spark.read.parquet(batch_path(versions, version))


REFRESH_VOTERS_SQL = f"""
WITH f AS (
  SELECT * FROM ({FLATTEN_VOTERS_SQL}) AS v WHERE voter_id IS NOT NULL AND len({TOO_LONG_LIST_SQL}) = 0
),
n AS (
  SELECT voter_id, {", ".join(f"arg_max({c}, (fetched_at, fetch_id)) FILTER ({c} IS NOT NULL) AS {c}" for c in DETAILS)}
  FROM f GROUP BY voter_id
)
SELECT coalesce(s.voter_id, n.voter_id) AS voter_id, {", ".join(f"coalesce(n.{c}, s.{c}) AS {c}" for c in DETAILS)},
       CASE WHEN s.voter_id IS NULL THEN 'added'
            WHEN {" OR ".join(f"coalesce(n.{c}, s.{c}) IS DISTINCT FROM s.{c}" for c in DETAILS)} THEN 'updated'
            ELSE 'kept' END AS change
FROM registered_voters AS s FULL JOIN n ON n.voter_id = s.voter_id
"""

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def same_persons(voters: DataFrame) -> DataFrame:
    """``voter_id, person_id, registrations``: voters who share an email or phone, directly or through others.

    Voters with the same contact are linked to the smallest id among them, not
    to each other, so a phone that very many share costs one link each.
    """
    contacts = F.array(F.concat(F.lit("email "), F.nullif(F.trim(F.translate("email", _CAPITALS, _SMALL)), F.lit(""))),
                       F.concat(F.lit("phone "), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))))
    known = voters.select("voter_id", F.explode(contacts).alias("contact")).where(F.col("contact").isNotNull())
    shared = known.groupBy("contact").agg(F.min("voter_id").alias("b"), F.count("*").alias("holders")).where("holders > 1")
    persons = components(known.join(shared, "contact").select(F.col("voter_id").alias("a"), "b"))
    sizes = persons.groupBy("component").agg(F.count("*").alias("registrations"))
    linked = persons.join(sizes, "component").withColumnRenamed("id", "voter_id")
    return voters.select("voter_id").join(linked, "voter_id", "left").select(
        "voter_id", F.coalesce("component", "voter_id").alias("person_id"),
        F.coalesce("registrations", F.lit(1)).cast("bigint").alias("registrations"))


def match_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every voter after registration with a person id; people registered more than once could vote more than once."""
    return same_persons(voters_after_registration(spark, tables_dir))


MATCH_PERSONS_SQL = f"""
WITH RECURSIVE v AS MATERIALIZED (SELECT voter_id, email, phone FROM ({VOTERS_AFTER_REGISTRATION_SQL}) AS r),
c AS MATERIALIZED (
  SELECT voter_id, 'email ' || nullif(trim(translate(email, '{_CAPITALS}', '{_SMALL}'), ' '), '') AS contact FROM v
  UNION SELECT voter_id, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM v
),
link AS MATERIALIZED (SELECT DISTINCT a.voter_id AS a, b.voter_id AS b FROM c AS a JOIN c AS b USING (contact)),
reach AS (
  SELECT voter_id AS a, voter_id AS b FROM v
  UNION SELECT r.a, l.b FROM reach AS r JOIN link AS l ON l.a = r.b
),
person AS (SELECT a AS voter_id, min(b) AS person_id FROM reach GROUP BY a)
SELECT voter_id, person_id, COUNT(*) OVER (PARTITION BY person_id) AS registrations FROM person
"""

FUNNEL = ["fetched", "registered", "announced", "stored", "published"]


def voter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many voters got to which stages, from profile fetch to published vote.

    Each place a voter id is found in sets one bit, so a voter crosses the
    shuffle as one small row per task, however many messages it has.
    """
    places = [profiles.flatten_voters(table(spark, tables_dir, "profile_responses")),
              table(spark, tables_dir, "registered_voters"), decoded_voters(spark, tables_dir, keep=[]),
              table(spark, tables_dir, "ledger_votes"), decoded_votes(spark, tables_dir, ["voter_id"], keep=[])]
    found = reduce(DataFrame.unionByName, [place.select("voter_id", F.lit(1 << bit).alias("place"))
                                           for bit, place in enumerate(places)])
    voters = found.where(F.col("voter_id").isNotNull()).groupBy("voter_id").agg(F.bit_or("place").alias("places"))
    counts = voters.groupBy("places").agg(F.count("*").alias("voters"))
    return counts.select(*[(F.col("places").bitwiseAND(F.lit(1 << bit)) != 0).alias(name) for bit, name in enumerate(FUNNEL)],
                         "voters")


VOTER_FUNNEL_SQL = f"""
WITH p AS (
  SELECT 'fetched' AS place, voter_id FROM ({FLATTEN_VOTERS_SQL}) AS f
  UNION SELECT 'registered', voter_id FROM registered_voters
  UNION SELECT 'announced', voter_id FROM ({DECODED_VOTERS}) AS a
  UNION SELECT 'stored', voter_id FROM ledger_votes
  UNION SELECT 'published', voter_id FROM ({DECODED_VOTES}) AS d
),
v AS (SELECT voter_id, {", ".join(f"bool_or(place = '{name}') AS {name}" for name in FUNNEL)}
      FROM p WHERE voter_id IS NOT NULL GROUP BY voter_id)
SELECT {", ".join(FUNNEL)}, COUNT(*) AS voters FROM v GROUP BY ALL
"""
