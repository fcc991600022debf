"""Batch jobs over landed profile fetches: status split, flattening, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators import constraints, profiles
from ballotline.plans.common import table


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "profile_responses")


def successful_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches with status 200, whatever their results hold, with the result count."""
    p = _profiles(spark, tables_dir)
    return p.where(profiles.succeeded()).select(
        "fetch_id", "fetched_at", "purpose", "status", F.size("results").alias("n_results")
    ).withColumn("n_results", F.when(F.col("n_results") >= 0, F.col("n_results")).cast("int"))


SUCCESSFUL_RESPONSES_SQL = """
SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, purpose, status, CAST(len(results) AS INTEGER) AS n_results
FROM profile_responses WHERE status = 200
"""


def failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches whose status is not 200, as they are reported and skipped."""
    p = _profiles(spark, tables_dir)
    return p.where(~F.coalesce(profiles.succeeded(), F.lit(False))).select("fetch_id", "fetched_at", "purpose", "status")


FAILED_RESPONSES_SQL = """
SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, purpose, status FROM profile_responses WHERE status <> 200
"""


def first_profile_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch with the nested fields of its first result lifted into columns."""
    return profiles.lift_first_result(_profiles(spark, tables_dir))


FIRST_PROFILE_RESULT_SQL = """
SELECT fetch_id, purpose, status,
       results[1].login.uuid AS uuid, results[1].name.first AS first, results[1].name.last AS last,
       results[1].dob.age AS age, results[1].gender AS gender, results[1].email AS email,
       results[1].phone AS phone, results[1].location.street.number AS street_number,
       results[1].location.street.name AS street_name, results[1].location.city AS city,
       results[1].location.state AS state, results[1].location.country AS country,
       results[1].picture.large AS picture
FROM profile_responses
"""


def full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'first last' per fetch whose first result has a name; NULL when a part is NULL."""
    p = _profiles(spark, tables_dir)
    r = profiles.first_result()
    return (p.where(profiles.has_result() & r["name"].isNotNull())
            .select("fetch_id", profiles.profile_full_name().alias("full_name")))


FULL_NAMES_SQL = """
SELECT fetch_id, results[1].name.first || ' ' || results[1].name.last AS full_name
FROM profile_responses WHERE len(results) > 0 AND results[1].name IS NOT NULL
"""


def compose_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'number street, city, state, country' per fetch with a result, and its length in characters."""
    p = _profiles(spark, tables_dir)
    addr = profiles.profile_address()
    return (p.where(profiles.has_result())
            .select("fetch_id", addr.alias("address"))
            .withColumn("n_chars", F.char_length("address")))


# The postal address of a fetch's first result; NULL when any part is NULL.
ADDRESS_SQL = (
    "CAST(results[1].location.street.number AS VARCHAR) || ' ' || results[1].location.street.name"
    " || ', ' || results[1].location.city || ', ' || results[1].location.state"
    " || ', ' || results[1].location.country"
)

COMPOSE_ADDRESSES_SQL = f"""
SELECT fetch_id, address, CAST(length(address) AS INTEGER) AS n_chars FROM (
  SELECT fetch_id, {ADDRESS_SQL} AS address
  FROM profile_responses WHERE len(results) > 0
) AS a
"""


def flatten_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful voter fetches as the seven voter columns, before any check."""
    return profiles.flatten_voters(_profiles(spark, tables_dir))


FLATTEN_VOTERS_SQL = f"""
SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, results[1].login.uuid AS voter_id,
       results[1].name.first || ' ' || results[1].name.last AS voter_name,
       results[1].dob.age AS voter_age, results[1].gender AS voter_gender,
       results[1].email AS email, results[1].phone AS phone,
       {ADDRESS_SQL} AS address
FROM profile_responses
WHERE purpose = 'voter' AND status = 200 AND len(results) > 0
"""


def flatten_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three successful candidate fetches, with parties by position."""
    return profiles.flatten_candidates(_profiles(spark, tables_dir))


FLATTEN_CANDIDATES_SQL = """
SELECT fetch_id, results[1].login.uuid AS candidate_id,
       results[1].name.first || ' ' || results[1].name.last AS candidate_name,
       results[1].dob.age AS candidate_age, results[1].gender AS candidate_gender,
       ['Republican', 'Democrat', 'Independent'][CAST(row_number() OVER (ORDER BY fetched_at, fetch_id) AS INTEGER)] AS party,
       results[1].picture.large AS image_url
FROM profile_responses
WHERE purpose = 'candidate' AND status = 200 AND len(results) > 0
ORDER BY fetched_at, fetch_id
LIMIT 3
"""


def voter_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened voter rows split by the primary key of the voters table."""
    rows = flatten_voters(spark, tables_dir)
    stored = table(spark, tables_dir, "registered_voters").select("voter_id")
    checked = constraints.key_check(rows, "voter_id", ["fetched_at", "fetch_id"], stored, "fetch_id")
    return checked.select("fetch_id", "voter_id", F.col("reason").isNull().alias("accepted"), "reason")


KEY_CHECK_SQL = f"""
SELECT f.*,
       CASE WHEN voter_id IS NULL THEN 'null_id'
            WHEN voter_id IN (SELECT voter_id FROM registered_voters WHERE voter_id IS NOT NULL) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY voter_id ORDER BY fetched_at, fetch_id) > 1 THEN 'repeated'
       END AS reason
FROM ({FLATTEN_VOTERS_SQL}) AS f
"""

VOTER_KEY_CHECK_SQL = f"""
SELECT fetch_id, voter_id, reason IS NULL AS accepted, reason FROM ({KEY_CHECK_SQL}) AS k
"""


def voter_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened voter rows split by the 255-character limit of the voters table."""
    rows = flatten_voters(spark, tables_dir)
    names = constraints.too_long_columns(schemas.VOTER_TEXT_FIELDS, schemas.MAX_TEXT_CHARS)
    return rows.select("fetch_id", (F.size(names) == 0).alias("accepted"), names.alias("too_long"))


TOO_LONG_LIST_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN length({c}) > 255 THEN '{c}' END" for c in schemas.VOTER_TEXT_FIELDS
) + "], lambda x: x IS NOT NULL)"

VOTER_LENGTH_CHECK_SQL = f"""
SELECT fetch_id, len({TOO_LONG_LIST_SQL}) = 0 AS accepted, {TOO_LONG_LIST_SQL} AS too_long
FROM ({FLATTEN_VOTERS_SQL}) AS f
"""
