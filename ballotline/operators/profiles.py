"""Flatten landed person-profile fetches into voter and candidate rows.

Only the first element of ``results`` counts.  Values are copied exactly:
nothing is trimmed, case-folded or Unicode-normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.functions.text import full_name, postal_address

OK_STATUS = 200


def first_result() -> Column:
    """The first element of ``results``; NULL for a NULL or empty array."""
    return F.try_element_at(F.col("results"), F.lit(1))


def succeeded() -> Column:
    return F.col("status") == F.lit(OK_STATUS)


def has_result() -> Column:
    return F.coalesce(F.size(F.col("results")) > 0, F.lit(False))


def lift_first_result(profiles: DataFrame) -> DataFrame:
    """One row per fetch with the nested fields of its first result as columns."""
    r = first_result()
    return profiles.select(
        "fetch_id", "purpose", "status",
        r["login"]["uuid"].alias("uuid"),
        r["name"]["first"].alias("first"),
        r["name"]["last"].alias("last"),
        r["dob"]["age"].alias("age"),
        r["gender"].alias("gender"),
        r["email"].alias("email"),
        r["phone"].alias("phone"),
        r["location"]["street"]["number"].alias("street_number"),
        r["location"]["street"]["name"].alias("street_name"),
        r["location"]["city"].alias("city"),
        r["location"]["state"].alias("state"),
        r["location"]["country"].alias("country"),
        r["picture"]["large"].alias("picture"),
    )


def profile_full_name() -> Column:
    r = first_result()
    return full_name(r["name"]["first"], r["name"]["last"])


def profile_address() -> Column:
    loc = first_result()["location"]
    return postal_address(loc["street"]["number"], loc["street"]["name"], loc["city"],
                          loc["state"], loc["country"])


def flatten_voters(profiles: DataFrame) -> DataFrame:
    """Successful voter fetches with a result, as the seven voter columns.

    Keeps fetch_id and fetched_at; a person fetched twice gives two rows.
    """
    r = first_result()
    rows = profiles.where((F.col("purpose") == "voter") & succeeded() & has_result())
    return rows.select(
        "fetch_id", "fetched_at",
        r["login"]["uuid"].alias("voter_id"),
        profile_full_name().alias("voter_name"),
        r["dob"]["age"].alias("voter_age"),
        r["gender"].alias("voter_gender"),
        r["email"].alias("email"),
        r["phone"].alias("phone"),
        profile_address().alias("address"),
    )


def flatten_candidates(profiles: DataFrame, seats: int = len(schemas.PARTIES)) -> DataFrame:
    """The first ``seats`` successful candidate fetches, each given a party by position.

    Failed fetches use up no position.  Taking the first few rows is a
    distributed top-k (each task keeps its own first few), never a sort of
    the whole table in one place.
    """
    r = first_result()
    firsts = (profiles.where((F.col("purpose") == "candidate") & succeeded() & has_result())
              .orderBy("fetched_at", "fetch_id").limit(seats))
    # At most ``seats`` rows remain, so numbering them in one partition is free.
    position = F.row_number().over(Window.orderBy("fetched_at", "fetch_id"))
    parties = F.array(*[F.lit(p) for p in schemas.PARTIES])
    return firsts.select(
        "fetch_id",
        r["login"]["uuid"].alias("candidate_id"),
        profile_full_name().alias("candidate_name"),
        r["dob"]["age"].alias("candidate_age"),
        r["gender"].alias("candidate_gender"),
        F.try_element_at(parties, position).alias("party"),
        r["picture"]["large"].alias("image_url"),
    )
