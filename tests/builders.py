"""Small made-up inputs for tests: topic records, vote messages, profile fetches.

Every id, name and address built here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from ballotline import schemas

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=UTC)

# Three made-up candidates.
CANDIDATES = [
    ("C0", "Cand Zero", 50, "female", "Republican", "https://img.invalid/0.jpg"),
    ("C1", "Cand One", 51, "male", "Democrat", "https://img.invalid/1.jpg"),
    ("C2", "Cand Two", 52, "female", "Independent", "https://img.invalid/2.jpg"),
]


def vote_value(voter: str, gender: str, candidate: str | None, time_text: str | None, vote=1, **extra) -> str:
    """A made-up 15-field vote message as JSON text."""
    cand = {c[0]: c for c in CANDIDATES}.get(candidate)
    doc = {
        "voter_id": voter, "voter_name": f"Voter {voter}", "voter_age": 30, "voter_gender": gender,
        "email": f"{voter}@mail.invalid", "phone": "555-0000", "address": "1 Test St, Town, State, Land",
        "candidate_id": candidate,
        "candidate_name": cand[1] if cand else None, "candidate_age": cand[2] if cand else None,
        "candidate_gender": cand[3] if cand else None, "party": cand[4] if cand else None,
        "image_url": cand[5] if cand else None,
        "voting_time": time_text, "vote": vote,
    }
    doc.update(extra)
    return json.dumps(doc)


def record(value: str | bytes | None, offset: int, seconds: float, partition: int = 0,
           key: str | None = None, topic: str = "voting_topic") -> tuple:
    """A landed topic record; ``seconds`` after BASE is its producer time."""
    v = value.encode("utf-8") if isinstance(value, str) else value
    k = key.encode("utf-8") if key is not None else None
    return (k, v, topic, partition, offset, BASE + dt.timedelta(seconds=seconds), 0)


def records_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.RECORD_SCHEMA)


def candidates_df(spark, rows=CANDIDATES):
    return spark.createDataFrame(list(rows), schemas.CANDIDATE_SCHEMA)


def profile(fetch_id: int, seconds: float, purpose: str, status: int, person: dict | None, extra_results: int = 0):
    """A made-up profile fetch; ``person`` holds the first result's fields."""
    results = None
    if person is not None:
        first = {
            "gender": person.get("gender"),
            "name": person.get("name", {"title": "Mx", "first": person.get("first"), "last": person.get("last")}),
            "location": person.get("location", {
                "street": {"number": person.get("number"), "name": person.get("street")},
                "city": person.get("city"), "state": person.get("state"), "country": person.get("country"),
                "postcode": "00000"}),
            "email": person.get("email"),
            "login": {"uuid": person.get("uuid"), "username": "u"},
            "dob": {"date": "1990-01-01", "age": person.get("age")},
            "phone": person.get("phone"), "cell": None,
            "picture": {"large": person.get("picture"), "thumbnail": None},
            "nat": "XX",
        }
        results = [first] + [first] * extra_results
    elif status == 200:
        results = []
    return (fetch_id, BASE + dt.timedelta(seconds=seconds), purpose, status, results)


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PROFILE_SCHEMA)


def person(uuid, first="Ann", last="Lee", number=12, street="Elm St", city="Avon", state="North",
           country="Utopia", **kw):
    d = dict(uuid=uuid, first=first, last=last, number=number, street=street, city=city, state=state,
             country=country, gender=kw.pop("gender", "female"), email=kw.pop("email", f"{uuid}@mail.invalid"),
             phone=kw.pop("phone", "555-1111"), age=kw.pop("age", 40), picture=kw.pop("picture", "https://img.invalid/p.jpg"))
    d.update(kw)
    return d
