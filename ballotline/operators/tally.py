"""The two running tallies and their published messages.

Both plan as a partial and a final hash aggregate, so a candidate that gets
most of the votes is summed on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline import schemas

# The second tally, as SQL over the decoded votes.  COUNT(candidate_id) counts
# rows that name a candidate; the vote weight is not used.
VOTES_BY_GENDER_QUERY = """
SELECT candidate_id, candidate_name, party, voter_gender, COUNT(candidate_id) AS votes
FROM {votes}
GROUP BY candidate_id, candidate_name, party, voter_gender
"""


def votes_per_candidate(votes: DataFrame) -> DataFrame:
    """Sum of vote weights per (candidate_id, candidate_name, party).

    NULL is a group value of its own; NULL weights are ignored and a group of
    only NULL weights totals NULL.
    """
    return (votes.groupBy(*schemas.CANDIDATE_TALLY_KEYS)
            .agg(F.sum("vote").cast("bigint").alias("votes")))


def votes_by_gender(votes: DataFrame) -> DataFrame:
    """Rows naming a candidate, counted per candidate and voter gender, in SQL."""
    return votes.sparkSession.sql(VOTES_BY_GENDER_QUERY, votes=votes)


def tally_message(tally: DataFrame) -> DataFrame:
    """Unkeyed JSON value per tally row; NULL members are left out."""
    return tally.select(F.to_json(F.struct(*[F.col(c) for c in tally.columns])).alias("value"))
