"""One vote per voter kept in the streaming state store, keyed by voter_id.

The ledger-join strategy (:func:`ballotline.streaming.record.first_vote_batch`)
checks each micro-batch against every voter id already in the ledger, so its
cost per batch grows with the ledger.  Here each voter's status -- 'stored'
(a vote stored before the run) or 'accepted' (by an earlier batch) -- lives in
a RocksDB state store under the query's checkpoint, so a batch costs one
state lookup per voter it contains.

The stored ledger is loaded once as the initial state.  Per voter and batch
the processor reads the voter's rows as a stream of Arrow chunks, keeping
only the earliest row seen so far: memory stays constant however many
messages one voter sends.  All of one voter's rows in a batch are handled by
one task; the batch size, bounded by the source's per-trigger limit, bounds
that task.

Output: every input row with ``reason`` -- NULL for the accepted row, else
'already_stored' or 'repeat', the first that applies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ballotline import schemas

# The processor runs in Python workers; ship this module by value so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSITION = list(schemas.ARRIVAL_ORDER)
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Coordinates every decoded record keeps.
RECORD_COORDINATES = ["partition", "offset", "timestamp"]

# How one vote per voter is enforced across micro-batches:
#   "ledger_join"  -- each batch's voters are matched against the voter ids in
#                     the ledger: JVM-only, partial aggregates, skew-safe; the
#                     ledger's id column is scanned (not shuffled) per batch;
#   "keyed_state"  -- each voter's status lives in a RocksDB state store; one
#                     state lookup per voter, but one Python call per voter.
STRATEGIES = ("ledger_join", "keyed_state")

# Settings a keyed-state query starts with.
KEYED_CONF = {"spark.sql.streaming.stateStore.providerClass": STATE_PROVIDER}
_STATUS = T.StructType([T.StructField("status", T.StringType())])


def _position(frame: pd.DataFrame) -> tuple:
    row = frame.iloc[0]
    return tuple(row[c] for c in POSITION)


class FirstVoteProcessor(StatefulProcessor):
    """Accept a voter's earliest row unless the voter is stored or already accepted."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.status = handle.getValueState("status", _STATUS)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.status.update(("stored",))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.status.get()[0] if self.status.exists() else None
        best = None
        for chunk in rows:
            if known is not None:
                yield chunk.assign(reason="already_stored" if known == "stored" else "repeat")
                continue
            ordered = chunk.sort_values(POSITION, kind="mergesort")
            head, rest = ordered.iloc[:1], ordered.iloc[1:]
            if len(rest):
                yield rest.assign(reason="repeat")
            if best is None:
                best = head
            elif _position(head) < _position(best):
                yield best.assign(reason="repeat")
                best = head
            else:
                yield head.assign(reason="repeat")
        if best is not None:
            yield best.assign(reason=None)
            self.status.update(("accepted",))

    def close(self) -> None:
        pass


def judged_rows(keyed: DataFrame, stored_voter_ids: DataFrame | None) -> DataFrame:
    """Every row of a stream with a non-NULL voter_id, with its reason (NULL = accepted).

    ``keyed`` must carry voter_id and the arrival columns.
    """
    out_schema = T.StructType(list(keyed.schema.fields) + [T.StructField("reason", T.StringType())])
    initial = None
    if stored_voter_ids is not None:
        initial = (stored_voter_ids.select("voter_id").where(F.col("voter_id").isNotNull())
                   .distinct().groupBy("voter_id"))
    return keyed.groupBy("voter_id").transformWithStateInPandas(
        statefulProcessor=FirstVoteProcessor(), outputStructType=out_schema,
        outputMode="Append", timeMode="None", initialState=initial)


def judged_stream(decoded: DataFrame, stored: DataFrame | None, columns: list[str]) -> DataFrame:
    """Rows with their reason from the keyed state; rows without a voter are 'no_voter'."""
    keyed = decoded.where(F.col("voter_id").isNotNull()).select(*columns)
    no_voter = decoded.where(F.col("voter_id").isNull()).select(*columns, F.lit("no_voter").alias("reason"))
    return judged_rows(keyed, stored).unionByName(no_voter)
