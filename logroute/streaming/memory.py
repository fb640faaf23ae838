"""What a stream remembers: the messages it has had and each device's first claim.

Both live in Spark's keyed state, so they are recovered with the read position and a batch
touches only the seqs and groups of devices that its own messages have.  Neither expires: a copy is recognised and
a new message accepted however late it comes.  A message seen costs its ``seq`` in the state,
whether seqs are neighbours or far apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroute.functions.json import materialize
from logroute.operators.rules import small_side

CLAIMS = "mid STRING, first_seq BIGINT, first_day STRING"
STATE = "mids ARRAY<STRING>, seqs ARRAY<BIGINT>, days ARRAY<STRING>"
RECALLED = "_mid STRING, first_seq BIGINT, first_day STRING, _new BOOLEAN"

# Devices are remembered in so many groups.  A batch calls the state function once for each
# group that it touches, however many devices claim; streams that have begun rely on the number.
GROUPS = 4096


def _first_claims(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The first claims, in arrival order, of the group's devices that claim in this batch, and
    whether they are in it."""
    known = {mid: (seq, day) for mid, seq, day in zip(*state.get)} if state.exists else {}
    asked, new = set(), {}
    for part in parts:
        for mid, seq, day in zip(part["mid"], part["seq"].tolist(), part["day"]):
            asked.add(mid)
            if mid not in known and (mid not in new or seq < new[mid][0]):
                new[mid] = (seq, day)
    if new:
        known |= new
        state.update(([*known], *map(list, zip(*known.values()))))
    rows = [(mid, *known[mid], mid in new) for mid in asked]
    yield pd.DataFrame(rows, columns=["_mid", "first_seq", "first_day", "_new"])


def with_memory(
    messages: DataFrame, claims: str | None = None, copies: bool = True, saved: str | None = None
) -> DataFrame:
    """A stream's ``messages``, each once and none that came before, and, as rows among them,
    what is remembered about their devices.

    ``claims`` is a condition on messages by which a device (``mid``) claims to be new on a
    ``day``.  Without ``copies`` no message is taken for a re-delivered one, which is right
    for topics that number them by position.  ``saved`` is a folder of first claims
    (``CLAIMS``) from before the stream, all read in the first batch.

    ``recalled`` takes the batches apart.
    """
    messages = messages.withColumn("_number", F.col("seq"))
    if claims:
        # All uses read the same shuffle, so a batch is read and parsed once.
        messages = materialize(messages.repartition("_number"), "_number")
    once = messages
    if copies:
        once = messages.where("seq IS NOT NULL").dropDuplicates(["_number"]).unionByName(messages.where("seq IS NULL"))
    once = once.drop("_number")
    if not claims:
        return once
    asked = messages.where(claims).where("seq IS NOT NULL").select("mid", "seq", "day")
    if saved:
        earlier = messages.sparkSession.readStream.schema(CLAIMS).parquet(saved)
        asked = asked.union(earlier.select("mid", "first_seq", "first_day"))
    groups = asked.withColumn("_group", F.pmod(F.hash("mid"), F.lit(GROUPS))).groupBy("_group")
    memory = groups.applyInPandasWithState(_first_claims, RECALLED, STATE, "append", "NoTimeout")
    return once.unionByName(memory, allowMissingColumns=True)


def recalled(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages of a batch of ``with_memory`` and the first claims of the devices that
    claim in it: ``CLAIMS`` and ``new``, whether the first claim is in this batch."""
    if "_mid" not in batch.columns:
        return batch, batch.sparkSession.createDataFrame([], f"{CLAIMS}, new BOOLEAN")
    remembered = [field.split()[0] for field in RECALLED.split(", ")]
    messages = batch.where("_mid IS NULL").drop(*remembered)
    claims = batch.where("_mid IS NOT NULL").select(F.col("_mid").alias("mid"), "first_seq", "first_day", F.col("_new").alias("new"))
    return messages, small_side(claims)


def each_batch(process: Callable[[DataFrame, DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives ``process`` what ``recalled`` returns."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(*recalled(batch), batch_id)
        finally:
            batch.unpersist()

    return run
