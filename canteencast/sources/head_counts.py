"""Manual head counts: the current observation per site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _winner():
    return F.struct("received_at", "obs_id")


def latest_head_counts(raw: DataFrame) -> DataFrame:
    """One row per ``(site_id, obs_date)``: the latest ``received_at`` wins (its value
    even when NULL); copies of one ``obs_id`` count once in ``versions``."""
    return (raw.groupBy("site_id", "obs_date")
            .agg(F.max_by(F.struct("people", "obs_id", "received_at"), _winner()).alias("w"),
                 F.count_distinct("obs_id").alias("versions"))
            .select("site_id", "obs_date", "w.people", "w.obs_id", "w.received_at", "versions"))


def head_count_state(batch: DataFrame) -> DataFrame:
    """Merge state for head counts: the winner plus the set of seen ``obs_id``.

    Keeping the ids (a handful per day) makes merging idempotent: replaying a batch
    or merging in any number of batches gives the same state.
    """
    return (batch.groupBy("site_id", "obs_date")
            .agg(F.max_by(F.struct("people", "obs_id", "received_at"), _winner()).alias("w"),
                 F.array_sort(F.collect_set("obs_id")).alias("obs_ids"))
            .select("site_id", "obs_date", "w.people", "w.obs_id", "w.received_at", "obs_ids"))


def merge_head_count_state(state: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Combine stored state with the state of a new batch, keyed by site and day."""
    return merge_states(state.unionByName(batch_state))


def merge_states(states: DataFrame) -> DataFrame:
    """Combine rows of any number of states."""
    return (states.groupBy("site_id", "obs_date")
            .agg(F.max_by(F.struct("people", "obs_id", "received_at"), _winner()).alias("w"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("obs_ids")))).alias("obs_ids"))
            .select("site_id", "obs_date", "w.people", "w.obs_id", "w.received_at", "obs_ids"))


def state_to_latest(state: DataFrame) -> DataFrame:
    """Present merge state in the shape of :func:`latest_head_counts`."""
    return state.select("site_id", "obs_date", "people", "obs_id", "received_at",
                        F.size("obs_ids").cast("bigint").alias("versions"))
