"""Upkeep of the travel history: compacting it, repairing its end dates, taking repeated loads out again.

Each job takes ``(spark, data_dir)`` like those of :mod:`strata.plans.travel_jobs`. The ``*_SQL``
constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import travel_history
from strata.plans import travel_jobs
from strata.plans.travel import TravelFlow
from strata.sources.dataset import read_table
from strata.sources.tables import TableStore, new_workspace


def travel_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after all pending loads, as periods in which a traveller's data stayed the same."""
    return travel_history.compact(travel_jobs.travel_history_apply(spark, data_dir))


TRAVEL_HISTORY_COMPACT_SQL = f"""
WITH history AS ({travel_jobs.TRAVEL_HISTORY_APPLY_SQL}),
held AS (SELECT *, CAST(vendor_ts AS DATE) AS valid_from FROM history
         WHERE person_id IS NOT NULL AND CAST(vendor_ts AS DATE) < end_dt),
marked AS (SELECT *, CASE WHEN valid_from <= MAX(end_dt) OVER (
               PARTITION BY person_id, person_name, flight_id, source, destination, travel_date ORDER BY valid_from, end_dt
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS starts FROM held),
numbered AS (SELECT *, SUM(starts) OVER (
               PARTITION BY person_id, person_name, flight_id, source, destination, travel_date ORDER BY valid_from, end_dt
               ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT person_id, person_name, flight_id, source, destination, travel_date, MIN(valid_from) AS valid_from, MAX(end_dt) AS valid_to
FROM numbered GROUP BY person_id, person_name, flight_id, source, destination, travel_date, period
"""


def travel_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history by one whose end dates follow from its versions, for when raw rows are no longer kept."""
    history = read_table(spark, data_dir, "travel_history")
    flow = TravelFlow(spark, TableStore(spark, new_workspace(spark, "travel_history_repair")), history_seed=history)
    applied = flow.last_applied()
    flow.write_history(travel_history.repair(history), -1 if applied is None else applied, replace_fixed=True)
    return flow.history()


TRAVEL_HISTORY_REPAIR_SQL = """
SELECT person_id, person_name, flight_id, source, destination, travel_date, source_filename, vendor_ts,
       COALESCE(CAST(LEAD(vendor_ts) OVER (PARTITION BY person_id, CASE WHEN person_id IS NULL THEN batch_id END
           ORDER BY batch_id NULLS FIRST, travel_date NULLS FIRST, source_filename NULLS FIRST, flight_id NULLS FIRST,
                    person_name NULLS FIRST, source NULLS FIRST, destination NULLS FIRST, vendor_ts NULLS FIRST) AS DATE),
                DATE '9999-12-31') AS end_dt, batch_id
FROM travel_history
"""


def travel_repeat_load_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, history and latest tables as if every file had been loaded once: its first load stands.

    The raw table is written without the rows of repeated loads, and the pending loads that are left are
    applied to the history and merged into the latest table. Returns the history.
    """
    store = TableStore(spark, new_workspace(spark, "travel_repeat_load_undo"))
    kept = travel_history.first_loads_only(read_table(spark, data_dir, "travel_raw"))
    store.replace("raw", kept, kept.agg(F.max("batch_id")).first()[0])
    flow = TravelFlow(spark, store, history_seed=read_table(spark, data_dir, "travel_history"),
                      latest_seed=read_table(spark, data_dir, "travel_latest"))
    history = flow.apply_history()
    flow.merge_latest()
    return history


#: The view replaces the table by its rows of first loads for the statement that follows.
TRAVEL_REPEAT_LOAD_UNDO_SQL = "WITH first_loads AS (SELECT * FROM travel_raw r WHERE batch_id = (" \
    "SELECT MIN(batch_id) FROM travel_raw f WHERE f.source_filename = r.source_filename)), " + \
    travel_jobs.TRAVEL_HISTORY_APPLY_SQL.replace("travel_raw", "first_loads").lstrip().removeprefix("WITH ")
