"""Travel jobs over a data folder holding the travel tables as Parquet datasets.

Each function takes ``(spark, data_dir)``, reads ``travel_lines``,
``travel_raw``, ``travel_history`` and ``travel_latest`` from ``data_dir`` as
needed, and returns a DataFrame. Jobs that write tables do so in a fresh
folder under the cluster's shared ``spark.checkpoint.dir`` and return the
table read back from there. The ``*_SQL`` constants state the same results
in plain SQL over tables registered under their names; the tests compare
both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit, staged_csv, travel_history, travel_latest, validation
from strata.plans.travel import TravelFlow
from strata.sources.dataset import read_table
from strata.sources.tables import TableStore, new_workspace

# Load time and batch number of the load of the staged files.
STAGED_LOAD_TS = dt.datetime(2024, 10, 1, 2, 0, 0)
STAGED_BATCH_ID = 100000
AS_OF_DAY = dt.date(2024, 1, 15)

# Version order of a person's rows, as SQL.
_ORDER_SQL = ("batch_id, travel_date NULLS FIRST, source_filename NULLS FIRST, flight_id NULLS FIRST, "
              "person_name NULLS FIRST, source NULLS FIRST, destination NULLS FIRST")
_IN_BATCH_ORDER_SQL = ("travel_date NULLS FIRST, source_filename NULLS FIRST, flight_id NULLS FIRST, "
                       "person_name NULLS FIRST, source NULLS FIRST, destination NULLS FIRST")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _flow(spark: SparkSession, data_dir: str, job: str, seeds: bool = True) -> TravelFlow:
    store = TableStore(spark, new_workspace(spark, job))
    if not seeds:
        return TravelFlow(spark, store)
    return TravelFlow(
        spark, store,
        raw_seed=_t(spark, data_dir, "travel_raw"),
        history_seed=_t(spark, data_dir, "travel_history"),
        latest_seed=_t(spark, data_dir, "travel_latest"),
    )


# -- views of the history --------------------------------------------------------------
def travel_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open versions (end date 9999-12-31) of the travel history, NULL keys included."""
    return travel_history.open_versions(_t(spark, data_dir, "travel_history"))


TRAVEL_OPEN_VERSIONS_SQL = "SELECT * FROM travel_history WHERE end_dt = DATE '9999-12-31'"


def travel_first_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person in the raw loads: date of the earliest load time and the smallest batch id."""
    return travel_history.first_load_dates(_t(spark, data_dir, "travel_raw"))


TRAVEL_FIRST_LOAD_DATES_SQL = """
SELECT person_id, CAST(MIN(insert_ts) AS DATE) AS first_load_date, MIN(batch_id) AS first_batch_id
FROM travel_raw WHERE person_id IS NOT NULL GROUP BY person_id
"""


def travel_batch_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row labelled known (person already in the history) or new; NULL keys are new."""
    return travel_history.batch_key_split(_t(spark, data_dir, "travel_raw"), _t(spark, data_dir, "travel_history"))


TRAVEL_BATCH_KEY_SPLIT_SQL = """
SELECT r.*, CASE WHEN r.person_id IN (SELECT person_id FROM travel_history WHERE person_id IS NOT NULL)
                 THEN 'known' ELSE 'new' END AS kind
FROM travel_raw r
"""


def travel_closing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open history versions that the pending loads will close, with the end date each receives."""
    return travel_history.closing_updates(_t(spark, data_dir, "travel_history"), _t(spark, data_dir, "travel_raw"))


TRAVEL_CLOSING_UPDATES_SQL = """
SELECT h.person_id, h.flight_id, h.travel_date, h.vendor_ts, h.batch_id, f.d AS new_end_dt
FROM travel_history h
JOIN (SELECT person_id, CAST(MIN(insert_ts) AS DATE) AS d FROM travel_raw
      WHERE person_id IS NOT NULL GROUP BY person_id) f ON h.person_id = f.person_id
WHERE h.end_dt = DATE '9999-12-31'
"""


def travel_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of loads newer than the history, read without consuming anything."""
    history = _t(spark, data_dir, "travel_history")
    return audit.pending_rows(_t(spark, data_dir, "travel_raw"), audit.last_applied_batch(history))


TRAVEL_PENDING_CHANGES_SQL = """
SELECT * FROM travel_raw
WHERE (SELECT MAX(batch_id) FROM travel_history) IS NULL
   OR batch_id > (SELECT MAX(batch_id) FROM travel_history)
"""


def travel_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole travel history by person (NULL first), most recent travel first."""
    return travel_history.history_report(_t(spark, data_dir, "travel_history"))


TRAVEL_HISTORY_REPORT_SQL = "SELECT * FROM travel_history ORDER BY person_id NULLS FIRST, travel_date DESC NULLS LAST"


def travel_history_as_of(spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """Travel history versions valid on ``day``."""
    return travel_history.as_of(_t(spark, data_dir, "travel_history"), day)


TRAVEL_HISTORY_AS_OF_SQL = """
SELECT * FROM travel_history
WHERE CAST(vendor_ts AS DATE) <= DATE '2024-01-15' AND DATE '2024-01-15' < end_dt
"""


def travel_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: versions, open versions, zero-length versions, first and last load time."""
    return travel_history.version_stats(_t(spark, data_dir, "travel_history"))


TRAVEL_VERSION_STATS_SQL = """
SELECT person_id, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE end_dt = DATE '9999-12-31') AS open_versions,
       COUNT(*) FILTER (WHERE end_dt = CAST(vendor_ts AS DATE)) AS zero_length,
       MIN(vendor_ts) AS first_ts, MAX(vendor_ts) AS last_ts
FROM travel_history WHERE person_id IS NOT NULL GROUP BY person_id
"""


def travel_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, newest first: load time, rows, files, persons and NULL-key rows."""
    return audit.travel_load_audit(_t(spark, data_dir, "travel_raw"))


TRAVEL_LOAD_AUDIT_SQL = """
SELECT batch_id, MIN(insert_ts) AS load_ts, COUNT(*) AS rows, COUNT(DISTINCT source_filename) AS files,
       COUNT(DISTINCT person_id) AS persons, COUNT(*) FILTER (WHERE person_id IS NULL) AS null_keys
FROM travel_raw GROUP BY batch_id ORDER BY batch_id DESC
"""


def travel_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files that more than one load loaded, which doubles their versions."""
    return audit.duplicate_loads(_t(spark, data_dir, "travel_raw"))


TRAVEL_DUPLICATE_LOADS_SQL = """
SELECT source_filename, COUNT(DISTINCT batch_id) AS loads, MIN(batch_id) AS first_batch_id,
       MAX(batch_id) AS last_batch_id, COUNT(*) AS rows
FROM travel_raw WHERE source_filename IS NOT NULL
GROUP BY source_filename HAVING COUNT(DISTINCT batch_id) >= 2
"""


def travel_chained_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, each person's last row and the load's last NULL-person row: the latest-table feed."""
    return travel_latest.chained_feed(_t(spark, data_dir, "travel_raw"))


TRAVEL_CHAINED_FEED_SQL = """
SELECT batch_id, person_id, person_name, flight_id, source, destination, travel_date, source_filename,
       insert_ts AS vendor_ts
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, person_id ORDER BY
        travel_date DESC NULLS LAST, source_filename DESC NULLS LAST, flight_id DESC NULLS LAST,
        person_name DESC NULLS LAST, source DESC NULLS LAST, destination DESC NULLS LAST) AS rn
      FROM travel_raw) WHERE rn = 1
"""


def travel_frozen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose latest-table name, frozen at first merge, differs from an open version's name."""
    return travel_latest.frozen_names(_t(spark, data_dir, "travel_latest"), _t(spark, data_dir, "travel_history"))


TRAVEL_FROZEN_NAMES_SQL = """
SELECT l.person_id, l.person_name AS latest_name, h.person_name AS history_name, h.vendor_ts AS history_vendor_ts
FROM travel_latest l JOIN travel_history h ON l.person_id = h.person_id
WHERE h.end_dt = DATE '9999-12-31' AND l.person_name IS DISTINCT FROM h.person_name
"""


def travel_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For persons in both tables: whether their last pending row changes a tracked column, and which."""
    return travel_latest.change_detection(_t(spark, data_dir, "travel_latest"), _t(spark, data_dir, "travel_raw"))


TRAVEL_CHANGE_DETECTION_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY
      batch_id DESC, travel_date DESC NULLS LAST, source_filename DESC NULLS LAST, flight_id DESC NULLS LAST,
      person_name DESC NULLS LAST, source DESC NULLS LAST, destination DESC NULLS LAST) AS rn
    FROM travel_raw WHERE person_id IS NOT NULL) WHERE rn = 1),
cmp AS (
  SELECT l.person_id, list_filter([
      CASE WHEN l.flight_id IS DISTINCT FROM r.flight_id THEN 'flight_id' END,
      CASE WHEN l.source IS DISTINCT FROM r.source THEN 'source' END,
      CASE WHEN l.destination IS DISTINCT FROM r.destination THEN 'destination' END,
      CASE WHEN l.travel_date IS DISTINCT FROM r.travel_date THEN 'travel_date' END,
      CASE WHEN l.source_filename IS DISTINCT FROM r.source_filename THEN 'source_filename' END,
      CASE WHEN l.vendor_ts IS DISTINCT FROM r.insert_ts THEN 'vendor_ts' END], lambda x: x IS NOT NULL) AS cols
  FROM travel_latest l JOIN last r ON l.person_id = r.person_id)
SELECT person_id, len(cols) > 0 AS changed, cols AS changed_columns FROM cmp
"""


# -- history and latest jobs -------------------------------------------------------------
def travel_history_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending raw loads to the history and return the written history."""
    flow = _flow(spark, data_dir, "travel_history_apply")
    return flow.apply_history()


_REBUILT_VERSIONS_SQL = f"""
SELECT person_id, person_name, flight_id, source, destination, travel_date, source_filename,
       insert_ts AS vendor_ts,
       COALESCE(CAST(LEAD(insert_ts) OVER (
           PARTITION BY person_id, CASE WHEN person_id IS NULL THEN batch_id END
           ORDER BY {_ORDER_SQL}) AS DATE), DATE '9999-12-31') AS end_dt,
       batch_id
FROM {{raw}}
"""

TRAVEL_HISTORY_APPLY_SQL = f"""
WITH first AS (SELECT person_id, CAST(MIN(insert_ts) AS DATE) AS d FROM travel_raw
               WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT h.person_id, h.person_name, h.flight_id, h.source, h.destination, h.travel_date, h.source_filename,
       h.vendor_ts,
       CASE WHEN h.end_dt = DATE '9999-12-31' AND f.d IS NOT NULL THEN f.d ELSE h.end_dt END AS end_dt,
       h.batch_id
FROM travel_history h LEFT JOIN first f ON h.person_id = f.person_id
UNION ALL
{_REBUILT_VERSIONS_SQL.format(raw='travel_raw')}
"""


def travel_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history (and latest, from it) out of every retained raw row."""
    store = TableStore(spark, new_workspace(spark, "travel_history_rebuild"))
    raw = _t(spark, data_dir, "travel_raw")
    flow = TravelFlow(spark, store, raw_seed=raw)
    history = flow.rebuild_history()
    store.replace("latest", travel_latest.rebuild(raw), flow.store.value("history"))
    return history


TRAVEL_HISTORY_REBUILD_SQL = _REBUILT_VERSIONS_SQL.format(raw="travel_raw")


def travel_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every pending load into the latest table and return it."""
    store = TableStore(spark, new_workspace(spark, "travel_latest_merge"))
    flow = TravelFlow(spark, store, raw_seed=_t(spark, data_dir, "travel_raw"),
                      latest_seed=_t(spark, data_dir, "travel_latest"))
    # Every raw load is pending for the latest table here.
    return flow.merge_latest(through_batch=None)


_PERSON_SUMMARY_SQL = """
person_last AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY
      batch_id DESC, travel_date DESC NULLS LAST, source_filename DESC NULLS LAST, flight_id DESC NULLS LAST,
      person_name DESC NULLS LAST, source DESC NULLS LAST, destination DESC NULLS LAST, insert_ts DESC) AS rn
    FROM {raw} WHERE person_id IS NOT NULL) WHERE rn = 1),
person_first AS (
  SELECT person_id, person_name AS first_name FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY
      batch_id ASC, travel_date DESC NULLS LAST, source_filename DESC NULLS LAST, flight_id DESC NULLS LAST,
      person_name DESC NULLS LAST, source DESC NULLS LAST, destination DESC NULLS LAST) AS rn
    FROM {raw} WHERE person_id IS NOT NULL) WHERE rn = 1),
null_inserts AS (
  SELECT person_id, person_name, flight_id, source, destination, travel_date, source_filename, insert_ts AS vendor_ts
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY
      travel_date DESC NULLS LAST, source_filename DESC NULLS LAST, flight_id DESC NULLS LAST,
      person_name DESC NULLS LAST, source DESC NULLS LAST, destination DESC NULLS LAST) AS rn
    FROM {raw} WHERE person_id IS NULL) WHERE rn = 1)
"""


def _latest_merge_sql(raw: str, prefix: str = "") -> str:
    """Latest-table merge of every load of ``raw`` into travel_latest, as SQL."""
    return f"""
WITH {prefix}{_PERSON_SUMMARY_SQL.format(raw=raw)},
t AS (SELECT * FROM travel_latest WHERE person_id IS NOT NULL)
SELECT COALESCE(t.person_id, s.person_id) AS person_id,
       CASE WHEN t.person_id IS NOT NULL THEN t.person_name ELSE f.first_name END AS person_name,
       CASE WHEN s.person_id IS NOT NULL THEN s.flight_id ELSE t.flight_id END AS flight_id,
       CASE WHEN s.person_id IS NOT NULL THEN s.source ELSE t.source END AS source,
       CASE WHEN s.person_id IS NOT NULL THEN s.destination ELSE t.destination END AS destination,
       CASE WHEN s.person_id IS NOT NULL THEN s.travel_date ELSE t.travel_date END AS travel_date,
       CASE WHEN s.person_id IS NOT NULL THEN s.source_filename ELSE t.source_filename END AS source_filename,
       CASE WHEN s.person_id IS NOT NULL THEN s.insert_ts ELSE t.vendor_ts END AS vendor_ts
FROM t FULL OUTER JOIN person_last s ON t.person_id = s.person_id
LEFT JOIN person_first f ON f.person_id = s.person_id
UNION ALL SELECT * FROM travel_latest WHERE person_id IS NULL
UNION ALL SELECT * FROM null_inserts
"""


TRAVEL_LATEST_MERGE_SQL = _latest_merge_sql("travel_raw")


def travel_latest_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latest table from every retained raw row."""
    store = TableStore(spark, new_workspace(spark, "travel_latest_rebuild"))
    raw = _t(spark, data_dir, "travel_raw")
    store.replace("latest", travel_latest.rebuild(raw), raw.agg(F.max("batch_id")).first()[0])
    return TravelFlow(spark, store).latest()


TRAVEL_LATEST_REBUILD_SQL = f"""
WITH {_PERSON_SUMMARY_SQL.format(raw="travel_raw")}
SELECT s.person_id, f.first_name AS person_name, s.flight_id, s.source, s.destination, s.travel_date,
       s.source_filename, s.insert_ts AS vendor_ts
FROM person_last s JOIN person_first f ON f.person_id = s.person_id
UNION ALL SELECT * FROM null_inserts
"""


def travel_layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invariant violations of the travel history and latest tables, one row per rule and person."""
    return validation.travel_layers(_t(spark, data_dir, "travel_history"), _t(spark, data_dir, "travel_latest"))


TRAVEL_LAYER_VALIDATION_SQL = f"""
WITH h AS (SELECT * FROM travel_history WHERE person_id IS NOT NULL),
oc AS (SELECT person_id, COUNT(*) FILTER (WHERE end_dt = DATE '9999-12-31') AS n FROM h GROUP BY person_id),
chain AS (SELECT person_id, end_dt,
            COALESCE(CAST(LEAD(vendor_ts) OVER (PARTITION BY person_id ORDER BY {_ORDER_SQL}) AS DATE),
                     DATE '9999-12-31') AS expected FROM h),
single AS (SELECT * FROM h WHERE end_dt = DATE '9999-12-31'
           AND person_id IN (SELECT person_id FROM oc WHERE n = 1))
SELECT 'open_count' AS rule, person_id, n FROM oc WHERE n <> 1
UNION ALL
SELECT 'end_chain', person_id, COUNT(*) FROM chain WHERE end_dt IS DISTINCT FROM expected GROUP BY person_id
UNION ALL
SELECT 'latest_missing', person_id, 0 FROM oc
WHERE person_id NOT IN (SELECT person_id FROM travel_latest WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'latest_mismatch', l.person_id, COUNT(*) FROM travel_latest l JOIN single s ON l.person_id = s.person_id
WHERE l.flight_id IS DISTINCT FROM s.flight_id OR l.source IS DISTINCT FROM s.source
   OR l.destination IS DISTINCT FROM s.destination OR l.travel_date IS DISTINCT FROM s.travel_date
   OR l.source_filename IS DISTINCT FROM s.source_filename OR l.vendor_ts IS DISTINCT FROM s.vendor_ts
GROUP BY l.person_id
"""


def raw_surrogate_keys(spark: SparkSession, data_dir: str, previous_max: int = 0) -> DataFrame:
    """Raw rows with unique numbers above ``previous_max`` that increase with the load."""
    return audit.surrogate_keys(_t(spark, data_dir, "travel_raw"), previous_max)


# -- staged files ----------------------------------------------------------------------
def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files with size, time, line count and whether the loader selects them."""
    return staged_csv.listing(_t(spark, data_dir, "travel_lines"))


STAGE_LISTING_SQL = r"""
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, ANY_VALUE(file_size) AS file_size,
       ANY_VALUE(file_modified) AS file_modified, COUNT(*) AS lines,
       regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'travel_history.*\.csv(\.gz)?') AS eligible
FROM travel_lines GROUP BY file_path
"""


def stage_prefix_match(spark: SparkSession, data_dir: str, glob: str = "travel_history*.csv") -> DataFrame:
    """Staged files whose name starts, ignoring case, with the glob's text before its first '*'."""
    return staged_csv.prefix_match(_t(spark, data_dir, "travel_lines"), glob)


STAGE_PREFIX_MATCH_SQL = """
SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       starts_with(lower(regexp_extract(file_path, '[^/]*$')), 'travel_history') AS matched
FROM travel_lines
"""


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six fields of every staged data line, before validation."""
    return staged_csv.preview(_t(spark, data_dir, "travel_lines"))


# Staged lines split into fields, as SQL: header and blank lines dropped, a trailing CR removed,
# fields split on commas with double-quote quoting (a doubled quote inside stands for one quote).
_SPLIT_LINES_SQL = r"""
data_lines AS (
  SELECT file_path, line_no, line, regexp_replace(line, chr(13) || '$', '') AS t
  FROM {lines} WHERE line_no > 1),
split AS (
  SELECT file_path, line_no, line,
         list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                          THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM data_lines WHERE t <> '')
"""

STAGE_PREVIEW_SQL = "WITH " + _SPLIT_LINES_SQL.format(lines="travel_lines") + """
SELECT file_path, line_no, NULLIF(f[1], '') AS f1, NULLIF(f[2], '') AS f2, NULLIF(f[3], '') AS f3,
       NULLIF(f[4], '') AS f4, NULLIF(f[5], '') AS f5, NULLIF(f[6], '') AS f6, CAST(len(f) AS INTEGER) AS fields
FROM split
"""

# Lines of the files the loader reads (matching names, each name from its first path), split and checked.
_CHECKED_LINES_SQL = r"""
eligible AS (
  SELECT * FROM travel_lines WHERE file_path IN (
    SELECT MIN(file_path) FROM travel_lines
    WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'travel_history.*\.csv(\.gz)?')
    GROUP BY regexp_extract(file_path, '[^/]*$'))),
""" + _SPLIT_LINES_SQL.format(lines="eligible") + r""",
checked AS (
  SELECT *, CASE
      WHEN len(f) <> 6 THEN 'field_count'
      WHEN length(f[1]) > 10 OR length(f[3]) > 10 OR length(f[4]) > 10 OR length(f[5]) > 10
           OR length(f[2]) > 255 THEN 'too_long'
      WHEN f[6] <> '' AND (try_strptime(f[6], '%Y-%m-%d') IS NULL
           OR strftime(try_strptime(f[6], '%Y-%m-%d'), '%Y-%m-%d') <> f[6]) THEN 'bad_date'
    END AS reason
  FROM split),
staged AS (
  SELECT NULLIF(f[1], '') AS person_id, NULLIF(f[2], '') AS person_name, NULLIF(f[3], '') AS flight_id,
         NULLIF(f[4], '') AS source, NULLIF(f[5], '') AS destination,
         CAST(NULLIF(f[6], '') AS DATE) AS travel_date, regexp_extract(file_path, '[^/]*$') AS source_filename,
         TIMESTAMP '2024-10-01 02:00:00' AS insert_ts, CAST(100000 AS BIGINT) AS batch_id
  FROM checked WHERE reason IS NULL)
"""

CSV_REJECT_REPORT_SQL = "WITH " + _CHECKED_LINES_SQL + """
SELECT file_path, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

TRAVEL_CSV_LOAD_SQL = "WITH " + _CHECKED_LINES_SQL + "SELECT * FROM staged"


def archive_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each staged file the loader reads moves after its rows are committed."""
    return staged_csv.archive_plan(_t(spark, data_dir, "travel_lines"))


ARCHIVE_PROCESSED_SQL = r"""
SELECT DISTINCT file_path,
       regexp_extract(file_path, '^(.*/)?[^/]*$', 1) || 'processed_datafiles/' || regexp_extract(file_path, '[^/]*$')
         AS archive_path
FROM travel_lines
WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), 'travel_history.*\.csv(\.gz)?')
"""


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid data lines of the eligible staged files with the first rule they break."""
    lines = staged_csv.eligible_lines(_t(spark, data_dir, "travel_lines"))
    return staged_csv.rejects(staged_csv.parse(lines))


def travel_csv_load(spark: SparkSession, data_dir: str, load_ts: dt.datetime = STAGED_LOAD_TS,
                    batch_id: int = STAGED_BATCH_ID) -> DataFrame:
    """Load the staged files as one load into a fresh raw table; returns that load's rows."""
    flow = _flow(spark, data_dir, "travel_csv_load", seeds=False)
    return flow.load_files(_t(spark, data_dir, "travel_lines"), load_ts, batch_id)


def travel_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and rejected lines of a load of the staged files, counted while it was written.

    The same files are offered to a second load, which finds nothing new.
    """
    flow = _flow(spark, data_dir, "travel_load_counts", seeds=False)
    lines = _t(spark, data_dir, "travel_lines")
    flow.load_files(lines, STAGED_LOAD_TS, STAGED_BATCH_ID)
    flow.load_files(lines, STAGED_LOAD_TS + dt.timedelta(days=1), STAGED_BATCH_ID + 1)
    return flow.loads()


def travel_end_to_end(spark: SparkSession, data_dir: str, load_ts: dt.datetime = STAGED_LOAD_TS,
                      batch_id: int = STAGED_BATCH_ID, stage_root: str | None = None) -> DataFrame:
    """Load staged files, apply pending loads to history, merge latest; returns the latest table.

    The staged files are the ``travel_lines`` table of ``data_dir``, or, with
    ``stage_root``, the files in that folder, which are then moved to their
    ``processed_datafiles/`` folders once their load is committed.
    """
    from strata.sources.stage import read_stage

    flow = _flow(spark, data_dir, "travel_end_to_end")
    lines = read_stage(spark, stage_root) if stage_root else _t(spark, data_dir, "travel_lines")
    return flow.run(lines, load_ts, batch_id, stage_root=stage_root)


TRAVEL_END_TO_END_SQL = _latest_merge_sql(
    "raw_all", prefix=_CHECKED_LINES_SQL + ", raw_all AS (SELECT * FROM travel_raw UNION ALL SELECT * FROM staged),")


def travel_reset_reload(spark: SparkSession, data_dir: str, load_ts: dt.datetime = STAGED_LOAD_TS,
                        batch_id: int = STAGED_BATCH_ID) -> DataFrame:
    """Empty raw, history and latest, reload the staged files as one load; returns the history."""
    flow = _flow(spark, data_dir, "travel_reset_reload")
    flow.reset()
    flow.run(_t(spark, data_dir, "travel_lines"), load_ts, batch_id)
    return flow.history()


TRAVEL_RESET_RELOAD_SQL = "WITH " + _CHECKED_LINES_SQL + _REBUILT_VERSIONS_SQL.format(raw="staged")


def travel_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after a history write and before the latest merge, restart, and return latest.

    The first run applies the history only up to the middle pending load
    (and merges latest up to the load before it), as a run stopped between
    the two steps leaves them; the second run resumes each step from its own
    committed batch.
    """
    flow = _flow(spark, data_dir, "travel_restart_recovery")
    pending = audit.pending_rows(flow.raw(), audit.last_applied_batch(flow.history_seed))
    batches = [r[0] for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
    if len(batches) >= 2:
        stop = batches[len(batches) // 2]
        flow.apply_history(through_batch=stop)
        flow.merge_latest(through_batch=batches[len(batches) // 2 - 1])
    flow.apply_history()
    return flow.merge_latest()


def csv_gzip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw load as gzip CSV files and read them back by the CSV load's rules."""
    from strata.sources.stage import read_stage, write_travel_csv

    stage = new_workspace(spark, "csv_gzip_export")
    raw = _t(spark, data_dir, "travel_raw")
    write_travel_csv(raw, stage)
    lines = staged_csv.eligible_lines(read_stage(spark, stage))
    parsed = staged_csv.parse(lines)
    batch = F.regexp_extract(F.col("file_path"), r"travel_history_(\d+)_\d+\.csv(\.gz)?$", 1).cast("bigint")
    return parsed.where(F.col("reason").isNull()).select(
        "person_id", "person_name", "flight_id", "source", "destination", "travel_date", batch.alias("batch_id")
    )


CSV_GZIP_EXPORT_SQL = """
SELECT NULLIF(person_id, '') AS person_id, NULLIF(person_name, '') AS person_name,
       NULLIF(flight_id, '') AS flight_id, NULLIF(source, '') AS source,
       NULLIF(destination, '') AS destination, travel_date, batch_id
FROM travel_raw
"""


def travel_merge_to_table_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-load change rows (history closes and inserts, latest updates and inserts) for a MERGE.

    With a table format that supports row-level merge, apply these rows load by
    load instead of rewriting the history and latest tables for every load.
    """
    from strata.operators import merge_changes

    raw = _t(spark, data_dir, "travel_raw")
    return merge_changes.all_changes(_t(spark, data_dir, "travel_latest"), raw)


def travel_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible staged file and rejection reason, the number of quarantined lines.

    A feed-quality view: which sender files carry malformed lines, and why.
    """
    lines = staged_csv.eligible_lines(_t(spark, data_dir, "travel_lines"))
    return (
        staged_csv.rejects(staged_csv.parse(lines))
        .groupBy("file_path", "reason")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )


TRAVEL_REJECT_SUMMARY_SQL = "WITH " + _CHECKED_LINES_SQL + """
SELECT file_path, reason, COUNT(*) AS lines, MIN(line_no) AS first_line_no
FROM checked WHERE reason IS NOT NULL GROUP BY file_path, reason
"""
