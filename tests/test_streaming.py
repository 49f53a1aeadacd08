"""Streams: each file or raw batch is delivered once across stops and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

HEADER = "PersonID,PersonName,FlightID,Source,Destination,TravelDate"


def _write(root, rel, lines, gz=False):
    import gzip

    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(x + "\n" for x in lines).encode("utf-8")
    with (gzip.open if gz else open)(path, "wb") as fh:
        fh.write(data)


def test_end_to_end_from_a_stage_folder_archives_what_it_read(spark, odd_dir):
    from strata.plans import travel_jobs

    stage = tempfile.mkdtemp(prefix="stage-")
    _write(stage, "travel/travel_history_q.csv", [HEADER, "P000000001,Ann,F1,A,B,2024-09-01"])
    _write(stage, "travel/summary_q.csv", [HEADER, "P000000001,Ann,F9,A,B,2024-09-01"])
    latest = travel_jobs.travel_end_to_end(spark, odd_dir, stage_root=stage)
    assert latest.where("person_id = 'P000000001'").select("flight_id").collect()[0][0] == "F1"
    assert os.path.exists(os.path.join(stage, "travel/processed_datafiles/travel_history_q.csv"))
    assert os.path.exists(os.path.join(stage, "travel/summary_q.csv"))


def test_many_files_move_at_once(spark):
    import threading

    from strata.sources import fs

    root, threads = tempfile.mkdtemp(prefix="moves-"), set()
    for n in range(200):
        _write(root, f"in/f {n}%2F.csv", [str(n)])
    moves = [(f"{root}/in/f {n}%2F.csv", f"{root}/out{n % 2}/f {n}.csv") for n in range(201)]  # the last one is not there

    class Watched(str):
        def rsplit(self, *args):
            threads.add(threading.get_ident())
            return super().rsplit(*args)

    assert fs.move_all(spark, ((src, Watched(dst)) for src, dst in moves)) == 200
    assert len(threads) > 1
    assert os.listdir(f"{root}/in") == [] or all(f.endswith(".crc") for f in os.listdir(f"{root}/in"))
    for n in range(200):
        assert open(f"{root}/out{n % 2}/f {n}.csv").read() == f"{n}\n"
    assert fs.move_all(spark, []) == 0 and not fs.move(spark, *moves[0])
