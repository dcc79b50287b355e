"""The load job on made-up records with every kind of fault, and the return model on made-up visits."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from tableprofile.plans.return_model import acute_return_scores
from tableprofile.sources.tables import RECORD_TABLES

FIELDS = "Id string, ENCOUNTER string, START string, STOP string, TOTALCOST string, DISPENSES string, NOTE string"
GOOD = ("1", "1", "2020-01-02", None, "5.", "+2", "")
FAULTS = {
    ("2", "9", "2020-01-02", None, "1", "1", ""): ["ENCOUNTER is unknown"],
    ("3", None, "2020-02-30", " ", "1", "1", ""): ["START is no date or time", "STOP is no date or time"],
    ("4", None, None, None, "0.00", "x", "NaN"): ["TOTALCOST is zero", "DISPENSES is no number", "NOTE is a placeholder"],
    ("5", None, None, None, "?", None, None): ["TOTALCOST is a placeholder", "TOTALCOST is no number"],
}


def test_return_model_ranks_and_uses_no_later_record(spark, tmp_path):
    pick, visits = random.Random(1), []
    for p in range(120):
        at = datetime(2021, 1, 1) + timedelta(hours=pick.randrange(400))
        while at < datetime(2022, 12, 1):
            visits.append((f"{p}-{len(visits)}", str(p), at.strftime("%Y-%m-%dT%H:%M:%SZ"), pick.choice(["emergency", "URGENTCARE"])))
            at += timedelta(hours=pick.randrange(1, 1000 if p % 3 == 0 else 6000))
    records = "PATIENT string, DESCRIPTION string, START string, STOP string"

    def run(name, rows):
        spark.createDataFrame(rows, "Id string, PATIENT string, START string, ENCOUNTERCLASS string").write.parquet(f"{tmp_path}/{name}/encounters.parquet")
        for table in ("conditions", "medications"):
            spark.createDataFrame([("1", "x", "2021-01-01", None)], records).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return {r.Id: r for r in acute_return_scores(spark, f"{tmp_path}/{name}", model_path=f"{tmp_path}/{name}/model").collect()}

    scored = run("all", visits)
    last = max(v[2] for v in visits)
    due = {v[0] for v in visits if v[2] >= "2022" and datetime.fromisoformat(v[2]) + timedelta(days=30) <= datetime.fromisoformat(last)}
    assert set(scored) == due
    yes, no = [[r.score for r in scored.values() if r.returned == b] for b in (True, False)]
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no) > 0.7
    assert 0.5 < (sum(yes) + sum(no)) / len(yes) < 2
    # Without the visits of the last months, earlier ones keep their scores.
    fewer = run("fewer", [v for v in visits if v[2] < "2022-08"])
    assert fewer and all(abs(r.score - scored[i].score) < 1e-9 for i, r in fewer.items())
