"""The patient analyses against plain Python, on made-up records with odd times, repeats and gaps."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import duckdb
import pytest

from tableprofile.plans import patient_history as ph
from tableprofile.streaming.jobs import LATEST_OBSERVATIONS_SQL, latest_observations_stream

TIME = "%Y-%m-%dT%H:%M:%SZ"
BAD = ["", " ", "2020-02-30T00:00:00Z", "2020-01-01 00:00:00", "2020-01-01T00:00:00Z\n", "?"]


def moment(text):
    """Seconds of a real time, else None."""
    try:
        return int(datetime.strptime(text, TIME).replace(tzinfo=timezone.utc).timestamp()) if text and len(text) == 20 else None
    except ValueError:
        return None


def made_up_time(pick, days=500):
    return (datetime(2019, 6, 1) + timedelta(hours=pick.randrange(24 * days) if pick.random() < 0.8 else 24 * pick.randrange(20))).strftime(TIME)


def save(spark, folder, table, rows, columns):
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns.split())).repartition(3).write.parquet(f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    pick, folder = random.Random(11), str(tmp_path_factory.mktemp("records"))
    patients, drugs = ["p1", "p1", "p1", "p2", "p3"], ["A", "a", "B ", None]
    encounters = [(f"e{i}", pick.choice(patients), made_up_time(pick), pick.choice(["Emergency", "urgentcare", "home", "wellness"]),
                   pick.choice(["10.10", "0.1", "x", ".5", "7."]), pick.choice(["0", "0.00", "1.20", "?", "-0.0"])) for i in range(150)]
    encounters += [("bad", "p1", "2020-02-30T00:00:00Z", "emergency", "1", "1"), ("day", "p2", "2020-01-05", "emergency", "1", "1")]

    def record():
        start, stop = sorted([made_up_time(pick), made_up_time(pick)])
        stop = pick.choice([stop, stop, stop, None, pick.choice(BAD), "2019-01-01T00:00:00Z"])
        return pick.choice(patients), pick.choice(drugs), start if pick.random() < 0.95 else pick.choice(BAD), stop

    medications = [(*record(), pick.choice(["1", "2.25"]), pick.choice(["0", "1"])) for _ in range(120)]
    medications += medications[:30]
    conditions = [(p, d, s[:10], s and e and e[:10]) for p, d, s, e in (record() for _ in range(90))] * 2
    save(spark, folder, "encounters", encounters, "Id PATIENT START ENCOUNTERCLASS TOTAL_CLAIM_COST PAYER_COVERAGE")
    save(spark, folder, "medications", medications, "PATIENT DESCRIPTION START STOP TOTALCOST PAYER_COVERAGE")
    save(spark, folder, "conditions", conditions, "PATIENT DESCRIPTION START STOP")
    return folder, encounters, medications, conditions


def test_therapy_spans(spark, records):
    folder, _, medications, _ = records
    groups = defaultdict(list)
    for p, d, start, stop, *_ in set(medications):
        if moment(start) is not None and (stop is None or (moment(stop) is not None and moment(stop) >= moment(start))):
            groups[p, d].append((start, stop))
    expected = []
    for key, rows in groups.items():
        spans = []
        for start, stop in sorted(rows, key=lambda r: r[0]):
            last = spans[-1] if spans else None
            if last and (last[1] is None or moment(start) - moment(last[1]) <= 30 * 86400):
                last[1] = None if last[1] is None or stop is None else max(last[1], stop)
                last[2] += 1
            else:
                spans.append([start, stop, 1])
        expected += [(*key, *s) for s in spans]
    got = [tuple(r) for r in ph.therapy_spans(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_acute_visits(spark, records):
    folder, encounters, medications, conditions = records
    day = 86400

    def at(text):
        return moment(text) if len(text) == 20 else moment(text + "T00:00:00Z") if len(text) == 10 else None

    visits = [(i, p, s, at(s), c.lower() in ("emergency", "urgentcare")) for i, p, s, c, *_ in encounters if at(s) is not None]
    last = max(v[3] for v in visits)

    def ongoing(rows, patient, date):
        return len({d for p, d, start, stop, *_ in rows if p == patient and d is not None and at(start) is not None and start[:10] < date
                    and (stop is None or (at(stop[:10]) is not None and stop[:10] >= date))})

    expected = {}
    for i, p, s, t, acute in visits:
        if acute:
            before = [v for v in visits if v[1] == p and t - 365 * day <= v[3] < t]
            back = any(v[1] == p and v[4] and t < v[3] <= t + 30 * day for v in visits)
            expected[i] = (p, s, len(before), sum(v[4] for v in before), ongoing(conditions, p, s[:10]), ongoing(medications, p, s[:10]),
                           None if last - t < 30 * day else back)
    assert {r.Id: tuple(r)[1:] for r in ph.acute_visits(spark, folder).collect()} == expected


def test_ongoing_pairs_and_coverage(spark, records):
    folder, encounters, medications, conditions = records
    held = defaultdict(set)
    for p, d, _, stop in conditions:
        if stop is None and d is not None:
            held[d].add(p)
    n = len({c[0] for c in conditions})
    pairs = {(a, b): (len(held[a]), len(held[b]), both, both * n / (len(held[a]) * len(held[b])))
             for a, b in combinations(sorted(held), 2) if (both := len(held[a] & held[b]))}
    assert {(r[0], r[1]): tuple(r)[2:] for r in ph.ongoing_condition_pairs(spark, folder).collect()} == pairs

    claims = defaultdict(list)
    for p, cost, covered in [(e[1], e[4], e[5]) for e in encounters] + [(m[0], m[4], m[5]) for m in set(medications)]:
        claims[p].append(None if "x" in cost or "?" in covered else (float(cost), float(covered)))
    for r in ph.patient_coverage(spark, folder).collect():
        read = [c for c in claims[r.PATIENT] if c]
        assert (r.n_claims, r.n_unreadable, r.n_uncovered) == (len(claims[r.PATIENT]), len(claims[r.PATIENT]) - len(read), sum(c[1] == 0 for c in read))
        assert (r.cost, r.covered) == pytest.approx((sum(c[0] for c in read), sum(c[1] for c in read)))
        assert r.uninsured == (bool(read) and all(c[1] == 0 for c in read))


def test_latest_observations(spark, tmp_path):
    pick = random.Random(2)
    rows = [(pick.choice("pq"), pick.choice(["m", None]), pick.choice(BAD + ["2020-01-01T00:00:00Z", "2020-01-02T00:00:00Z"]),
             pick.choice(["9", "10", "", "NaN", "?", None]), pick.choice(["é", "z", None])) for _ in range(60)]
    expected = {}
    for p, d, date, value, units in rows:
        if value not in ("NaN", "?", None) and moment(date) is not None:
            expected[p, d] = max(expected.get((p, d), ()), (date, value.encode(), (units is not None, (units or "").encode())))
    for order in (1, -1):
        folder = f"{tmp_path}/{order}"
        for i, part in enumerate((rows[::order][:5], rows[::order][5:30], rows[::order][30:])):
            spark.createDataFrame(part, "PATIENT string, DESCRIPTION string, DATE string, VALUE string, UNITS string").coalesce(1).write.parquet(
                f"{folder}/observations-{i}.parquet")
            got = latest_observations_stream(spark, folder, work_dir=f"{folder}/work", files_per_batch=1).collect()
        assert {(r[0], r[1]): (r[2], r[3].encode(), (r[4] is not None, (r[4] or "").encode())) for r in got} == expected


def test_timeline(spark, tmp_path):
    for table in ph.RECORD_TABLES:
        prefix = "MODALITY_" if table == "imaging_studies" else ""
        time = "DATE" if table in ("imaging_studies", "immunizations", "observations", "procedures") else "START"
        rows = [("p", t, None, d) for t in ("2020-01-02", "2020-01-02T00:00:00Z", "2019-01-01") for d in (None, "x", "x")]
        save(spark, tmp_path, table, rows, f"PATIENT {time} {prefix}CODE {prefix}DESCRIPTION")
    got = [tuple(r) for r in ph.patient_timeline(spark, str(tmp_path)).orderBy("seq").collect()]
    times = ["2019-01-01", "2020-01-02", "2020-01-02T00:00:00Z"]
    assert got == [("p", i + 1, t, table, None, d) for i, (t, table, d) in enumerate((t, table, d) for t in times for table in ph.RECORD_TABLES for d in (None, "x"))]


@pytest.mark.parametrize("analysis, sql", [(ph.acute_visits, ph.ACUTE_VISITS_SQL), (ph.ongoing_condition_pairs, ph.ONGOING_PAIRS_SQL),
                                           (ph.missing_reasons, ph.MISSING_REASONS_SQL), (latest_observations_stream, LATEST_OBSERVATIONS_SQL)])
def test_same_as_sql_on_sample_tables(spark, data_dir, analysis, sql):
    con = duckdb.connect()
    for table in ph.RECORD_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/odd/{table}.parquet')")

    def plain(rows):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    expected = con.sql(sql)
    got = analysis(spark, f"{data_dir}/odd")
    assert got.columns == expected.columns
    assert plain(got.collect()) == plain(expected.fetchall())
