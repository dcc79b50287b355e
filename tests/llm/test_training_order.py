"""Every token must come back from the files exactly once, in the order of the slots."""

import numpy as np

from tableprofile.llm.training_order import permute, read_slots, write_in_training_order


def test_permutation():
    for size in (1, 2, 3, 100, 1025, 5000):
        for key in (0, 7):
            assert sorted(permute(np.arange(size), size, key).tolist()) == list(range(size))
    assert permute(np.arange(5000), 5000, 1).tolist() != permute(np.arange(5000), 5000, 2).tolist()


def test_round_trip(spark, out_dir):
    rows = [(i, [i % 500] * (i % 40) or None, "x") for i in range(600)] + [(1000, list(range(900)), "x")]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>, slot string").select("doc_id", "ids").repartition(5)
    index = write_in_training_order(df, out_dir, 999, 1000, key=3, length=16, shard_rows=50).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    data = read_slots(out_dir, 0, 10 ** 6, 16, 50)
    assert len(data) == len(index)
    assert (read_slots(out_dir, 77, 60, 16, 50) == data[77:137]).all()
    ids, times = np.unique(data[data != 999], return_counts=True)
    flat = np.concatenate([np.array(r[1] or [], int) for r in rows])
    expected = np.unique(flat, return_counts=True)
    assert ids.tolist() == expected[0].tolist() and times.tolist() == expected[1].tolist()
    assert {i for r in index for i in r.doc_ids} == {r[0] for r in rows}
    assert all(r.offset == r.slot % 50 * 32 and r.shard == r.slot // 50 for r in index)


def test_no_rows(spark, out_dir):
    df = spark.createDataFrame([], "doc_id long, ids array<int>")
    assert write_in_training_order(df, out_dir, 0, 10).collect() == []
