from tidemark.sources.versioned import VersionedTable


def test_versions_are_fresh_folders_behind_a_pointer(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    assert not t.exists() and t.live_version() is None
    t.write(spark.createDataFrame([(1,)], "k int"))
    first = t.live_path()
    t.write(spark.createDataFrame([(2,), (3,)], "k int"))
    assert t.live_version() == 2 and t.live_path() != first
    assert sorted(r["k"] for r in t.read().collect()) == [2, 3]
    # The earlier version is still there, untouched, for readers that hold it.
    assert [r["k"] for r in spark.read.parquet(first).collect()] == [1]
    t.commit(3)
    assert t.live_version() == 3 and sorted(r["k"] for r in t.read().collect()) == [2, 3]
    assert [v for v, _ in t.committed()] == [1, 2, 3]


def test_rewriting_a_version_takes_a_new_folder(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.write(spark.createDataFrame([(1,)], "k int"), version=1)
    before = t.live_path()
    t.write(spark.createDataFrame([(9,)], "k int"), version=1)
    assert t.live_path() != before and [r["k"] for r in t.read().collect()] == [9]
    assert [v for v, _ in t.committed()] == [1]
