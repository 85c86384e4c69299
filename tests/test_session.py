"""Session helpers: sizing advice and the shared folder for intermediate data."""

from tessera import session


def test_sizing_targets_partition_size_within_bounds():
    small = session.sizing(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "8"
    mid = session.sizing(100 << 30)
    assert int(mid["spark.sql.shuffle.partitions"]) == 400
    huge = session.sizing(100 << 40)
    assert huge["spark.sql.shuffle.partitions"] == "409600"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_shared_root_uses_the_configured_checkpoint_folder(spark):
    root = session.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a != b and a.startswith(root) and session.stable_path(spark, "x") == f"{root}/tessera/x"
    assert session.local_path("file:///tmp/a/b") == "/tmp/a/b"
