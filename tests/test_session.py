"""Input-sized settings scale the shuffle with the data and never below the cores."""

from crowdlens.session import scale_conf


def test_scale_conf_grows_with_input():
    small = scale_conf(10 << 20, 8)
    big = scale_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
