import pytest

from ctrforge.sources.jdbc import JdbcSource


def test_split_read_options():
    # made-up connection details for the test
    src = JdbcSource("jdbc:mariadb://db.example:3306/ads", user="reader", password="not-a-secret")
    opts = src.options("billing_hourly", partition_column="stats_dttm", lower=20260306, upper=20260315, partitions=10)
    assert opts["partitionColumn"] == "stats_dttm" and opts["numPartitions"] == "10"
    assert opts["lowerBound"] == "20260306" and opts["dbtable"] == "billing_hourly"
    assert "partitionColumn" not in src.options("code_table")
    with pytest.raises(ValueError):
        src.options("t", partition_column="x")
