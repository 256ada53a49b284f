import pytest
from pyspark.sql import SparkSession

from lossbook.llm.frames import BROADCAST_BYTES_SETTING
from lossbook.llm.shards import SHARD_BYTES_SETTING


@pytest.fixture
def sharded_spark(spark) -> SparkSession:
    """Return a session that simulates a large corpus by using small shards and disabling broadcasts."""
    session = spark.newSession()
    session.conf.set(SHARD_BYTES_SETTING, "3000")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
