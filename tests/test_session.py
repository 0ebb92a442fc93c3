from unittest import mock

import pytest

from plaudit import session


def make_mock_session(master, conf):
    """Return a mock SparkSession with no checkpoint directory set."""
    spark = mock.Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///made-up/shared"}
    )
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///made-up/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_mock_session(master, {}))


def test_checkpoint_dir_is_optional_in_local_mode():
    spark = make_mock_session("local[2]", {})
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialized_dataframe_is_not_recomputed(spark):
    df = session.materialize(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert df.collect() == df.collect()


def test_explicit_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
