from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tierlake.errors import TierlakeError
from tierlake.scratch import materialize, materialized, get_shared_dir


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
        data_dir = Path(urlparse(df.inputFiles()[0]).path).parent
    assert not data_dir.parent.exists() and data_dir.parent.parent.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(TierlakeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session)
