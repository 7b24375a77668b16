from pathlib import Path
from unittest.mock import Mock

import pytest

from tastegrid.session import in_parallel
from tastegrid.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(5), "numbers"))
    assert files and all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING)) for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(cluster_session, "numbers")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    existing_files = get_input_files(materialize(spark.range(5), "earlier"))
    with scratch_scope(spark):
        (scoped_files,) = in_parallel(
            spark, lambda n: get_input_files(materialize(spark.range(n), "own")), [5]
        )
        assert all(file.exists() for file in scoped_files)
    assert all(file.exists() for file in existing_files)
    assert not any(file.exists() for file in scoped_files)
