from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from againcast.jobs import job
from againcast.sources.scratch import scratch_path, stage


def test_job_stages_in_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    def create_staged_file():
        return Path(urlsplit(stage(spark.range(3)).inputFiles()[0]).path)

    unrelated_file = create_staged_file()
    job_file = job(lambda spark: {"file": create_staged_file()})(spark)["file"]
    assert job_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unrelated_file.exists() and not job_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
