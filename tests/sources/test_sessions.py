from againcast.sources import sessions
from againcast.sources.folders import Location
from tests.building import write
from tests.comparing import get_query_plan


def test_shuffle_partitions_scale_with_table_size_without_modifying_caller_session(
    spark, tmp_path, monkeypatch
):
    table_path = write(
        tmp_path / "table", {"id": "bigint"}, [(n,) for n in range(1000)]
    )
    monkeypatch.setattr(
        sessions, "STORED_BYTES_PER_PARTITION", Location(spark, table_path).size() // 20
    )
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = caller_session.conf.getAll
    job_session = sessions.with_small_partitions(caller_session)
    sessions.scale_shuffle_partitions(job_session, table_path)
    sessions.scale_shuffle_partitions(job_session, f"{tmp_path}/absent")
    assert ", 20), ENSURE_REQUIREMENTS" in get_query_plan(
        job_session.read.parquet(table_path).distinct()
    )
    assert (
        job_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    )
    assert job_session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert caller_session.conf.getAll == original_conf
