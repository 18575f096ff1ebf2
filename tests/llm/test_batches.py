import pytest

from spark_filesets.llm.batches import prepare_session

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED = "parquet.hadoop.vectored.io.enabled"


@pytest.mark.parametrize(
    "own, expected",
    [
        ({}, [str(4 << 20), "false"]),
        ({BATCH_BYTES: "1024", VECTORED: "true"}, ["1024", "true"]),
        ({f"spark.hadoop.{VECTORED}": "true"}, [str(4 << 20), None]),
    ],
)
def test_prepare_session_limits_off_heap_memory_unless_overridden(spark, own, expected):
    session = spark.newSession()
    for name, value in own.items():
        session.conf.set(name, value)
    prepare_session(session)
    assert [
        session.conf.get(name, None) for name in (BATCH_BYTES, VECTORED)
    ] == expected
