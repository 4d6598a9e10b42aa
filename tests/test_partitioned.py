"""Tests that table writes do not buffer all of a task's rows."""

import pytest
from pyspark.sql.functions import raise_error

from meterhouse.schema import RAW_SCHEMA
from meterhouse.sources.landing import SPARK_ERRORS
from meterhouse.sources.warehouse import CLEANED_TRIPS
from tests.support import create_trips_arrow_table, create_trips_df, settings, trip


def test_task_starts_writing_before_consuming_all_input(spark, warehouse, tmp_path):
    (batch,) = create_trips_arrow_table(
        [trip(file="a"), trip(file="b")] * 2500
    ).to_batches()

    def emit_until_both_files_exist(input_batches):
        list(input_batches)
        for _ in range(200):
            if len(list(tmp_path.rglob("part-*.parquet"))) < 2:
                yield batch

    trips = spark.range(1, numPartitions=1).mapInArrow(
        emit_until_both_files_exist, RAW_SCHEMA
    )
    warehouse.replace(CLEANED_TRIPS, trips)
    assert 0 < warehouse.read(CLEANED_TRIPS).count() < 100 * len(batch)


def test_write_respects_session_conf_and_leaves_session_unchanged(spark, warehouse):
    trips = create_trips_df(spark, [trip()])
    for codec in ("zstd", "snappy"):
        with settings(spark, {"spark.sql.parquet.compression.codec": codec}):
            conf_before = spark.conf.getAll
            warehouse.replace(CLEANED_TRIPS, trips)
            assert spark.conf.getAll == conf_before
        (file,) = warehouse.read(CLEANED_TRIPS).inputFiles()
        assert file.endswith(f".{codec}.parquet")

    with pytest.raises(SPARK_ERRORS, match="made to fail"):
        failing_expr = raise_error("made to fail").cast("double")
        warehouse.replace(CLEANED_TRIPS, trips.withColumn("total_amount", failing_expr))
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )
