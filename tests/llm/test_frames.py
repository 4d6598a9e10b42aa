import pytest

from meterhouse.llm import frames
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import to_multiset


@pytest.fixture
def stored(spark, tmp_path):
    def create_parquet_df(n_files: int):
        docs = create_documents_df(
            spark, EDGE_CASE_TEXTS * 100, (None, None), (None, None)
        )
        docs.repartition(n_files).write.parquet(f"{tmp_path}/{n_files}")
        return spark.read.parquet(f"{tmp_path}/{n_files}")

    return create_parquet_df


@pytest.fixture(autouse=True)
def four_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)


def test_single_small_file_is_repartitioned_across_all_cores(stored):
    single_file_df = stored(1)
    repartitioned_df = frames.spread(single_file_df)
    assert len(to_multiset(repartitioned_df.selectExpr("spark_partition_id()"))) == 4
    assert to_multiset(repartitioned_df) == to_multiset(single_file_df)


def test_skips_repartition_when_table_is_large_or_has_enough_files(stored, monkeypatch):
    multi_file_df = stored(4)
    single_file_df = stored(1)
    assert frames.spread(multi_file_df) is multi_file_df
    monkeypatch.setattr(frames, "_SPREAD_BYTES_PER_CORE", 1)
    assert frames.spread(single_file_df) is single_file_df
