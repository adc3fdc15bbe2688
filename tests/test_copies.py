"""Review tables are published and changed without spare copies.  All rows are made up for the tests."""

from placelens import config
from placelens.plans import upsert
from placelens.sources.tables import read_table
from tests.test_increment import  review


def test_partitions_are_replaced_by_their_own_rows(spark, tmp_path):
    path = f"{tmp_path}/table"
    upsert.write_parts(spark.createDataFrame([(1, 2020, 0), (2, 2020, 0), (3, 2021, 0), (4, 2022, 0)], "id int, year int, bucket int"), path, True)
    parts = spark.createDataFrame([(2020, 0), (2021, 0)], "year int, bucket int")
    upsert.replace_parts(spark, read_table(spark, path).where("id = 2"), path, parts, grouped=True)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [2, 4]


def test_shuffles_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(config, "PARTITION_BYTES", 10)
    (tmp_path / "table").write_bytes(b"x" * 5000)
    config.fit_shuffles(spark, f"{tmp_path}/table")
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "500"
    config.fit_shuffles(spark, f"{tmp_path}/none")
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == spark.conf.get("spark.sql.shuffle.partitions")
