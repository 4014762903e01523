"""Where streaming queries keep their state."""

from pathlib import Path

from marquee import schemas
from marquee.streaming import ratings as R

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def test_state_is_on_disk_whatever_the_session_names(spark, tmp_out):
    rows = [(1, 5, 4.0, 10, 1), (2, 5, 2.0, 20, 2), (2, 5, 2.0, 20, 2), (3, 6, 3.0, 30, 3)]
    lines = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, epoch_s long, seq long")
    lines.select(schemas.RATINGS.names).write.parquet(f"{tmp_out}/source")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, IN_MEMORY)
    try:
        R.item_stats_stream(spark, f"{tmp_out}/source", f"{tmp_out}/out", max_files_per_trigger=None)
        assert spark.conf.get(PROVIDER) == IN_MEMORY
    finally:
        spark.conf.set(PROVIDER, before)
    assert "RocksDB" in Path(f"{tmp_out}/out/_checkpoints/item_stats/offsets/0").read_text()
    assert sorted(map(tuple, R.item_stats_table(spark, f"{tmp_out}/out").collect())) == [(5, 2, 3.0), (6, 1, 3.0)]
