"""Session sizing follows the catalogue size."""

from __future__ import annotations

from cinedine.sources.session import MB, catalogue_bytes, sized_settings
from tests.oracle import data_dir


def test_partitions_grow_with_the_catalogue():
    small = sized_settings(10 * MB)
    large = sized_settings(100 * (1 << 40))
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (512 * MB)


def test_catalogue_size_is_read_from_metadata(spark):
    assert catalogue_bytes(spark, data_dir("sf0.01")) > catalogue_bytes(spark, data_dir("sf0.001")) > 0
