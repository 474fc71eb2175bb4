"""Cached results do not keep hundreds of near-empty partitions."""

from harbourline.sources.storage import cache_compactly


def test_small_results_are_cached_in_few_partitions(spark):
    cached = cache_compactly(spark.range(1000).repartition(200))
    assert cached.count() == 1000
    assert cached.rdd.getNumPartitions() <= max(16, 2 * spark.sparkContext.defaultParallelism)
    cached.unpersist()
