"""Differences between a table and its landing file."""

from carelake.sources.landing import roundtrip_differences


def test_differences_count_copies_in_one_exchange(spark):
    schema = "id string, amount double"
    original = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 1.0), (None, 2.0), ("b", None), ("c", 3.0)], schema)
    read_back = spark.createDataFrame([("a", 1.0), ("", 2.0), ("b", None), ("b", None), ("c", 3.5)], schema)
    found = roundtrip_differences(original, read_back)
    assert found.columns == ["id", "amount"]
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 1.0), ("a", 1.0), ("b", None), ("c", 3.0), ("c", 3.5)]
    assert roundtrip_differences(original, original).count() == 0
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
