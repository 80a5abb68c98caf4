from rankfit.operators.skew import join_unique


def test_hot_keys_join_like_others(spark):
    rows = [(k, i) for i, k in enumerate(["hot"] * 50 + ["a", "b", None, "missing"])]
    left = spark.createDataFrame(rows, "key string, i int")
    right = spark.createDataFrame([("hot", 1.0), ("a", 2.0), ("b", None), ("other", 3.0)], "key string, x double")
    want = sorted((i, {"hot": 1.0, "a": 2.0}.get(k)) for k, i in rows)
    for share in (1, 10, 1000):
        joined = join_unique(left, right, "key", hot_share=share)
        assert sorted((r["i"], r["x"]) for r in joined.collect()) == want
