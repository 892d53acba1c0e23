from txnrisk.llm.bloom import bloom_might_contain


def test_no_false_negatives_and_low_false_positive_rate(spark):
    df = spark.range(100_000)
    filtered_df = df.filter(bloom_might_contain(df.filter("id % 10 = 0"), "id"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert true_positives == 10_000 and false_positives < 0.015 * 90_000


def test_empty_filter_matches_no_rows(spark):
    df = spark.range(100)
    assert df.filter(bloom_might_contain(df.limit(0), "id")).isEmpty()
