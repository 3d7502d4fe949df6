from tillroll.sinks.files import read_csv, write_csv, write_parquet

# Awkward text values, made up for the test.
ROWS = [("  padded  ",), ("",), (None,), ('comma, "quote"\nnewline',), ("plain",), ("\\N",), ("\\\\N",)]


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(ROWS, "DESCRIPTION string")
    write_csv(df, f"{scratch}/csv", single_file=True)
    back = read_csv(spark, f"{scratch}/csv", "DESCRIPTION string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_parquet_partitioned_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", "2023-01", 1.5), ("b", "2023-02", None)], "STORE string, month string, v double")
    write_parquet(df, f"{scratch}/pq", partition_by=["month"])
    back = spark.read.parquet(f"{scratch}/pq").select("STORE", "month", "v")
    assert sorted(back.collect()) == sorted(df.collect())
