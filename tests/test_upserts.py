from pyspark.sql import types as T

from quantfold.streaming.upserts import UpsertTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_folded_batches_keep_the_newest_rows(spark, scratch):
    table = UpsertTable(spark, f"{scratch}/table", ["k"], SCHEMA, fold_every=2)
    assert table.read().count() == 0
    expected = {}
    batches = [{"a": 1, "b": 1}, {"a": 2}, {"c": 3}, {"b": 4, "a": 4}, {"c": 5}]
    for number, rows in enumerate(batches):
        expected |= rows
        for _ in range(1 + (number == 4)):  # a restarted stream writes its last batch again
            table.write_batch(spark.createDataFrame(list(rows.items()), SCHEMA), number)
        if number:
            assert {r.k: r.v for r in table.read().collect()} == expected
    assert table.folded.current().meta == {"upto": 3}
    folded = table.folded.read("rows", SCHEMA)
    assert {r.k: r.v for r in folded.collect()} == {"a": 4, "b": 4, "c": 3}
