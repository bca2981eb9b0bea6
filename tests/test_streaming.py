"""The streaming delivery merge is idempotent and order-free."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from offerloom.sources import schemas
from offerloom.streaming import merge_deliveries, read_merged


def _rows(ids, feed):
    return [(i, 10 + i, 1, dt.date(2019, 6, 1) + dt.timedelta(days=i % 9), "STORE", float(i), 0.0, "10:00:00", feed) for i in ids]


def test_replayed_and_late_deliveries_give_the_same_table(spark):
    base = tempfile.mkdtemp(prefix="offerloom-stream-")
    incoming, table = os.path.join(base, "in"), os.path.join(base, "table")
    schema = schemas.schema(schemas.BASKETS)
    d1, d2 = dt.date(2019, 6, 10), dt.date(2019, 6, 20)
    spark.createDataFrame(_rows(range(0, 6), d1) + _rows(range(0, 6), d1), schema).write.parquet(os.path.join(incoming, "d1"))
    spark.createDataFrame(_rows(range(4, 10), d2), schema).write.parquet(os.path.join(incoming, "d2"))
    merge_deliveries(spark, os.path.join(incoming, "*"), table, os.path.join(base, "ck1"), schema).awaitTermination()
    first = sorted(tuple(r) for r in read_merged(spark, table).collect())
    merge_deliveries(spark, os.path.join(incoming, "*"), table, os.path.join(base, "ck2"), schema).awaitTermination()
    again = sorted(tuple(r) for r in read_merged(spark, table).collect())
    assert first == again and len(first) == 10
    feed = {r[0]: r[6] for r in first}
    assert feed[4] == d1 and feed[9] == d2
