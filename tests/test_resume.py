"""Jobs with a lasting folder go on where the last call stopped."""

import os

from pyspark.sql import functions as F

from churnforge import jobs
from churnforge.schemas import FEEDS
from churnforge.sources.store import TableStore, scratch_path
from churnforge.streaming.feeds import TICKET_TABLE


def rows(df):
    return sorted(map(str, df.collect()))


def test_tickets_that_arrive_between_two_calls(spark, feeds):
    merged, streamed = scratch_path(spark, "merged"), scratch_path(spark, "streamed")
    before = jobs.incremental_ticket_merge(spark, feeds, merged).count()
    jobs.stream_ticket_counts_monthly(spark, feeds, streamed)
    versions = TableStore(spark, merged).versions()
    jobs.incremental_ticket_merge(spark, feeds, merged)
    assert TableStore(spark, merged).versions() == versions  # nothing was new

    # Made-up later tickets: copies of others under new ids, ingested ten years later.
    path = os.path.join(feeds, "support_ticket.parquet")
    known = jobs.load_support_tickets(spark, feeds).select("ticket_id").limit(5)
    late = spark.read.schema(FEEDS["support_ticket"]).parquet(path).join(known, "ticket_id", "left_semi").dropDuplicates(["ticket_id"])
    late = late.withColumn("ticket_id", F.col("ticket_id") + 10**12).withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 10 YEARS"))
    late = spark.createDataFrame(late.select(*FEEDS["support_ticket"].names).collect(), FEEDS["support_ticket"])
    late.coalesce(1).write.mode("append").parquet(path)

    assert jobs.incremental_ticket_merge(spark, feeds, merged).count() == before + 5
    counts = jobs.stream_ticket_counts_monthly(spark, feeds, streamed)
    assert rows(counts) == rows(jobs.stream_ticket_counts_monthly(spark, feeds))
    assert TableStore(spark, os.path.join(streamed, "tables")).read(TICKET_TABLE).filter(F.col("ticket_id") > 10**12).count() == 5
