"""Running per-movie rating counts over ratings arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.catalog import create_keyed_table, upsert

RATING_SCHEMA = ("user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, "
                 "source string")
COUNT_SCHEMA = "movie_id bigint, num_ratings bigint, total_rating double"


def rating_counts_stream(spark: SparkSession, source: str, checkpoint: str,
                         sink: str = "movie_rating_counts", files_per_batch: int = 2,
                         available_now: bool = True, state_partitions: int | None = None):
    """Start a streaming aggregation of rating count and total per movie.

    No watermark is set, so a rating counts however late it arrives; the
    per-movie state (one row per movie) is kept in the checkpoint's state store.
    Every micro-batch publishes the movies whose totals changed to a keyed sink
    table, replacing their previous rows, so re-running a micro-batch after a
    failure neither loses nor double-counts.  ``state_partitions`` sizes the state
    store on the first start (later restarts keep the checkpoint's layout); by
    default the session's shuffle partition count is used.  Returns the
    ``StreamingQuery``."""
    create_keyed_table(spark, sink, COUNT_SCHEMA, ["movie_id"])
    stream = (spark.readStream.schema(RATING_SCHEMA)
              .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source))
    counts = stream.groupBy("movie_id").agg(
        F.count("rating").alias("num_ratings"), F.sum("rating").alias("total_rating"))

    def publish(changed: DataFrame, epoch_id: int) -> None:
        upsert(spark, sink, changed)

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if not state_partitions:
        return writer.start()
    # The query takes a copy of the session's settings when it starts.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def run_rating_counts(spark: SparkSession, source: str, checkpoint: str,
                      sink: str = "movie_rating_counts", files_per_batch: int = 2,
                      state_partitions: int | None = None) -> DataFrame:
    """Process every rating file present now and return the published counts."""
    query = rating_counts_stream(spark, source, checkpoint, sink, files_per_batch,
                                 state_partitions=state_partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.table(sink)
