"""Continuous price load: delivered price files arrive in a folder and every
micro-batch is upserted into the keyed price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.prices import (PRICE_COLUMNS, PRICE_KEY, PRICE_PARTITIONS, PRICE_TABLE_SCHEMA,
                                  QUARANTINE_KEY, QUARANTINE_SCHEMA, WITHIN_BATCH_ORDER,
                                  loadable_rows, quarantined_rows)
from tessera.sources.catalog import create_keyed_table, upsert

QUOTE_SCHEMA = ("batch_id bigint, ticker string, trade_date string, open string, high string, "
                "low string, close string, volume string, adj_close string")


def quote_stream_upsert(spark: SparkSession, source: str, checkpoint: str,
                        table: str = "stock_prices", quarantine: str = "stock_prices_quarantine",
                        files_per_batch: int = 16, available_now: bool = True):
    """Start the continuous load of delivered price files in ``source``.

    Each micro-batch holds whole files.  It is upserted with the rules of the
    batch price load (key ticker, trade_date, open; the largest batch_id wins, then
    the greatest values, so replays are harmless), and rows with an unparsable date go
    to the quarantine table.  New tables only take in the rows of each micro-batch; a
    table that the batch load created has the trade years rewritten that are touched.  The checkpoint records which files are done, so a
    restart resumes at the first unfinished file; a micro-batch that is run again
    after a failure changes nothing.  With ``available_now`` the query processes
    every file present and stops; returns the ``StreamingQuery``."""
    create_keyed_table(spark, table, PRICE_TABLE_SCHEMA, PRICE_KEY, partition_by=PRICE_PARTITIONS,
                       latest_by=["batch_id", *WITHIN_BATCH_ORDER])
    create_keyed_table(spark, quarantine, QUARANTINE_SCHEMA, QUARANTINE_KEY, latest_by=[])
    stream = (spark.readStream.schema(QUOTE_SCHEMA)
              .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert(spark, table, loadable_rows(batch), WITHIN_BATCH_ORDER, version_col="batch_id")
            bad = quarantined_rows(batch)
            if not bad.isEmpty():
                upsert(spark, quarantine, bad)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_quote_stream(spark: SparkSession, source: str, checkpoint: str,
                     table: str = "stock_prices", quarantine: str = "stock_prices_quarantine",
                     files_per_batch: int = 16) -> DataFrame:
    """Process every delivered file present now and return the keyed table."""
    query = quote_stream_upsert(spark, source, checkpoint, table, quarantine, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.table(table).select(*PRICE_COLUMNS)
