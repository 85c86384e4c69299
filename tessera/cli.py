"""Run a job as a standalone batch application.

    spark-submit tessera/cli.py <job> <input_dir> [--output PATH] [--format FMT]
    python -m tessera.cli <job> <input_dir> [--output PATH] [--format FMT]

``input_dir`` is a folder holding the job's tables as ``<table>.parquet``.
Without ``--output`` the result is printed (report lines for the temperature
jobs); with it the result is written as Parquet, CSV, JSON or text.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

def jobs() -> dict:
    """Job name -> function of (spark, input_dir)."""
    from tessera.plans import (books, documents, features, friends, generation, heroes, prices,
                               purchases, ratings, transfers, weather)
    return {
        "rating_leaderboard": ratings.rating_leaderboard_job,
        "movie_first_rating_stats": ratings.movie_first_rating_stats_job,
        "user_rating_ranks": ratings.user_rating_ranks_job,
        "trailing_month_movie_rating": ratings.trailing_month_movie_rating_job,
        "movie_genre_ratings": ratings.movie_genre_ratings_job,
        "upsert_ratings": ratings.upsert_ratings_job,
        "dedupe_ratings": ratings.dedupe_ratings_job,
        "average_friends_by_age": friends.average_friends_by_age_job,
        "station_min_temperature": weather.station_min_temperature_job,
        "station_max_temperature": weather.station_max_temperature_job,
        "station_yearly_extremes": weather.station_yearly_extremes_job,
        "cumulative_precipitation": weather.cumulative_precipitation_job,
        "word_frequencies": books.word_frequencies_job,
        "word_count_ascii": books.word_count_ascii_job,
        "customer_spend": purchases.customer_spend_job,
        "top_spenders": purchases.top_spenders_job,
        "hero_degrees": heroes.hero_degrees_job,
        "most_connected_hero": heroes.most_connected_hero_job,
        "feature_index_histogram": features.feature_index_histogram_job,
        "load_prices": prices.load_prices_job,
        "monthly_price_summary": prices.monthly_price_summary_job,
        "parse_json_documents": documents.parse_json_documents_job,
        "table_row_counts": transfers.table_row_counts,
        "table_statistics": transfers.table_statistics,
        "generate_employees": generation.generate_employees_job,
        "monthly_rating_trend": ratings.monthly_rating_trend_job,
        "rating_streaks": ratings.rating_streaks_job,
        "release_year_ratings": ratings.release_year_ratings_job,
        "station_coverage_by_year": weather.station_coverage_by_year_job,
        "customer_item_affinity": purchases.customer_item_affinity_job,
        "hero_link_pairs": heroes.hero_link_pairs_job,
    }


REPORT_JOBS = {"station_min_temperature", "station_max_temperature"}


def run(spark, job: str, input_dir: str, output: str | None = None, fmt: str = "parquet",
        rows: int = 50) -> list[str]:
    """Run one job; write its result to ``output``, or return its first ``rows``
    rows as tab-separated lines (report lines for the temperature jobs)."""
    result = jobs()[job](spark, input_dir)
    if job in REPORT_JOBS and (fmt == "text" or not output):
        result = result.select("report")
    if output:
        writer = result.write.mode("overwrite")
        if fmt == "text":
            writer.text(output)
        elif fmt == "csv":
            writer.option("header", "true").option("escape", '"').csv(output)
        else:
            getattr(writer, fmt)(output)
        return []
    return ["\t".join("" if v is None else str(v) for v in row)
            for row in result.limit(rows).toLocalIterator()]


def main(argv: list[str] | None = None) -> int:
    """Command-line entry point: parse arguments, run the job, print or write."""
    parser = argparse.ArgumentParser(description="Run a tessera job on a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("input_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "text"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    parser.add_argument("--shared-dir", help="folder for keyed tables and intermediate data; "
                        "give the same one again to go on with stored tables")
    args = parser.parse_args(argv)

    from tessera.session import build_session

    shared = {"spark.checkpoint.dir": args.shared_dir} if args.shared_dir else {}
    spark = build_session(app_name=f"tessera-{args.job}", conf=shared)
    try:
        for line in run(spark, args.job, args.input_dir, args.output, args.format, args.rows):
            print(line)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
