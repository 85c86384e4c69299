"""Jobs that SQL cannot state, checked against plain Python over the same table
rows (brute force) or against the tolerances their definitions allow."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from tessera.plans import books, friends, generation, ratings
from tests.support import data_root


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.01")


def table(data, name):
    return pq.read_table(os.path.join(data, f"{name}.parquet")).to_pylist()


def documents_of(payload):
    """Brute-force reading of one payload: its objects, or none when invalid."""
    if payload is None:
        return []
    try:
        value = json.loads(payload)
    except ValueError:
        return []
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list):
        return [v for v in value if isinstance(v, dict)]
    return []


def test_profiles_to_json_matches_python(spark, data):
    want = []
    for rec in table(data, "friend_profiles"):
        obj = {k: rec[k] for k in ("person_id", "name", "age", "num_friends") if rec[k] is not None}
        want.append((rec["person_id"], json.dumps(obj, separators=(",", ":"), ensure_ascii=False)))
    got = [tuple(r) for r in friends.profiles_to_json_job(spark, data).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_sample_keeps_whole_users_within_tolerance(spark, data):
    rows = table(data, "ratings_log")
    users = {r["user_id"] for r in rows}
    sampled = ratings.sample_ratings_job(spark, data).collect()
    kept = {r.user_id for r in sampled}
    assert len(sampled) == sum(1 for r in rows if r["user_id"] in kept)
    f, n = 0.1, len(users)
    assert abs(len(kept) / n - f) <= 3 * math.sqrt(f * (1 - f) / n) + 0.001


def test_split_is_complete_and_within_tolerance(spark, data):
    parts = books.split_book_lines_job(spark, data).collect()
    ids = [r["line_id"] for r in table(data, "book_lines")]
    assert sorted(r.line_id for r in parts) == sorted(ids)
    n = len(ids)
    for i, w in enumerate((0.8, 0.2)):
        share = sum(1 for r in parts if r.split == i) / n
        assert abs(share - w) <= 3 * math.sqrt(w * (1 - w) / n) + 0.001


def test_generated_tables_have_the_right_sizes(spark, data):
    n_people = len(table(data, "friend_profiles"))
    assert generation.generate_employees_job(spark, data).count() == n_people
    assert generation.generate_departments_job(spark, data).count() == n_people
    n_customers = len({r["cust_id"] for r in table(data, "purchases")})
    assert generation.generate_customers_job(spark, data).count() == n_customers
    cols = generation.generate_random_columns_job(spark, data)
    assert cols.count() == len(table(data, "ratings_log"))
