"""Struct, array, map and JSON helpers on small nested rows built here."""

import pytest
from pyspark.sql import types as T
from tessera.sources.local import from_local


def test_from_local_builds_tables(spark):
    import pandas as pd
    assert from_local(spark, [(1, "a")], "k int, v string").count() == 1
    assert from_local(spark, pd.DataFrame({"k": [1, 2]})).count() == 2
