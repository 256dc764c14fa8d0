"""Ledger, late arrivals and correction merges on small made-up deliveries."""

import datetime as dt
import uuid

import pytest

from rows import deliveries
from tallyhouse.operators.cleaning import checked_lines
from tallyhouse.sources.kept import keep, kept, kept_name

RUNS_SCHEMA = ("run_id long, file_name string, attempt int, status string, started_at timestamp_ntz, "
               "finished_at timestamp_ntz, error string")


def _t(day, hour=0):
    return dt.datetime(2019, 2, day, hour)


def test_the_newest_kept_result_counts(spark):
    name = kept_name("thing", "/data/" + uuid.uuid4().hex)
    assert kept(spark, name) is None
    keep(spark, name, "/first")
    keep(spark, name, "/second")
    assert kept(spark, name) == "/second"
