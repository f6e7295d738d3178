"""Test shortlists for budget-constrained searches against a brute-force search of all offers."""

import math
import random

import pytest

from shelflake.advice.full_advice import advise
from tests.support.compare import collect_rows
from tests.support.tables import (
    INPUT_SCHEMAS,
    make_df,
    make_listing,
    offer,
    make_request,
    make_silver_df,
)
from tests.support.usage import measure_shuffle_bytes

VOCABULARY = [f"w{i}" for i in range(12)]


def test_advise_does_not_shuffle_all_search_matches(spark):
    rng = random.Random(4)
    listings = [
        make_listing(
            title=" ".join([*VOCABULARY, f"m{price}"]), price_after_discount=str(price)
        )
        for price in range(1, 501)
    ]
    requests = [
        make_request(i, keywords=" ".join(rng.sample(VOCABULARY, 5)))
        for i in range(300)
    ]
    silver_df = make_silver_df(spark, listings)
    requests_df = make_df(spark, INPUT_SCHEMAS["shopper_requests"], requests)

    def run_and_check_advice():
        assert [
            row["price"] - row["place"]
            for row in collect_rows(advise(silver_df, requests_df))
        ] == [0] * 900

    assert measure_shuffle_bytes(spark, run_and_check_advice) < 1_000_000
