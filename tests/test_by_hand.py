"""Tests against hand-calculated values and column types for a small synthetic dataset."""

from decimal import Decimal as D

import numpy as np
import pytest

from gridhouse.cleaning.jobs import clean_pit_stops, clean_unlisted_dataset
from gridhouse.plans import extracts
from tests import archives
from tests.archives import result

WINNER = dict(raceid=1, driverid=1, constructorid=1)
RETIRED = dict(raceid=1, driverid=2, constructorid=2)


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    """Write a raw archive with results for three drivers.

    Driver 1 wins and also finishes fourth in a shared car, driver 2 retires, and driver 3 wins
    a year later.
    """
    archive = archives.make_minimal_archive(
        results=[
            result(1, grid="2", position="1", points="9.5"),
            result(2, grid="3", position="4", points="3"),
            result(3, **RETIRED, grid="0", position="\\N", points=None),
            result(4, raceid=2, driverid=3, constructorid=3, grid="0"),
        ],
        qualifying=[
            dict(WINNER, qualifyid=1, position="1", q1="1:21.5", q2="1:20.25"),
            dict(RETIRED, qualifyid=2, position="20"),
        ],
        pit_stops=[
            dict(WINNER, stop=1, lap=9, duration="20.001"),
            dict(WINNER, stop=2, lap=30, duration="21"),
            dict(WINNER, stop=3, lap=40),
        ],
    )
    return archives.write(tmp_path_factory.mktemp("season"), archive)


def types(df) -> str:
    return " ".join(dtype for _, dtype in df.dtypes)


def test_duration_parsing_preserves_fractional_precision(spark, tmp_path):
    stops = [dict(WINNER, stop=1, lap=1, duration="0.00000083333334:0")]
    raw_dir = archives.write(tmp_path, archives.make_minimal_archive(pit_stops=stops))
    assert (
        clean_pit_stops(spark, raw_dir).first().pit_duration_s == 0.00000083333334 * 60
    )
    assert extracts.pit_aggregates(spark, raw_dir).first().min_stop_s == D("0.0001")


def test_unlisted_dataset_treats_third_party_markers_as_null_unless_padded(
    spark, tmp_path
):
    cases = {"NA": None, "#N/A N/A": None, " NA ": "NA", "Nan": "Nan", " \\N": None}
    rows = [dict(resultid=n, time=text) for n, text in enumerate(cases)]
    cleaned_df = clean_unlisted_dataset(
        spark, archives.write(tmp_path, {"sprint_results": rows})
    )
    assert [row.time for row in cleaned_df.orderBy("resultid").collect()] == list(
        cases.values()
    )
