"""Tests for search unit selection."""

import pytest

from jobloom.operators.countries import normalize_countries
from jobloom.operators.units import Selection, filter_slice
from tests.support.samples import job, table


@pytest.fixture
def catalogue(spark):
    jobs = [job("Tool Maker", "tool smith"), job("Tester")]
    taxonomy = [(1, "Data", None, [job("Miner")]), (0, "Software Tools", None, jobs)]
    countries = [
        ("Germany", "DE", 1),
        ("Canada", "CA", 2),
        ("Peru", "PE", None),
        ("Egypt", "EG", 0),
    ]
    return table(spark, "taxonomy", taxonomy), table(spark, "countries", countries)


def unit_ids(units_df):
    return [row.unit_id for row in units_df.orderBy("unit_idx").collect()]


def test_units_are_cross_join_of_jobs_and_countries_excluding_aliases(catalogue):
    jobs = ["Software Tools|Tool Maker", "Software Tools|Tester", "Data|Miner"]
    expected = [
        f"{country}|{role}"
        for role in jobs
        for country in ("Egypt", "Germany", "Canada")
    ]
    assert unit_ids(Selection().units(*catalogue)) == expected
    assert Selection(full_countries=True).units(*catalogue).count() == 12


def test_slices_are_disjoint_and_complete(catalogue):
    all_unit_ids = unit_ids(Selection().units(*catalogue))
    for device_no in range(1, 5):
        slice_df = Selection(device_no=device_no, device_count=4).units(*catalogue)
        assert unit_ids(slice_df) == all_unit_ids[device_no - 1 :: 4]


def test_filters_match_full_names_unless_substring_is_enabled(catalogue):
    assert unit_ids(Selection(" PERU,", "data, Software").units(*catalogue)) == [
        "Peru|Data|Miner"
    ]
    assert Selection(categories=",").units(*catalogue).isEmpty()
    assert (
        filter_slice(
            Selection().units(*catalogue), "an", "soft", substring=True
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    "flags",
    [
        {"device_no": 1},
        {"device_count": 2},
        {"device_no": 0, "device_count": 2},
        {"device_no": 3, "device_count": 2},
        {"device_no": 1, "device_count": 2, "countries": "Peru"},
        {"countries": "Peru, USA"},
    ],
)
def test_rejects_invalid_selections(catalogue, flags):
    with pytest.raises(ValueError):
        Selection(**flags).units(*catalogue)


@pytest.mark.parametrize("name", ["DE", "", None])
def test_strict_normalization_raises_on_blank_or_unknown_country(
    spark, catalogue, name
):
    def normalize(*country_names):
        postings_df = table(
            spark, "job_postings", [{"country": value} for value in country_names]
        )
        return normalize_countries(postings_df, catalogue[1], strict=True)

    assert normalize(" germany").first().country == "Germany"
    with pytest.raises(Exception, match="Blank or unknown country"):
        normalize("Peru", name).count()
