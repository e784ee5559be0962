"""Tests for load windows, file names and dataset selection."""

from datetime import date

import pytest

from spillwatt.errors import UnknownDatasetError
from spillwatt.sources.datasets import (
    CAPACITY_FACTOR,
    GENERATION,
    WIND,
    list_trailing_months,
)
from spillwatt.warehouse.landing import LoadOptions


def test_window_crosses_year_boundary_in_descending_order():
    assert list_trailing_months("2026-02", 4) == [
        "2026-02",
        "2026-01",
        "2025-12",
        "2025-11",
    ]


def test_window_can_be_empty_and_end_defaults_to_current_month():
    assert (
        list_trailing_months("2026-02", 0) == list_trailing_months("2026-02", -1) == []
    )
    assert list_trailing_months(None, 1) == [f"{date.today():%Y-%m}"]


def test_file_names():
    assert WIND.file_name("2026-03") == "RESTRICAO_COFF_EOLICA_2026_03.csv"
    assert GENERATION.file_name("2025-12") == "GERACAO_USINA-2_2025_12.csv"
    assert CAPACITY_FACTOR.file_name("2025") == "FATOR_CAPACIDADE_2025.csv"


def test_annual_dataset_is_requested_once_per_year():
    options = LoadOptions(
        [CAPACITY_FACTOR.name, CAPACITY_FACTOR], months=12, end="2026-03"
    )
    assert options.wanted() == [(CAPACITY_FACTOR, "2026"), (CAPACITY_FACTOR, "2025")]


def test_invalid_options_fail_fast():
    with pytest.raises(UnknownDatasetError, match="ons.tides"):
        LoadOptions([WIND.name, "ons.tides"])
    with pytest.raises(ValueError):
        LoadOptions(end="2026-13")
