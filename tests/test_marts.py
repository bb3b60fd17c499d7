"""Mart jobs against independent DuckDB SQL."""

import os

import pytest

from firmlake import jobs
from firmlake.plans.warehouse import Warehouse


def test_tables_derive_from_written_shared_ones(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001")).write_shared()
    for name in ("company_dimension", "tax_revisions", "sector_region_quarter", "tax_vs_annual_report", "sector_fundamentals_year"):
        assert not [f for f in getattr(w, name).inputFiles() if "_rows.parquet" in f]
