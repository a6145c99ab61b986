"""Incremental jobs: keep the item table and dashboard totals current as log files arrive."""
