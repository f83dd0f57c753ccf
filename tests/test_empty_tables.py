"""Test that every query runs on empty tables and returns no rows unless it has a fixed row count."""

from concurrent.futures import ThreadPoolExecutor

from tallymill.cli import discover_queries
from tallymill.sources.tables import SCHEMAS
from tests.awkward_tables import RowGenerator, write_table

FIXED_ROW_COUNTS = {
    "approx_shingle_count": 5,
    "column_extents": 4,
    "column_moments": 4,
    "lsh_band_tuning": 5,
    "meter_correlations": 6,
    "meter_delivery_drift": 4,
    "meter_intensity_regression": 1,
    "meter_missing_value_audit": 9,
    "meter_profile_job": 4,
    "meter_report_run": 4,
    "news_report_run": 1,
}


def test_queries_handle_empty_tables(spark, tmp_path):
    for name in SCHEMAS:
        write_table(
            tmp_path,
            name,
            RowGenerator(1).hash_params() if name == "hash_params" else [],
        )

    def count_rows(query):
        return len(query(spark, str(tmp_path)).collect())

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            name: pool.submit(count_rows, query)
            for name, query in discover_queries().items()
        }
    failures = {
        name: str(future.exception())[:300]
        for name, future in futures.items()
        if future.exception()
    }
    assert not failures, "\n".join(map(str, failures.items()))
    assert {
        name: future.result() for name, future in futures.items() if future.result()
    } == FIXED_ROW_COUNTS
