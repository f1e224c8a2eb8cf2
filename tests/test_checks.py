"""Map classes, captions and GeoJSON on made-up cells; the self-checks, lookups and streams on stored tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from hexgrowth.operators import audit
from hexgrowth.plans import queries as q
from hexgrowth.sources.tables import table_path
from hexgrowth.streaming import jobs


def test_self_checks_find_nothing(spark, odd_tables):
    for r in q.tag_agreement_query(spark, odd_tables).collect():
        assert r.disagreements == 0 and r.tagged == r.searched > 0
    for r in q.cell_centre_check_query(spark, odd_tables).collect():
        assert r.mismatches == 0 and r.cells > 0
    for r in q.cell_id_round_trip_query(spark, odd_tables).collect():
        assert r.mismatched == 0 and r.decoded + r.undecodable == r.ids > 0
    joined = q.joined_addresses(spark, odd_tables).count()
    balance = q.count_conservation_query(spark, odd_tables).collect()
    assert len(balance) == 10 and all(r.balanced and r.joined == joined == r.counted + r.untagged for r in balance)
    assert all(r.null_keys == r.duplicate_keys == r.null_counts == 0 for r in q.audit_cells_query(spark, odd_tables).collect())


def test_address_input_counts(spark):
    detail = [("A", "2010"), ("A", "2010"), ("A", "2011"), ("B", None), ("B ", "2010"), (None, None), (None, None)]
    principals = [("A", -33.7, 150.8), ("A", -33.8, 150.8), ("B", None, None), ("C", -33.7, 150.8), (None, 0.0, None)]
    detail = spark.createDataFrame(detail, "address_detail_pid string, date_created string")
    principals = spark.createDataFrame(principals, "gnaf_pid string, latitude double, longitude double")
    assert {r.check: r.value for r in audit.validate_address_inputs(detail, principals).collect()} == {
        "detail_rows": 7,
        "detail_repeated_rows": 2,
        "detail_conflicting_ids": 1,
        "detail_null_date_created": 3,
        "principals_rows": 5,
        "principals_repeated_pids": 1,
        "principals_invalid_points": 2,
        "unmatched_detail_rows": 3,
        "unmatched_principals_rows": 2,
        "joined_rows": 7,
    }
    none = audit.validate_address_inputs(detail.where("false"), principals.where("false")).collect()
    assert len(none) == 10 and all(r.value == 0 for r in none)


def test_stream_over_several_files_and_a_restart(spark, odd_tables, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name, files in (("address_detail", 3), ("address_principals", 1)):
        spark.read.parquet(table_path(odd_tables, name)).repartition(files).write.parquet(f"{tables}/{name}.parquet")
    columns = [*jobs.TAG_COLUMNS, "hex_pid_0_3"]
    expected = q.tag_addresses_query(spark, tables)
    columns = [c for c in columns if c in expected.columns]
    for _ in range(2):  # the second run finds nothing new
        found = jobs.stream_tag_addresses(spark, tables, out, batch_bytes=1)
        assert found.count() == expected.count() > 0
        assert found.select(columns).exceptAll(expected.select(columns)).isEmpty()
    batches = spark.read.text(f"{out}/checkpoint/commits").select(F.input_file_name()).distinct().count()
    assert batches == 3
