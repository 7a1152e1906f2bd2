"""The command-line runner lists the jobs and runs one into a new folder."""

import os

from parcelkit.__main__ import jobs, main


def test_lists_public_jobs_only():
    names = jobs()
    assert "shipment_master_build" in names and "web_user_segmentation" in names
    assert not [n for n in names if n.startswith("_")]


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "frequency")
    assert main(["order_frequency_12m", sf0001, "--as-of", "2024-06-30 00:00:00", "--out", out]) == 0
    (row,) = spark.read.parquet(out).collect()
    assert row.total_orders >= row.unique_customers >= 0
