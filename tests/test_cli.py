"""The command line: list the jobs and run one into a new folder."""

import pytest

from fleetlens.__main__ import jobs, main
from fleetlens.workspace import run_folder


def test_every_job_is_listed_with_a_description():
    found = jobs()
    assert {"maintenance_candidates", "ingest_readings", "duplicate_deliveries"} <= set(found)
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, data_root):
    out = f"{run_folder(spark, 'cli')}/alerts_by_type"
    main(["run", "alerts_by_type", "--data", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(Exception):
        main(["run", "alerts_by_type", "--data", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 3
