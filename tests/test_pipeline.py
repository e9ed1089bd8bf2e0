"""The batch pipeline: re-run row counts, restart after a stop, and one load per landed file."""

from __future__ import annotations

from callsift.plans import pipeline as P
from callsift.plans.models import LoggedModel
from callsift.sources.landing import ingest_landed_csv


def _inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    landed = spark.read.parquet(f"{folder}/landed_files.parquet")
    model = LoggedModel(spark.read.parquet(f"{folder}/model_answers.parquet"))
    return landed, model


def test_reprocess_all_multiplies_rows_like_the_original(spark, data_dir, tmp_path):
    landed, model = _inputs(spark, data_dir)
    counts = {(r["runs"], r["table_name"]): r["rows"]
              for r in P.rerun_counts(spark, landed, model, str(tmp_path / "wh"), runs=3).collect()}
    n = counts[(1, "raw")]
    f = counts[(1, "final")]
    assert n > 0
    for k in (1, 2, 3):
        assert counts[(k, "raw")] == k * n
        assert counts[(k, "labelled")] == n * k * (k + 1) // 2
        assert counts[(k, "final")] == f * k * (k + 1) * (k + 2) // 6


def test_default_reruns_enrich_only_their_own_batch(spark, data_dir, tmp_path):
    landed, model = _inputs(spark, data_dir)
    counts = {(r["runs"], r["table_name"]): r["rows"]
              for r in P.rerun_counts(spark, landed, model, str(tmp_path / "wh"), runs=2,
                                      reprocess_all=False).collect()}
    for stage in ("raw", "labelled", "final"):
        assert counts[(2, stage)] == 2 * counts[(1, stage)]


def test_restart_after_stop_loads_each_record_once(spark, data_dir, tmp_path):
    landed, model = _inputs(spark, data_dir)
    root = str(tmp_path / "wh")
    assert P.load_data(spark, landed, model, root, run_id="r1", until="labelled")[0] is None
    final, report = P.load_data(spark, landed, model, root, run_id="r1")
    expected = ingest_landed_csv(landed).count()
    assert report.rows["raw"] == expected
    assert report.rows["labelled"] == expected
    assert final.count() == expected - report.refused_rows
    wh = P.Warehouse(spark, root)
    assert wh.counts() == report.rows
