"""The refresh chain stops at failed checks, or only reports them, and never repeats a finished stage."""

from __future__ import annotations

from patronage.plans import pipeline

NAMES = ["prepare", "validate", "features", "train", "segment", "score", "monitor", "dashboard"]


def test_chain_stops_reports_and_resumes(spark, small_dir, monkeypatch):
    stopped = pipeline.refresh(spark, small_dir).collect()
    assert [r["stage"] for r in stopped] == NAMES
    # The small tables hold too few customers, so validation fails.
    assert [r["status"] for r in stopped] == ["done", "failed"] + ["not run"] * 6
    assert stopped[1]["row_count"] == 19 and stopped[2]["row_count"] is None
    whole = pipeline.end_to_end_refresh(spark, small_dir).collect()
    assert [r["status"] for r in whole] == ["done", "failed"] + ["done"] * 6
    assert whole[:2] == stopped[:2] and all(r["row_count"] > 0 for r in whole)

    def never(*_):
        raise AssertionError("a finished stage ran again")

    monkeypatch.setattr(pipeline, "STAGES", [(name, never) for name in NAMES])
    assert pipeline.end_to_end_refresh(spark, small_dir).collect() == whole
