"""Loading a folder: files are taken once, whatever stops in between, in batch and as a stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callsift.plans.folder_loads import FolderLoads, read_folder, start_folder_load
from callsift.plans.models import AnswerTable

from helpers import rows_of

HEAD = "datetime,audiofile,conversation,presigned_url_path,duration\n"


class Stops(AnswerTable):
    """Answers labels and then stops, as a lost model service would."""

    def answer_tasks(self, df, requests):
        raise ConnectionError("made up for the test")


@pytest.fixture
def answers(spark):
    rows = [("a.mp3", "label", "A: hi"), ("a.mp3", "details", '{"Issue": "glass"}'), ("a.mp3", "summary", "short"),
            ("b.mp3", "sentiment", "0.5")]
    return spark.createDataFrame(rows, "audiofile string, task string, answer string")


def _land(folder, name: str, text: str) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def _first_month(folder) -> None:
    _land(folder, "01/a.csv", HEAD + '2026-01-01,a.mp3,"hi\nthere",u,1\n2026-01-01,,,,\n')
    _land(folder, "01/bad.csv", HEAD + "14/01/2026,x.mp3,hi,u,1\n")
    _land(folder, "empty.csv", HEAD)
    _land(folder, "_tmp/half.csv", HEAD + "2026-01-0")


def _second_month(folder) -> None:
    _land(folder, "01/a.csv", HEAD + "2026-01-01,a.mp3,corrected,u,1\n")
    _land(folder, "02/copy.csv", HEAD + f"2026-02-01,{'n' * 101},long name,u,2\n2026-02-01,b.mp3,hello,u,2\n")


def _tables(loads: FolderLoads) -> dict:
    return {name: rows_of(loads.table(name).drop("details_status").withColumns(
        {"call_details": F.to_json("call_details")} if name == "final" else {})) for name in ("raw", "labelled", "final", "files")}


def test_stopped_runs_leave_nothing_behind_and_files_are_taken_once(spark, tmp_path, answers):
    folder, model = tmp_path / "landing", AnswerTable(answers)
    loads, plain = (FolderLoads(spark, str(tmp_path / name)) for name in ("stopped", "plain"))
    _first_month(folder)
    with pytest.raises(ConnectionError):
        loads.load(read_folder(spark, str(folder)), Stops(answers), "first try")
    assert loads.runs() == [] and loads.table("raw") is None
    for one, run in ((loads, "second try"), (plain, "january")):
        record = one.load(read_folder(spark, str(folder)), model, run)
        assert record.asDict() | {"run": 0, "attempt": 0} == {
            "run": 0, "attempt": 0, "files_present": 3, "files_loaded": 2, "files_rejected": 1, "files_skipped": 0,
            "raw_rows": 2, "labelled_rows": 2, "final_rows": 2, "nth": 0}
        assert one.load(read_folder(spark, str(folder)), model, run) == record

    _second_month(folder)
    with pytest.raises(ConnectionError):
        loads.load(read_folder(spark, str(folder)), Stops(answers), "february")
    for one in (loads, plain):
        record = one.load(read_folder(spark, str(folder)), model, "february")
        assert (record["files_present"], record["files_loaded"], record["files_skipped"]) == (4, 2, 2)
        assert (record["raw_rows"], record["final_rows"]) == (3, 2)
    assert _tables(loads) == _tables(plain)
    assert [r[2] for r in _tables(plain)["files"]].count("bad_date") == 1
    final = {(r["audio_file_name"], r["raw_conversation"]): r for r in plain.calls().collect()}
    assert set(final) == {("a.mp3", "hi\nthere"), (None, None), ("a.mp3", "corrected"), ("b.mp3", "hello")}
    assert final["b.mp3", "hello"]["call_sentiment"] == 0.5


def test_a_stream_gives_the_same_tables(spark, tmp_path, answers):
    folder, model = tmp_path / "landing", AnswerTable(answers)
    streamed, plain = (FolderLoads(spark, str(tmp_path / name)) for name in ("streamed", "plain"))
    for land in (_first_month, _second_month):
        land(folder)
        plain.load(read_folder(spark, str(folder)), model, land.__name__)
        start_folder_load(spark, str(folder), streamed, model, str(tmp_path / "checkpoint")).awaitTermination()
    assert _tables(streamed) == _tables(plain)
    assert len(streamed.runs()) == 2
