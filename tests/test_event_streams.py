"""The files that the event streams write.  All events are made up."""

import json

import pytest

from tidewater.streaming import jobs


@pytest.mark.parametrize("stream", [jobs.ingest_event_files, jobs.dedup_event_stream])
def test_event_files_are_densely_compressed(spark, tmp_path, stream):
    landing, table = tmp_path / "landing", tmp_path / "table"
    landing.mkdir()
    for number in range(2):
        events = [{"event_id": f"e{i}", "device_id": "d", "event_ts": "2024-01-01T00:00:00Z"} for i in range(number, number + 3)]
        (landing / f"{number}.json").write_text("\n".join(map(json.dumps, events)))
    found = stream(spark, str(landing), str(table), str(tmp_path / "state"), max_files=1)
    assert {r["event_id"] for r in found.collect()} == {"e0", "e1", "e2", "e3"}
    written = [f.name for f in table.rglob("part-*.parquet")]
    assert written and all(".zstd." in name for name in written)
