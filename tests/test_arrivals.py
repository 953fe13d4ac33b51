"""Tests that each landing file is parsed only once. All responses are synthetic test data."""

import json
from matchcast.sources.arrivals import PendingFiles
from matchcast.sources.json_lines import RANK_FEED
from tests.worlds import make_rank_response


def append_json_lines(path, *responses):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a") as file:
        file.writelines(f"{json.dumps(response)}\n" for response in responses)


def test_only_new_and_changed_files_are_read(spark, tmp_path):
    def get_pending_files():
        return PendingFiles(
            spark, RANK_FEED, str(tmp_path / "landing"), str(tmp_path / "ledger")
        )

    def read_fetch_ids(files):
        return sorted(row.fetch_id for row in files.lines().collect())

    assert read_fetch_ids(get_pending_files()) == []
    feed_dir = tmp_path / "landing" / "rank"
    for fetch_id, name in enumerate(["plain", "a b%20[1]{c}*.jsonl", "_unfinished"]):
        append_json_lines(feed_dir / name, make_rank_response(fetch_id, 1, "a"))
    first_batch = get_pending_files()
    append_json_lines(feed_dir / "meanwhile", make_rank_response(3, 1, "a"))
    assert read_fetch_ids(first_batch) == [0, 1]
    first_batch.finish()
    append_json_lines(feed_dir / "plain", make_rank_response(4, 1, "a"))
    assert read_fetch_ids(get_pending_files()) == [0, 3, 4]
