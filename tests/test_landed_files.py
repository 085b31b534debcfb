"""Landed files: delivered frames come back through the file readers, also after a restart."""

import json

from nextblock.sources import files, landed

FRAMES_SCHEMA = "frame_id bigint, conn_id bigint, received_at timestamp_ntz, text string"


def _delta(sequence):
    """A frame made up for the test."""
    return json.dumps({"projected-block-transactions": {"index": 0, "sequence": sequence, "delta": {
        "added": [[f"tx{sequence}", 100, 50, 1000, 2.0, 0, 1770000000]], "changed": [], "removed": []}}})


def test_lines_of_a_split_file_keep_their_bytes_and_order(spark, tmp_path):
    folder = tmp_path / "stream" / "2026" / "02"
    folder.mkdir(parents=True)
    expected = [b"", b"\xff\xfe", "é\r".encode(), *(b"%d" % i * (i % 7) for i in range(3000)), b"last"]
    (folder / "a.ndjson").write_bytes(b"\n".join(expected))
    (folder / "b.ndjson").write_bytes(b"one\n\n")
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        read = files.read_landed_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 5
        rows = sorted((r.source_file, r.line_no, bytes(r.line)) for r in read.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r[2] for r in rows if r[0] == "stream/2026/02/a.ndjson"] == expected
    assert [r[2] for r in rows if r[0] == "stream/2026/02/b.ndjson"] == [b"one", b""]
    assert len({r[:2] for r in rows}) == len(rows)


def test_block_files_are_read_whole(spark, tmp_path):
    folder = tmp_path / "batch" / "block_date=2026-02-02"
    folder.mkdir(parents=True)
    (folder / "blocks_000000.json").write_text('[{"id": "b", "height": 2},\n {"id": "a", "height": 1}]')
    rows = landed.load_blocks(files.read_block_files(spark, str(tmp_path))).collect()
    assert {(r.source_file, r.id, r.height) for r in rows} == {
        ("batch/block_date=2026-02-02/blocks_000000.json", "b", 2), ("batch/block_date=2026-02-02/blocks_000000.json", "a", 1)}
