"""Frames of large blobs leave a Python step in batches of bounded size."""

import pyarrow as pa

from tidemark.operators import protobuf as pb


def test_frames_of_a_batch_come_in_small_batches():
    frames = [bytes([3]) + b"abc"] * (pb.BATCH_ROWS + 5)  # made up for the test
    blobs = pa.RecordBatch.from_pydict({"id": [7, 8, 9], "data": [b"".join(frames), None, b"\x01x\x05cut"]})
    schema = pa.schema([("id", pa.int64()), ("frame_no", pa.int32()), ("frame", pa.binary()), ("complete", pa.bool_())])
    out = list(pb.frame_batches(blobs, "data", ["id"], schema))
    assert [b.num_rows for b in out] == [pb.BATCH_ROWS, 7]
    rows = pa.Table.from_batches(out).to_pylist()
    assert [r["frame_no"] for r in rows[:-2]] == list(range(len(frames)))
    assert [tuple(r.values()) for r in rows[-2:]] == [(9, 0, b"x", True), (9, 1, b"\x05cut", False)]
