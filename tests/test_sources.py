"""Raw trace files read from a folder, CSV round trips, exports and versioned publishing."""

import datetime as dt
import os
import tempfile

import pytest
from tidemark.sources import traces

HEADER = "Timestamp [ms];\tCPU cores;\tc;\tc;\tc;\tc;\tc;\tc;\tc;\tc;\tc"
GOOD = "1376314846;\t4;\t10000;\t100;\t1;\t100;\t50;\t1;\t2;\t3;\t4"


@pytest.fixture()
def trace_root():
    root = tempfile.mkdtemp(prefix="traces-")
    files = {
        "fastStorage/2013-8/1.csv": HEADER + "\n" + GOOD + "\n",
        "Rnd/2013-8/a b+c.csv": GOOD + "\r\n\n" + GOOD,
        "fastStorage/2013-8/notes.txt": GOOD + "\n",
        "misc/deep/x.csv": GOOD + "\n",
    }
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)
    return root


def test_rerun_after_stop_equals_one_clean_ingest(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    from tidemark.plans import jobs

    cols = ["line_id", "vm_id", "datetime", "month", "disk_write_kbps"]
    got = sorted(tuple(r) for r in jobs.ingest_rerun_after_stop(spark, base).select(*cols).collect())
    want = sorted(tuple(r) for r in jobs.trace_ingest(spark, base).select(*cols).collect())
    assert got == want
