"""Store writers with recording clients.  The clients are made up for the test: they append what
they are sent to files, so the test can read back what every partition wrote."""

import glob
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from eventide.plans import stores
from eventide.sources.sinks import index_documents, merge_statement, upsert_rows, write_hash


class RecordingConnection:
    """A DB-API-shaped connection that records statements to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.commits = 0

    def cursor(self):
        return self

    def executemany(self, sql, rows):
        with open(self.path, "a") as f:
            f.write(json.dumps({"sql": sql, "rows": rows}) + "\n")

    def commit(self):
        self.commits += 1

    def close(self):
        pass


class RecordingHash:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.ops = []

    def pipeline(self, transaction=False):
        return self

    def hset(self, name, field, value):
        self.ops.append([name, field, value])

    def execute(self):
        with open(self.path, "a") as f:
            f.write(json.dumps(self.ops) + "\n")
        self.ops = []

    def bulk(self, operations):
        with open(self.path, "a") as f:
            f.write(json.dumps(operations) + "\n")


def _records(folder):
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path) as f:
            for line in f:
                yield json.loads(line)


def test_merge_statements():
    assert merge_statement("t", ["k"], ["v"], "mysql") == "INSERT INTO t (k, v) VALUES (%s, %s) ON DUPLICATE KEY UPDATE v = VALUES(v)"
    assert merge_statement("t", ["k"], ["v"]).startswith("MERGE INTO t t USING (VALUES (?, ?)) AS s (k, v) ON t.k = s.k")


def test_upsert_writes_batches_of_latest_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="sink-test-")
    rows = stores.latest_temp_upsert(spark, sf001)
    upsert_rows(rows, lambda: RecordingConnection(folder), "sensor_latest", ["sensor_id"], ["temp"], batch_size=7)
    written = {}
    for rec in _records(folder):
        assert len(rec["rows"]) <= 7
        for k, v in rec["rows"]:
            assert k not in written
            written[k] = v
    assert written == {r.sensor_id: r.temp for r in rows.collect()}


def test_hash_and_documents(spark, sf001):
    folder = tempfile.mkdtemp(prefix="sink-test-")
    kv = stores.latest_temp_kv(spark, sf001)
    write_hash(kv, "sensor", "field", "value", lambda: RecordingHash(folder), batch_size=5)
    got = {f: v for batch in _records(folder) for name, f, v in batch if name == "sensor"}
    assert got == {r.field: r.value for r in kv.collect()}
    assert all("." in v for v in got.values())

    folder = tempfile.mkdtemp(prefix="sink-test-")
    docs = stores.reading_documents(spark, sf001).limit(50)
    bodies = docs.select("doc_id", F.to_json(F.struct("sensor_id", "temp")).alias("body"))
    index_documents(bodies, "readings", "doc_id", "body", lambda: RecordingHash(folder), batch_size=10)
    ids = [op["index"]["_id"] for batch in _records(folder) for op in batch if "index" in op]
    assert sorted(ids) == sorted(r.doc_id for r in docs.collect())
