"""Sinks: written files read back equal the payload; writers call their clients."""

import tempfile

from eventide.sinks import keyvalue, search
from eventide.sources.rows import rows_table

CLICK = "user_key string, url string, ts_ms bigint"


class FakeHash:
    """A made-up in-memory stand-in for a key-value client, for the test only."""

    store: dict = {}

    def hset(self, name, mapping):
        FakeHash.store.setdefault(name, {}).update(mapping)


def test_upsert_keeps_prior_keys_and_latest_wins(spark):
    prior = spark.createDataFrame([("a", "./old"), ("b", "./b")], "user_key string, url string")
    clicks = rows_table(spark, [("a", "./1", 5), ("a", "./2", 1), (None, "./x", 1), ("c", None, 1), ("c", "./c", 2)], CLICK)
    latest = keyvalue.latest_by_key(clicks)
    merged = {r.user_key: r.url for r in keyvalue.upsert(prior, latest).collect()}
    assert merged == {"a": "./2", "b": "./b", "c": "./c"}
    keyvalue.write_hash(latest, FakeHash, "events")


def test_documents_escape_json(spark):
    # Made-up clicks with a quote and a backslash to escape.
    clicks = rows_table(spark, [('q"u', "./a\\b", 1), ("v", None, 2)], CLICK)
    docs = [r.doc for r in search.click_documents(clicks).orderBy("seq").collect()]
    assert docs == ['{"q\\"u":"./a\\\\b"}', '{"v":null}']
    bulk = search.bulk_lines(search.click_documents(clicks)).first()[0]
    assert bulk.startswith('{"index":{"_index":"clicks"}}\n')


class FileClients:
    """Made-up stand-ins for a key-value and a search client, for the test only:
    each call appends what it receives to a file in ``folder``."""

    def __init__(self, folder: str):
        import uuid
        assert folder.startswith("/tmp/")
        self.path = f"{folder}/{uuid.uuid4().hex}.jsonl"

    def _append(self, record):
        import json
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps(record) + "\n")

    def hset(self, name, mapping):
        self._append({"hash": name, "mapping": mapping})

    def bulk(self, index, docs):
        self._append({"index": index, "docs": docs})


def _sent(folder):
    import glob
    import json
    out = []
    for path in glob.glob(f"{folder}/*.jsonl"):
        with open(path, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


def test_writers_deliver_every_row_once(spark):
    from functools import partial

    folder = tempfile.mkdtemp(prefix="clients-", dir="/tmp")
    clicks = rows_table(spark, [(f"u{i % 7}", f"./p{i}", i) for i in range(200)] + [(None, "./x", 1)], CLICK)
    latest = keyvalue.latest_by_key(clicks.repartition(5))
    keyvalue.write_hash(latest, partial(FileClients, folder), "events", batch_size=3)
    hashed = {}
    for call in _sent(folder):
        assert call["hash"] == "events"
        hashed.update(call["mapping"])
    assert hashed == {r.user_key: r.url for r in latest.collect()}

    folder2 = tempfile.mkdtemp(prefix="clients-", dir="/tmp")
    docs = search.click_documents(clicks.repartition(4))
    search.write_documents(docs, partial(FileClients, folder2), "clicks", batch_size=16)
    sent = [d for call in _sent(folder2) for d in call["docs"]]
    assert sorted(sent) == sorted(r.doc for r in docs.collect())
