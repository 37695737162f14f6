"""The document service's log against a model that answers one request after another."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import documents, history
from reelhouse.session import Outputs
from tests.helpers import frame

# A namespace made up for these tests.
NS = "12345678-1234-5678-1234-567812345678"
T0 = dt.datetime(2026, 5, 1, 10, 0, 0)
UTC_T0 = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())


def signed(text):
    return str(uuid.uuid5(uuid.UUID(NS), text))


def model(requests, files):
    """Answers, grants and the library in the end."""
    library = {(owner, name): (visibility, content) for owner, name, visibility, content in files}
    answers, grants = {}, {}
    for seq, ts, action, owner, name, token, share, content, visibility, minutes in sorted(requests):
        now = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
        owned, key = (token or "").lower() == signed(owner), (owner, name)
        status, text, names = "OK", None, None
        if action != "read" and not owned:
            status = "FORBIDDEN"
        elif action in ("modify", "remove", "grant", "read") and key not in library:
            status = "NOT_FOUND"
        elif action == "read":
            head, _, signature = (share or "").strip().rpartition(".")
            granted = head.rpartition(".")[0] == f"{owner}.{name}" and int(head.rpartition(".")[2]) >= now and signature == signed(head)
            shown, text = library[key]
            if not (shown == "public" or shown == "private" and (owned or granted)):
                status, text = "FORBIDDEN", None
        elif action == "create":
            library[key] = (visibility or "private", content or "")
        elif action == "modify":
            library[key] = (visibility or library[key][0], content or "")
        elif action == "remove":
            del library[key]
        elif action == "grant":
            head = f"{owner}.{name}.{now + 60 * (1 if minutes is None else minutes)}"
            grants[seq] = f"{head}.{signed(head)}"
        else:
            names = sorted(n for o, n in library if o == owner)
        answers[seq] = (action, status, text, names)
    return answers, grants, library


def random_log(rng, n, owners, names):
    requests = []
    for seq in sorted(rng.sample(range(5, 4 * n), n)):
        owner, name = rng.choice(owners), rng.choice(names)
        ts = T0 + dt.timedelta(seconds=seq)
        expiry = UTC_T0 + seq + rng.choice([-5, 0, 60])
        share = rng.choice([None, f" {owner}.{name}.{expiry}.{signed(f'{owner}.{name}.{expiry}')}\n", f"{owner}.{name}.{expiry}.{signed('x')}"])
        action = rng.choice(["create", "modify", "remove", "read", "read", "read", "list", "list", "grant"])
        token = signed(owner) if rng.random() < 0.8 - 0.5 * (action == "read") else rng.choice([None, "stranger", signed(owner).upper()])
        requests.append((seq, ts, action, owner, name, token, share if action == "read" else None, rng.choice([None, "", f"text {seq}"]),
                         rng.choice([None, "public", "private", "shared"]), rng.choice([None, 0, -1, 5])))
    return requests


@pytest.mark.parametrize("seed, stretch_bits", [(1, 3), (2, 17)])
def test_log_equals_answering_one_request_at_a_time(spark, monkeypatch, seed, stretch_bits):
    monkeypatch.setattr(history.with_latest, "__defaults__", (stretch_bits,))
    rng = random.Random(seed)
    owners, names = ["ann", "bob", "cy"], ["a.b", "a", "Z", "é", " "]
    requests = random_log(rng, 400, owners, names)
    requests += [(seq + 10_000, ts, *rest) for seq, ts, *rest in random_log(rng, 200, ["ann"], ["a"])]  # one busy file
    files = [(o, n, rng.choice(["public", "private", None, "Public"]), rng.choice(["old", None])) for o in [*owners, "quiet"] for n in names[:3]]
    answers, grants, library = model(requests, files)
    log, stored = frame(spark, "file_requests", requests), frame(spark, "library_files", files)
    got = documents.replay_file_log(log, stored, NS, Outputs(spark, "test").write)
    assert {r.seq: (r.action, r.status, r.content, r.names) for r in got["result"].collect()} == answers
    assert {r.seq: r.share_token for r in got["grants"].collect()} == grants
    assert {(r.owner_id, r.name): (r.visibility, r.content) for r in got["library_files"].collect()} == library

    writes = documents.apply_file_requests(log, stored, NS)
    assert {(r.owner_id, r.name): (r.visibility, r.content) for r in writes["result"].collect()} == library
    assert {r.seq: r.status for r in writes["statuses"].collect()} == {s: a[1] for s, a in answers.items() if a[0] in ("create", "modify", "remove")}


def test_log_without_requests_leaves_the_library_alone(spark):
    stored = frame(spark, "library_files", [("ann", "a", "public", "x"), ("ann", "a", "public", "x")])
    got = documents.replay_file_log(frame(spark, "file_requests", []), stored, NS, Outputs(spark, "test").write)
    assert got["result"].count() == 0 and [tuple(r) for r in got["library_files"].collect()] == [("ann", "a", "public", "x")]
    listing = frame(spark, "file_requests", [(1, T0, "list", "ann", "", signed("ann"), None, None, None, None), (2, T0, "list", "bob", "", signed("bob"), None, None, None, None)])
    got = documents.replay_file_log(listing, stored, NS, Outputs(spark, "test").write)
    assert {r.seq: r.names for r in got["result"].collect()} == {1: ["a"], 2: []}


def test_points_meet_exactly_the_spans_that_hold_them(spark):
    rng = random.Random(4)
    spans = [(k, "xy"[k % 2], *sorted(rng.sample(range(0, 42), 2))) for k in range(60)] + [(60, "x", 0, 41)]
    points = [(key, at) for key in "xyz" for at in range(42)]
    got = history.points_in_spans(spark.createDataFrame(points, "key string, at bigint"), spark.createDataFrame(spans, "id int, key string, start bigint, stop bigint"), ["key"], 41)
    assert sorted((r.key, r.at, r.id) for r in got.collect()) == sorted((key, at, k) for key, at in points for k, own, start, stop in spans if own == key and start <= at < stop)
    assert "Cartesian" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()


def test_latest_value_comes_from_an_earlier_row(spark):
    rows = spark.createDataFrame([(1, "k", "a"), (2, "k", None), (9, "k", "b"), (17, "k", None), (18, "j", "c")], "seq bigint, key string, value string")
    got = history.with_latest(rows, ["key"], {"found": F.col("value")}, stretch_bits=2)
    assert {r.seq: r.found for r in got.collect()} == {1: None, 2: "a", 9: "a", 17: "b", 18: None}


@pytest.fixture
def plain_joins(spark):
    """Joins by shuffle whose partitions stay as they are dealt."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _most_in_a_task(library):
    return library.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _untouched(spark):
    request = (1, T0, "create", "o", "new", signed("o"), None, "text", None, None)
    return frame(spark, "file_requests", [request]), frame(spark, "library_files", [("o", f"f{i}", "public", "text") for i in range(160)])


def test_replay_spreads_files_that_no_request_touches(spark, plain_joins):
    found = documents.replay_file_log(*_untouched(spark), NS, lambda name, df: df)
    assert _most_in_a_task(found["library_files"]) < 80


def test_changes_spread_files_that_no_request_touches(spark, plain_joins):
    assert _most_in_a_task(documents.apply_file_requests(*_untouched(spark), NS)["library_files"]) < 80
