"""Document library: owner tokens, share grants and the tab-separated round trip."""

from __future__ import annotations

import datetime as dt
import uuid
from reelhouse.operators import documents
from reelhouse.sources import tsv
from tests.helpers import frame

# A namespace made up for these tests.
NS = "12345678-1234-5678-1234-567812345678"
T0 = dt.datetime(2026, 5, 1, 10, 0, 0)


def _owner_token(owner):
    return str(uuid.uuid5(uuid.UUID(NS), owner))


def _req(seq, action, owner, name, token=None, share=None, content=None, vis=None, minutes=None, ts=T0):
    return (seq, ts, action, owner, name, token, share, content, vis, minutes)


def test_grants_issue_and_verify(spark):
    owner = "owner-1"
    files = frame(spark, "library_files", [(owner, "report.v2.txt", "private", "secret text"), (owner, "pub", "public", "hi")])
    tok = _owner_token(owner)
    issue = frame(
        spark,
        "file_requests",
        [
            _req(1, "grant", owner, "report.v2.txt", token=tok.upper(), minutes=5),
            _req(2, "grant", owner, "report.v2.txt", token="stranger"),
            _req(3, "grant", owner, "missing", token=tok),
        ],
    )
    grants = {r.seq: (r.status, r.share_token) for r in documents.issue_share_grants(issue, files, NS).collect()}
    assert grants[2] == ("FORBIDDEN", None) and grants[3] == ("NOT_FOUND", None)
    status, share = grants[1]
    expiry = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) + 300
    assert status == "OK"
    assert share == f"{owner}.report.v2.txt.{expiry}.{uuid.uuid5(uuid.UUID(NS), f'{owner}.report.v2.txt.{expiry}')}"
    forged = share[:-1] + ("0" if share[-1] != "0" else "1")
    reads = frame(
        spark,
        "file_requests",
        [
            _req(10, "read", owner, "report.v2.txt", share=share, ts=T0 + dt.timedelta(minutes=4)),
            _req(11, "read", owner, "report.v2.txt", share=f"  {share}\t", ts=T0 + dt.timedelta(seconds=300)),
            _req(12, "read", owner, "report.v2.txt", share=share, ts=T0 + dt.timedelta(minutes=6)),
            _req(13, "read", owner, "report.v2.txt", share=forged, ts=T0),
            _req(14, "read", owner, "other", share=share, ts=T0),
            _req(15, "read", owner, "report.v2.txt", share="nodots", ts=T0),
            _req(16, "read", owner, "pub", token="stranger", ts=T0),
            _req(17, "read", owner, "report.v2.txt", token="stranger", ts=T0),
            _req(18, "read", owner, "report.v2.txt", token=tok, ts=T0),
        ],
    )
    verdict = {r.seq: r.reason for r in documents.verify_share_grants(reads, files, NS).collect()}
    assert verdict == {10: "OK", 11: "OK", 12: "EXPIRED", 13: "BAD_SIGNATURE", 14: "MISMATCH", 15: "MALFORMED"}
    allowed = {r.seq: (r.allowed, r.content) for r in documents.audit_file_reads(reads, files, NS).collect()}
    assert allowed[10] == (True, "secret text")
    assert allowed[12] == (False, None)
    assert allowed[16] == (True, "hi")
    assert allowed[17] == (False, None)
    assert allowed[18] == (True, "secret text")


def test_file_writes_in_order(spark):
    owner = "owner-2"
    tok = _owner_token(owner)
    files = frame(spark, "library_files", [(owner, "a", "public", "old")])
    reqs = frame(
        spark,
        "file_requests",
        [
            _req(1, "modify", owner, "a", token=tok, content="new", vis=None),
            _req(2, "remove", owner, "a", token=tok),
            _req(3, "modify", owner, "a", token=tok, content="x"),
            _req(4, "create", owner, "a", token=tok, content=None, vis=None),
            _req(5, "create", owner, "b", token="someone else", content="spam"),
            _req(6, "remove", owner, "zzz", token=tok),
        ],
    )
    res = documents.apply_file_requests(reqs, files, NS)
    statuses = {r.seq: r.status for r in res["statuses"].collect()}
    assert statuses == {1: "OK", 2: "OK", 3: "NOT_FOUND", 4: "OK", 5: "FORBIDDEN", 6: "NOT_FOUND"}
    assert [tuple(r) for r in res["library_files"].collect()] == [(owner, "a", "private", "")]


def test_tab_separated_round_trip_is_exact(spark, tmp_path):
    # Made-up document text with tabs, newlines, quotes, outer spaces and look-alike values.
    rows = [
        ("o1", "notes.txt", "private", 'line one\n\tline "two" \n'),
        ("o1", " spaced ", "public", ""),
        ("o2", "007", None, None),
        ("o2", "NA", "NA", "007"),
        ("o3", "back\\slash", "shared", 'ends with quote"'),
    ]
    df = frame(spark, "library_files", rows)
    path = str(tmp_path / "libraries")
    tsv.write_libraries(df, path)
    back = tsv.read_libraries(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_many_small_libraries_are_listed_and_read_by_few_tasks(spark, tmp_path):
    # Made-up text; one document is longer than what is read at once, with quotes and line ends all over.
    rows = [(f"o{i}", "a", None, f"text {i}") for i in range(99)] + [("long", "b", "", 'x"\n\t""y\r\n' * 20_000)]
    path = str(tmp_path / "libraries")
    tsv.write_libraries(frame(spark, "library_files", rows).coalesce(1), path)
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, group_bytes = spark.conf.get(listing), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # a group for every file
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        back = tsv.read_libraries(spark, path)
        status = spark.sparkContext.statusTracker()
        stages = [s for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
        assert [status.getStageInfo(s).numTasks for s in stages] == [8]
        assert back.rdd.getNumPartitions() == 12
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.files.maxPartitionBytes", group_bytes)
    assert spark.conf.get(listing) == before
