"""The per-owner document library: owner-only writes, visibility-checked reads and
signed, expiring share grants.

A request comes from the owner when its token equals the version 5 UUID of the
owner id in the library namespace (hex letter case ignored). A share grant is
the text ``owner.name.expiry.signature`` where expiry is in epoch seconds and
the signature is the version 5 UUID of ``owner.name.expiry``. Every check is a
column expression, so grants are issued and verified for whole logs at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import ids
from reelhouse.functions import text as T
from reelhouse.operators.history import points_in_spans, with_latest

_GRANT = r"(?s)^([^.]+)\.(.*)\.([^.]*)\.([^.]*)$"


def from_owner(token: Column, owner_id: Column, namespace: str) -> Column:
    """The request token is the owner's login token."""
    return F.coalesce(F.lower(token) == ids.uuid5(owner_id, namespace), F.lit(False))


def library(library_files: DataFrame) -> DataFrame:
    """One row per (owner_id, name); repeated rows are copies of one file."""
    return library_files.dropDuplicates(["owner_id", "name"])


def sign_grant(owner: Column, name: Column, expiry: Column, namespace: str) -> Column:
    """Signature of a grant: the version 5 UUID of ``owner.name.expiry``."""
    return ids.uuid5(F.concat_ws(".", owner, name, expiry), namespace)


def signed_grant(namespace: str) -> Column:
    """The grant that answers a request with owner_id, name, ts and minutes (NULL as 1)."""
    minutes = F.coalesce(F.col("minutes"), F.lit(1)).cast("bigint")
    expiry = (ids.epoch_seconds(F.col("ts")) + F.lit(60) * minutes).cast("string")
    signature = sign_grant(F.col("owner_id"), F.col("name"), expiry, namespace)
    return F.concat_ws(".", F.col("owner_id"), F.col("name"), expiry, signature)


def issue_share_grants(
    file_requests: DataFrame, library_files: DataFrame, namespace: str
) -> DataFrame:
    """A signed grant for each owner's grant request on an existing file.

    Statuses: FORBIDDEN (not the owner), NOT_FOUND (no such file), OK. The
    grant expires ``minutes`` (NULL as 1; zero and negative allowed) after the
    request time, read as UTC.
    """
    grants = file_requests.filter(F.col("action") == "grant")
    files = library(library_files).select("owner_id", "name", F.lit(True).alias("exists"))
    decided = grants.join(files, ["owner_id", "name"], "left").withColumn(
        "status",
        F.when(~from_owner(F.col("token"), F.col("owner_id"), namespace), "FORBIDDEN")
        .when(F.col("exists").isNull(), "NOT_FOUND")
        .otherwise("OK"),
    )
    return decided.select(
        "seq", "status", F.when(F.col("status") == "OK", signed_grant(namespace)).alias("share_token")
    )


def check_grants(reads: DataFrame, files: DataFrame, namespace: str) -> DataFrame:
    """Adds ``grant_reason`` to reads with a share token: the first failed test
    among MALFORMED, MISMATCH, NO_FILE, EXPIRED and BAD_SIGNATURE, or OK.

    ``files`` carries (owner_id, name, exists) for the files as given.
    """
    t = T.strip(F.col("share_token"))
    g_owner = F.regexp_extract(t, _GRANT, 1)
    g_name = F.regexp_extract(t, _GRANT, 2)
    g_expiry = F.regexp_extract(t, _GRANT, 3)
    g_sig = F.regexp_extract(t, _GRANT, 4)
    well_formed = t.rlike(_GRANT) & g_expiry.rlike(r"^\s*[+-]?[0-9]+\s*$")
    expiry_value = F.regexp_replace(g_expiry, r"\s", "").try_cast("decimal(38,0)")
    signed = ids.uuid_hex(T.strip(g_sig)) == F.regexp_replace(
        sign_grant(g_owner, g_name, g_expiry, namespace), "-", ""
    )
    reason = (
        F.when(F.col("share_token").isNull(), F.lit(None))
        .when(~well_formed, "MALFORMED")
        .when((g_owner != F.col("owner_id")) | (g_name != F.col("name")), "MISMATCH")
        .when(F.col("exists").isNull(), "NO_FILE")
        .when(expiry_value < ids.epoch_seconds(F.col("ts")), "EXPIRED")
        .when(~F.coalesce(signed, F.lit(False)), "BAD_SIGNATURE")
        .otherwise("OK")
    )
    return reads.withColumn("grant_reason", reason)


def verify_share_grants(
    file_requests: DataFrame, library_files: DataFrame, namespace: str
) -> DataFrame:
    """Check every share grant used in a read and say why it fails (or OK)."""
    reads = file_requests.filter(
        (F.col("action") == "read") & F.col("share_token").isNotNull()
    ).select("seq", "ts", "owner_id", "name", "token", "share_token")
    files = library(library_files).select("owner_id", "name", F.lit(True).alias("exists"))
    checked = check_grants(reads.join(files, ["owner_id", "name"], "left"), files, namespace)
    return checked.select(
        "seq", (F.col("grant_reason") == "OK").alias("valid"), F.col("grant_reason").alias("reason")
    )


def audit_file_reads(
    file_requests: DataFrame, library_files: DataFrame, namespace: str
) -> DataFrame:
    """Decide every logged read against the library as given.

    Public files are readable by anyone; private ones by the owner or with a
    valid grant; missing files and any other visibility by nobody. Content is
    returned only when the read is allowed.
    """
    reads = file_requests.filter(F.col("action") == "read").select(
        "seq", "ts", "owner_id", "name", "token", "share_token"
    )
    files = library(library_files).select(
        "owner_id", "name", "visibility", "content", F.lit(True).alias("exists")
    )
    checked = check_grants(reads.join(files, ["owner_id", "name"], "left"), files, namespace)
    allowed = (
        F.when(F.col("exists").isNull(), F.lit(False))
        .when(F.col("visibility") == "public", F.lit(True))
        .when(
            F.col("visibility") == "private",
            from_owner(F.col("token"), F.col("owner_id"), namespace)
            | F.coalesce(F.col("grant_reason") == "OK", F.lit(False)),
        )
        .otherwise(F.lit(False))
    )
    return checked.select(
        "seq", allowed.alias("allowed"), F.when(allowed, F.col("content")).alias("content")
    )


def list_file_requests(
    file_requests: DataFrame, library_files: DataFrame, namespace: str
) -> DataFrame:
    """File names for each listing made by the owner; others see nothing."""
    lists = file_requests.filter(
        (F.col("action") == "list") & from_owner(F.col("token"), F.col("owner_id"), namespace)
    ).select("seq", "owner_id")
    return lists.join(library(library_files).select("owner_id", "name"), "owner_id").select(
        "seq", "name"
    )


def _as_they_stand(requests: DataFrame, library_files: DataFrame, namespace: str) -> DataFrame:
    """Requests on files, each with its file as the earlier ones left it.

    Adds ``owned`` (the owner asks), ``exists``, ``visibility_now``, ``written_at`` (seq of the request
    that wrote the content, NULL as long as it is the stored one) and ``marked_at`` (seq of the
    file's latest creation or removal by its owner). Contents are not carried along.
    """
    owned = F.col("owned")
    creates, modifies, removes = (owned & (F.col("action") == a) for a in ("create", "modify", "remove"))
    requests = requests.drop("content").withColumn("owned", from_owner(F.col("token"), F.col("owner_id"), namespace))
    # Modifying an absent file changes nothing, but is harmless here: the file next exists by a later creation.
    states = with_latest(requests, ["owner_id", "name"], {
        "made": F.when(creates | removes, creates),
        "marked_at": F.when(creates | removes, F.col("seq")),
        "written_at": F.when(creates | modifies, F.col("seq")),
        "shown_as": F.when(creates, F.coalesce("visibility", F.lit("private"))).when(modifies, F.col("visibility")),
    })
    stored = library(library_files).select("owner_id", "name", F.lit(True).alias("stored"), F.col("visibility").alias("stored_visibility"))
    return states.join(stored, ["owner_id", "name"], "left").withColumns({
        "exists": F.coalesce("made", "stored", F.lit(False)),
        "visibility_now": F.coalesce("shown_as", "stored_visibility"),
    }).drop("made", "shown_as", "stored", "stored_visibility")


def _library_after(decided: DataFrame, file_requests: DataFrame, library_files: DataFrame) -> DataFrame:
    """The library after the accepted changes among ``decided`` (seq, action, owner_id, name, visibility, status).

    ``since`` is the seq of the file's last creation, NULL if it is older than the log.
    """
    writes = decided.filter((F.col("status") == "OK") & F.col("action").isin("create", "modify", "remove"))
    creates, removes = F.col("action") == "create", F.col("action") == "remove"
    last = writes.groupBy("owner_id", "name").agg(
        F.max_by(creates, F.when(creates | removes, F.col("seq"))).alias("made"),
        F.max(F.when(creates, F.col("seq"))).alias("since"),
        F.max(F.when(~removes, F.col("seq"))).alias("written_at"),
        F.max_by(
            F.coalesce("visibility", F.lit("private")), F.when(creates | (~removes & F.col("visibility").isNotNull()), F.col("seq"))
        ).alias("shown_as"),
    )
    stored = library(library_files).select("owner_id", "name", F.lit(True).alias("stored"), F.col("visibility").alias("stored_visibility"), F.col("content").alias("stored_content"))
    files = stored.join(last, ["owner_id", "name"], "full").filter(F.coalesce("made", "stored", F.lit(False)))
    # Files that no request wrote have keys of their own; with NULL as key, all of them would meet in one task.
    content_key = F.coalesce(F.col("written_at").cast("string"), F.concat(F.lit("/"), "owner_id", F.lit("/"), "name"))
    written = _written(file_requests).select(F.col("written_at").cast("string").alias("content_key"), "written")
    return files.withColumn("content_key", content_key).join(written, "content_key", "left").select(
        "owner_id",
        "name",
        F.coalesce("shown_as", "stored_visibility").alias("visibility"),
        F.when(F.col("written_at").isNull(), F.col("stored_content")).otherwise(F.col("written")).alias("content"),
        "since",
    )


def _written(file_requests: DataFrame) -> DataFrame:
    """The content that each creation and modification writes, NULL as empty."""
    writes = file_requests.filter(F.col("action").isin("create", "modify"))
    return writes.select(F.col("seq").alias("written_at"), F.coalesce("content", F.lit("")).alias("written"))


def apply_file_requests(
    file_requests: DataFrame, library_files: DataFrame, namespace: str
) -> dict[str, DataFrame]:
    """Apply logged creations, modifications and removals in seq order, owner only.

    Statuses: FORBIDDEN (not the owner); for modify and remove, NOT_FOUND when
    the file does not exist at that point; else OK. A create inserts or
    overwrites (NULL content as empty, NULL visibility as private); a modify
    replaces the content and, when given, the visibility; a remove deletes.
    """
    writes = file_requests.filter(F.col("action").isin("create", "modify", "remove"))
    decided = _as_they_stand(writes, library_files, namespace).withColumn(
        "status",
        F.when(~F.col("owned"), "FORBIDDEN")
        .when((F.col("action") != "create") & ~F.col("exists"), "NOT_FOUND")
        .otherwise("OK"),
    )
    new_library = _library_after(decided, file_requests, library_files).drop("since")
    return {
        "result": new_library,
        "statuses": decided.select("seq", "action", "owner_id", "name", "status"),
        "library_files": new_library,
    }


def replay_file_log(
    file_requests: DataFrame, library_files: DataFrame, namespace: str, persist: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Answer every request of the document service by the library as it stands at its turn.

    Statuses, the first that applies: FORBIDDEN (anything but a read by someone other than the owner),
    NOT_FOUND (modify, remove, grant or read of an absent file), FORBIDDEN (a read that neither a public
    file nor ownership or a valid grant of a private one allows), OK. Accepted reads return the content,
    accepted listings the owner's file names in order. ``persist(name, df)`` writes a table and reads it back.

    Returns ``result`` (seq, action, status, content, names), the ``grants`` issued and the new ``library_files``.
    """
    decisions = persist("decisions", _decide(file_requests, library_files, namespace))
    after = persist("library_after", _library_after(decisions, file_requests, library_files))
    listed = persist("listings", _listings(decisions, after, library_files))
    stored = library(library_files).select("owner_id", "name", F.col("content").alias("stored_content"))
    reads = decisions.filter((F.col("action") == "read") & (F.col("status") == "OK"))
    contents = (
        reads.filter(F.col("written_at").isNull()).join(stored, ["owner_id", "name"]).select("seq", F.col("stored_content").alias("content"))
        .unionAll(reads.join(_written(file_requests), "written_at").select("seq", "written"))
    )
    result = decisions.select("seq", "action", "status").join(contents, "seq", "left").join(listed, "seq", "left")
    grants = decisions.filter((F.col("action") == "grant") & (F.col("status") == "OK"))
    return {
        "result": result.select("seq", "action", "status", "content", "names"),
        "grants": grants.select("seq", "owner_id", "name", signed_grant(namespace).alias("share_token")),
        "library_files": after.drop("since"),
    }


def _decide(file_requests: DataFrame, library_files: DataFrame, namespace: str) -> DataFrame:
    """Every request with its status and the state of its file. For listings the file's state means nothing."""
    states = _as_they_stand(file_requests, library_files, namespace)
    # The check asks for a non-NULL ``exists`` where there is a file.
    checked = check_grants(states.withColumns({"is_there": F.col("exists"), "exists": F.when(F.col("exists"), True)}), states, namespace)
    readable = (F.col("visibility_now") == "public") | (
        (F.col("visibility_now") == "private") & (F.col("owned") | F.coalesce(F.col("grant_reason") == "OK", F.lit(False)))
    )
    status = (
        F.when((F.col("action") != "read") & ~F.col("owned"), "FORBIDDEN")
        .when(F.col("action").isin("modify", "remove", "grant", "read") & ~F.col("is_there"), "NOT_FOUND")
        .when((F.col("action") == "read") & ~F.coalesce(readable, F.lit(False)), "FORBIDDEN")
        .otherwise("OK")
    )
    return checked.select(
        "seq", "ts", "action", "owner_id", "name", "visibility", "minutes", status.alias("status"), F.col("is_there").alias("existed"), "marked_at", "written_at"
    )


def _listings(decisions: DataFrame, after: DataFrame, library_files: DataFrame) -> DataFrame:
    """``seq`` and ``names`` of every accepted listing.

    An owner's names change only when a file is created or removed, so all listings between two such
    requests share one answer. A file is there from one creation to the next creation or removal.
    """
    accepted = decisions.filter(F.col("status") == "OK")
    changes = accepted.filter(F.col("action").isin("create", "remove"))
    first, last = changes.agg(F.min("seq"), F.max("seq")).first()
    first, end = (0, 1) if first is None else (first, last - first + 2)
    # Positions: 0 before the first change, then the changes' seqs from 1 on.
    place = lambda seq: F.coalesce(F.col(seq) - first + 1, F.lit(0).cast("bigint"))

    turns = accepted.filter(F.col("action").isin("create", "remove", "list")).select("seq", "action", "owner_id")
    turns = with_latest(turns, ["owner_id"], {"changed_at": F.when(F.col("action") != "list", F.col("seq"))})
    lists = turns.filter(F.col("action") == "list").select("seq", "owner_id", place("changed_at").alias("at"))
    ended = changes.filter("existed").select("owner_id", "name", place("marked_at").alias("start"), place("seq").alias("stop"))
    current = after.select("owner_id", "name", place("since").alias("start"), F.lit(end).cast("bigint").alias("stop"))
    spans = ended.unionAll(current)
    names = points_in_spans(lists.select("owner_id", "at").distinct(), spans, ["owner_id"], end).groupBy("owner_id", "at").agg(
        F.sort_array(F.collect_list("name")).alias("names")
    )
    return lists.join(names, ["owner_id", "at"], "left").select("seq", F.coalesce("names", F.array().cast("array<string>")).alias("names"))
