"""Row-by-row reference implementations of the user ETL jobs."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

from tests.brute_force.tables import (
    MISSING,
    DETAIL_FIELDS,
    FLAT_FIELDS,
    STORED_FIELDS,
    build_schema_ddl,
    first_by_key,
    to_flat_user,
    folded,
    group_by_key,
    instant,
    try_parse_json,
    position,
    register_reference,
    too_long,
    values,
    year,
)

POSITION_DDL = "msg_partition bigint, msg_offset bigint"


def response_rejection_reason(response):
    checks = {
        "no_answer": response["body"] is None,
        "not_json": response["value"] is MISSING,
        "no_result": response["profile"] is None,
        "missing_path": response["missing"],
        "bad_uuid": response["uuid"] is None,
    }
    return next((reason for reason, failed in checks.items() if failed), None)


def record_rejection_reason(record):
    if not isinstance(record["value"], dict):
        return "not_object"
    if any(name not in record["value"] for name in STORED_FIELDS):
        return "missing_key"
    return (
        "null_id" if record["id"] is None else "too_long" if too_long(record) else None
    )


def message_fault(message):
    if not message["msg_value"]:
        return "empty"
    if message["msg_value"].decode(errors="ignore").encode() != message["msg_value"]:
        return "bad_utf8"
    if not isinstance(message["value"], dict):
        return "not_object"
    return (
        "null_id"
        if message["id"] is None
        else "too_long" if too_long(message) else None
    )


@register_reference(
    "request_id bigint, http_status int, body, error_text, outcome, n_results int"
)
def land_responses(t):
    for r in t.responses:
        outcome = (
            "no_answer"
            if r["body"] is None
            else "not_json" if r["value"] is MISSING else "json"
        )
        n_results = None if r["results"] is None else len(r["results"])
        yield r["request_id"], r["http_status"], r["body"], r[
            "error_text"
        ], outcome, n_results


def paced_calls(t):
    """Yield each response whose call starts within its poll's 10-second budget, with `call_no` and `start_ms`.

    Calls run sequentially with a 20 ms delay between them.
    """
    for responses in group_by_key(t.responses, "poll_id").values():
        start_ms = 0
        for call_no, r in enumerate(
            sorted(responses, key=lambda r: (r["requested_at"], r["request_id"])), 1
        ):
            if start_ms <= 10_000:
                yield r | {"call_no": call_no, "start_ms": start_ms}
            start_ms += max(r["elapsed_ms"] or 0, 0) + 20


@register_reference(
    "request_id bigint, poll_id bigint, call_no bigint, start_ms bigint, id"
)
def continuous_producer(t):
    for r in paced_calls(t):
        yield r["request_id"], r["poll_id"], r["call_no"], r["start_ms"], (
            None if response_rejection_reason(r) else r["id"]
        )


def replayed_fetch(t):
    """Replay polls with rate limiting and retries, and return call, attempt, recovery and failure counts per run.

    Calls start at least 160 ms apart and get up to three attempts, with backoff delays of 500 and 1,000 ms.
    """
    runs_by_id = first_by_key(t.runs, "run_id")
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for responses in group_by_key(
        (r for r in t.responses if r["run_id"] in runs_by_id), "poll_id"
    ).values():
        pending = sorted(
            responses, key=lambda r: (r["requested_at"], r["request_id"]), reverse=True
        )
        start_ms = 0
        while pending and start_ms <= 10_000:
            for attempt in (1, 2, 3):
                r = pending.pop()
                status = r["http_status"]
                end_ms = start_ms + max(r["elapsed_ms"] or 0, 0)
                if (
                    attempt == 3
                    or not pending
                    or (status not in (None, 429) and status < 500)
                ):
                    break
                start_ms = end_ms + 500 * attempt
            start_ms = max(end_ms + 20, start_ms + 160)
            counts = 1, attempt, attempt > 1 and not r["failed"], r["failed"]
            totals[r["run_id"]] = [
                total + count for total, count in zip(totals[r["run_id"]], counts)
            ]
    return [(run_id, *counts) for run_id, counts in totals.items()]


@register_reference(
    "poll_id bigint, started_at timestamp, n_requests bigint, n_over_budget bigint, n_profiles bigint"
)
def poll_with_time_budget(t):
    for poll_id, rows in group_by_key(t.responses, "poll_id").items():
        started_at = min(r["requested_at"] for r in rows)
        in_budget = [
            r for r in rows if r["requested_at"] <= started_at + timedelta(seconds=10)
        ]
        yield poll_id, started_at, len(in_budget), len(rows) - len(in_budget), sum(
            r["profile"] is not None for r in in_budget
        )


@register_reference("request_id bigint", build_schema_ddl(FLAT_FIELDS))
def produce_users(t):
    return [values(r, ["request_id", *FLAT_FIELDS]) for r in t.accepted]


@register_reference("request_id bigint, run_id bigint, reason, first_missing")
def rejected_responses(t):
    for r in t.responses:
        if reason := response_rejection_reason(r):
            yield r["request_id"], r["run_id"], reason, (
                r["missing"][0] if reason == "missing_path" else None
            )


@register_reference("run_id bigint, n_users bigint, n_ids bigint")
def write_run_snapshots(t):
    by_run = group_by_key(t.accepted, "run_id")
    return [
        (
            run["run_id"],
            len(by_run[run["run_id"]]),
            len(first_by_key(by_run[run["run_id"]])),
        )
        for run in t.runs
    ]


@register_reference(build_schema_ddl(FLAT_FIELDS), "snapshot_id bigint")
def republish_unsent_users(t):
    published = first_by_key(t.user_messages)
    return [
        values(record, [*FLAT_FIELDS, "snapshot_id"])
        for user_id, record in first_by_key(t.records).items()
        if user_id not in published
    ]


@register_reference("reg_year int, n_users bigint")
def responses_to_yearly_report(t):
    loaded_users = first_by_key(r for r in t.accepted if not too_long(r)).values()
    return Counter(filter(None, map(year, loaded_users))).items()


@register_reference(build_schema_ddl(FLAT_FIELDS, typed=True))
def ingest_topic(t):
    return [
        values(m, FLAT_FIELDS, typed=True)
        for m in first_by_key(t.valid_messages).values()
    ]


@register_reference(build_schema_ddl(STORED_FIELDS, typed=True))
def ingest_topic_to_database(t):
    return [
        values(user, STORED_FIELDS, typed=True)
        for user in first_by_key(t.users + t.valid_messages).values()
    ]


@register_reference(POSITION_DDL, "id, outcome")
def ingest_crash_recovery(t):
    loaded_by_id = first_by_key(t.valid_messages)
    for m in t.messages:
        if message_fault(m):
            yield *position(m), None, "invalid"
        else:
            yield *position(m), m["id"], (
                "loaded" if loaded_by_id[m["id"]] is m else "repeated_id"
            )


@register_reference("id", POSITION_DDL, build_schema_ddl(DETAIL_FIELDS))
def resume_from_commits(t):
    pending = [
        m
        for m in t.valid_messages
        if m["msg_offset"] > t.positions.get(m["msg_partition"], float("-inf"))
    ]
    return [
        (user_id, *position(m), *values(m, DETAIL_FIELDS))
        for user_id, m in first_by_key(pending).items()
        if user_id not in t.stored
    ]


@register_reference(
    "run_id bigint, n_requests bigint, n_published bigint, n_inserted bigint, n_refused bigint, total_users bigint"
)
def hourly_cycle(t):
    ids = set(t.stored)
    requests = group_by_key(t.responses, "run_id")
    accepted = group_by_key(t.accepted, "run_id")
    for run_id in (run["run_id"] for run in t.runs):
        n_existing = len(ids)
        n_published = len(accepted[run_id])
        ids.update(user["id"] for user in accepted[run_id] if not too_long(user))
        yield run_id, len(requests[run_id]), n_published, len(
            ids
        ) - n_existing, n_published - len(ids) + n_existing, len(ids)


@register_reference(
    "id, row_no bigint, page_no bigint", build_schema_ddl(DETAIL_FIELDS, typed=True)
)
def service_to_dashboard(t):
    accepted = group_by_key(t.accepted, "run_id")
    published = [
        user for run in t.runs for user in accepted[run["run_id"]] if not too_long(user)
    ]
    sorted_users = [
        user for _, user in sorted(first_by_key(t.users + published).items())
    ]
    dated, undated = (
        [u for u in sorted_users if bool(instant(u["registered_date"])) == has_date]
        for has_date in (True, False)
    )
    for index, user in enumerate(
        sorted(dated, key=lambda u: instant(u["registered_date"]), reverse=True)
        + undated
    ):
        yield user["id"], index + 1, index // 100 + 1, *values(
            user, DETAIL_FIELDS, typed=True
        )


@register_reference(POSITION_DDL, "outcome", build_schema_ddl(STORED_FIELDS))
def replay_quarantine(t):
    seen_ids = set(first_by_key(t.users + t.valid_messages))
    for m in filter(message_fault, t.messages):
        payload = (
            try_parse_json(m["msg_value"].decode("latin-1"))
            if message_fault(m) == "bad_utf8"
            else m["value"]
        )
        raw_user = to_flat_user(
            payload[0] if isinstance(payload, list) and len(payload) == 1 else payload
        )
        user = {
            name: raw_user[name]
            for name in STORED_FIELDS
            if not too_long({name: raw_user[name]})
        }
        if user.get("id") is None:
            yield *position(m), "invalid", *values({}, STORED_FIELDS)
        else:
            yield *position(m), (
                "repeated_id" if user["id"] in seen_ids else "loaded"
            ), *values(user, STORED_FIELDS)
            seen_ids.add(user["id"])


@register_reference(
    POSITION_DDL, "readable boolean", build_schema_ddl(FLAT_FIELDS, typed=True)
)
def parse_messages(t):
    return [
        (
            *position(m),
            isinstance(m["value"], dict),
            *values(m, FLAT_FIELDS, typed=True),
        )
        for m in t.deliveries
    ]


@register_reference(POSITION_DDL, "reason, id, msg_value binary")
def quarantine_messages(t):
    first_message_by_id = first_by_key(t.valid_messages)
    for m in t.messages:
        reason = message_fault(m) or ("already_stored" if m["id"] in t.stored else None)
        if reason or first_message_by_id[m["id"]] is not m:
            yield *position(m), reason or "repeated_id", m["id"], m["msg_value"]


@register_reference(build_schema_ddl(STORED_FIELDS))
def load_snapshots(t):
    return [
        values(user, STORED_FIELDS)
        for user in first_by_key(
            t.users + [r for r in t.records if not record_rejection_reason(r)]
        ).values()
    ]


@register_reference(
    "snapshot_id bigint, n_records bigint, n_inserted bigint, stop_reason"
)
def load_snapshots_strict(t):
    for file in t.files:
        inserted_ids = set()
        reason = None if file["readable"] else "unreadable"
        for record in file["elements"]:
            if reason := record_rejection_reason(record) or (
                "repeated_id"
                if record["id"] in inserted_ids or record["id"] in t.stored
                else None
            ):
                break
            inserted_ids.add(record["id"])
        yield file["snapshot_id"], len(file["elements"]), len(inserted_ids), reason


@register_reference(
    "snapshot_id bigint, record_pos int, status", build_schema_ddl(FLAT_FIELDS)
)
def scan_snapshots(t):
    for file in t.files:
        if not file["readable"]:
            yield file["snapshot_id"], 0, "unreadable", *values({}, FLAT_FIELDS)
        for record in file["elements"]:
            status = "ok" if isinstance(record["value"], dict) else "not_object"
            yield file["snapshot_id"], record["pos"], status, *values(
                record, FLAT_FIELDS
            )


@register_reference(build_schema_ddl(STORED_FIELDS, typed=True))
def scan_database_table(t):
    return [values(user, STORED_FIELDS, typed=True) for user in t.users]


@register_reference(build_schema_ddl(FLAT_FIELDS[:7]))
def merge_contacts_into_users(t):
    seen_emails = {None, *(folded(user["email"]) for user in t.users)}
    for contact in sorted(t.contacts, key=lambda c: c["id"]):
        if (
            folded(contact["email"]) not in seen_emails
            and contact["id"] not in t.stored
            and not too_long(contact)
        ):
            seen_emails.add(folded(contact["email"]))
            yield values(contact, FLAT_FIELDS[:7])


@register_reference(build_schema_ddl(STORED_FIELDS), "action")
def upsert_latest_profiles(t):
    for user_id, user in {
        user["id"]: values(user, STORED_FIELDS) for user in t.users + t.valid_messages
    }.items():
        is_unchanged = (
            user_id in t.stored and values(t.stored[user_id], STORED_FIELDS) == user
        )
        yield *user, (
            "unchanged"
            if is_unchanged
            else "updated" if user_id in t.stored else "inserted"
        )


@register_reference(build_schema_ddl(FLAT_FIELDS, typed=True))
def migrate_users_table(t):
    published = first_by_key(t.user_messages)
    return [
        values(published.get(user["id"], {}) | user, FLAT_FIELDS, typed=True)
        for user in t.users
    ]


@register_reference("id, post_code, origin")
def repair_post_codes(t):
    candidates = [m | {"origin": "topic"} for m in t.user_messages] + [
        r | {"origin": "snapshot"} for r in t.records
    ]
    backfill_by_id = first_by_key(
        row
        for row in candidates
        if row["post_code"] is not None and len(row["post_code"]) <= 250
    )
    ids_to_backfill = [user["id"] for user in t.users if user["post_code"] is None]
    return [
        (user_id, *values(backfill_by_id.get(user_id, {}), ["post_code", "origin"]))
        for user_id in ids_to_backfill
    ]


@register_reference(
    "reg_year int, n_users bigint, first_registered timestamp, last_registered timestamp"
)
def export_users_by_year(t):
    for reg_year, users in group_by_key(t.users, year).items():
        registration_times = [instant(user["registered_date"]) for user in users]
        yield reg_year, len(users), reg_year and min(
            registration_times
        ), reg_year and max(registration_times)


@register_reference(
    "id, version_no int, valid_from timestamp, valid_to timestamp, n_messages bigint",
    build_schema_ddl(DETAIL_FIELDS),
)
def profile_history(t):
    for user_id, messages in group_by_key(t.user_messages, "id").items():
        versions = [
            list(version)
            for _, version in groupby(messages, lambda m: values(m, DETAIL_FIELDS))
        ]
        start_times = [version[0]["msg_ts"] for version in versions] + [None]
        for i, version in enumerate(versions):
            yield user_id, i + 1, start_times[i], start_times[i + 1], len(
                version
            ), *values(version[0], DETAIL_FIELDS)


@register_reference(
    "msg_day date, msg_partition bigint, n_messages bigint, n_bytes bigint, min_offset bigint, max_offset bigint"
)
def archive_topic(t):
    for key, messages in group_by_key(
        t.messages, lambda m: (m["msg_ts"].date(), m["msg_partition"])
    ).items():
        offsets = [m["msg_offset"] for m in messages]
        yield *key, len(messages), sum(
            len(m["msg_value"] or b"") for m in messages
        ), min(offsets), max(offsets)
