"""Brute-force reference implementations of each pipeline step, from the API source to the dashboard."""

from collections import Counter

from tests.brute_force import loads
from tests.brute_force.loads import (
    POSITION_DDL,
    message_fault,
    record_rejection_reason,
    response_rejection_reason,
)
from tests.brute_force.reports import rank_counts, count_by_section
from tests.brute_force.tables import (
    FLAT_FIELDS,
    PROFILE_PATHS,
    STORED_FIELDS,
    build_schema_ddl,
    get_nested_value,
    first_by_key,
    group_by_key,
    instant,
    json_type,
    position,
    register_reference,
    too_long,
    values,
    year,
)

RESPONSE_DDL = (
    "request_id bigint, run_id bigint, poll_id bigint, requested_at timestamp, elapsed_ms int, http_status int, "
    "body, error_text"
)
MESSAGE_DDL = (
    "msg_offset bigint, msg_partition bigint, topic, msg_key binary, msg_value binary, msg_ts timestamp, "
    "msg_ts_type int"
)


def names(ddl: str) -> list[str]:
    return [column.split()[0] for column in ddl.split(", ")]


@register_reference(RESPONSE_DDL)
def api_source(t):
    return [values(r, names(RESPONSE_DDL)) for r in t.responses]


@register_reference(RESPONSE_DDL, "call_no bigint, start_ms bigint")
def api_poll_stream(t):
    return [
        values(r, [*names(RESPONSE_DDL), "call_no", "start_ms"])
        for r in loads.paced_calls(t)
        if r["call_no"] <= 10
    ]


@register_reference("request_id bigint, uuid, age int")
def unwrap_response(t):
    return [
        values(r, ["request_id", "uuid", "age"])
        for r in t.responses
        if r["profile"] is not None
    ]


@register_reference("outcome, n_responses bigint")
def skip_bad_records(t):
    return Counter(
        response_rejection_reason(r) or "accepted" for r in t.responses
    ).items()


@register_reference("request_id bigint", build_schema_ddl(FLAT_FIELDS))
def flatten_users(t):
    return loads.produce_users(t)


@register_reference("request_id bigint", build_schema_ddl(FLAT_FIELDS[1:7]))
def flatten_contacts(t):
    required = {
        path
        for path in PROFILE_PATHS
        if path.startswith(("name.", "location.", "gender", "email"))
    }
    return [
        values(r, ["request_id", *FLAT_FIELDS[1:7]])
        for r in t.responses
        if required.isdisjoint(r["missing"])
    ]


@register_reference("request_id bigint, uuid, id")
def derive_id(t):
    return [values(r, ["request_id", "uuid", "id"]) for r in t.identified]


@register_reference("request_id bigint, address")
def format_address(t):
    return [values(r, ["request_id", "address"]) for r in t.accepted]


@register_reference("request_id bigint, json_type, post_code")
def post_code_text(t):
    return [
        (
            r["request_id"],
            json_type(get_nested_value(r["profile"], "location.postcode")),
            r["post_code"],
        )
        for r in t.identified
    ]


@register_reference(build_schema_ddl(FLAT_FIELDS))
def snapshot_sink(t):
    return [values(r, FLAT_FIELDS) for r in t.accepted]


@register_reference("id, n_messages bigint, n_records bigint")
def publish_and_snapshot(t):
    return [
        (user_id, len(rows), len(rows))
        for user_id, rows in group_by_key(t.accepted, "id").items()
    ]


@register_reference(build_schema_ddl(FLAT_FIELDS))
def snapshot_scan(t):
    return [values(record, FLAT_FIELDS) for record in t.records]


@register_reference(MESSAGE_DDL)
def topic_source(t):
    return [values(m, names(MESSAGE_DDL)) for m in t.deliveries]


@register_reference(POSITION_DDL, "text")
def decode_value(t):
    for m in t.deliveries:
        is_text = m["msg_value"] is not None and message_fault(m) != "bad_utf8"
        yield *position(m), m["msg_value"].decode() if is_text else None


@register_reference(POSITION_DDL, "readable boolean", build_schema_ddl(FLAT_FIELDS))
def parse_json(t):
    return [
        (*position(m), isinstance(m["value"], dict), *values(m, FLAT_FIELDS))
        for m in t.deliveries
    ]


@register_reference(build_schema_ddl(FLAT_FIELDS))
def expand_message(t):
    return [
        values(m, FLAT_FIELDS) for m in t.deliveries if isinstance(m["value"], dict)
    ]


@register_reference(POSITION_DDL, "dob timestamp, registered_date timestamp")
def parse_timestamps(t):
    user_deliveries = [m for m in t.deliveries if m["id"] is not None]
    return [
        (*position(m), instant(m["dob"]), instant(m["registered_date"]))
        for m in user_deliveries
    ]


@register_reference(build_schema_ddl(FLAT_FIELDS, typed=True))
def stream_ingest(t):
    return [
        values(m, FLAT_FIELDS, typed=True)
        for m in t.deliveries
        if isinstance(m["value"], dict)
    ]


@register_reference(build_schema_ddl(STORED_FIELDS))
def table_projection(t):
    return [values(r, STORED_FIELDS) for r in t.accepted]


@register_reference(POSITION_DDL, "id")
def length_limits(t):
    return [(*position(m), m["id"]) for m in t.user_messages if too_long(m)]


@register_reference("id", POSITION_DDL)
def unique_key(t):
    return [
        (user_id, *position(m))
        for user_id, m in first_by_key(t.valid_messages).items()
        if user_id not in t.stored
    ]


@register_reference(build_schema_ddl(FLAT_FIELDS, typed=True))
def ensure_table(t):
    return [values(user, FLAT_FIELDS, typed=True) for user in t.users]


@register_reference(build_schema_ddl(STORED_FIELDS))
def micro_batch_sink(t):
    return [values(m, STORED_FIELDS) for m in first_by_key(t.valid_messages).values()]


@register_reference(build_schema_ddl(FLAT_FIELDS, typed=True), "run_id bigint")
def incremental_run(t):
    by_run = group_by_key([user for user in t.accepted if not too_long(user)], "run_id")
    users = first_by_key(user for run in t.runs for user in by_run[run["run_id"]])
    return [
        values(user, [*FLAT_FIELDS, "run_id"], typed=True) for user in users.values()
    ]


@register_reference(build_schema_ddl(STORED_FIELDS))
def jdbc_append(t):
    return micro_batch_sink(t)


@register_reference(build_schema_ddl(STORED_FIELDS))
def snapshot_load(t):
    return [
        values(r, STORED_FIELDS)
        for r in first_by_key(
            r for r in t.records if not record_rejection_reason(r)
        ).values()
    ]


@register_reference(build_schema_ddl(STORED_FIELDS, typed=True))
def table_scan(t):
    return loads.scan_database_table(t)


@register_reference("id, registered_date, registered_at timestamp")
def parse_stored_date(t):
    return [
        (user["id"], user["registered_date"], instant(user["registered_date"]))
        for user in t.users
    ]


@register_reference("id, reg_year int")
def registration_year(t):
    return [(user["id"], year(user)) for user in t.users]


@register_reference("total_users bigint")
def total_users(t):
    return [(len(t.users),)]


@register_reference("gender, n_users bigint")
def gender_counts(t):
    return rank_counts(count_by_section(t.users)["gender"])


@register_reference("gender, n_users bigint, share double")
def gender_share(t):
    counts = gender_counts(t)
    return [(gender, n, n / sum(n for _, n in counts)) for gender, n in counts]


@register_reference("post_code, n_users bigint")
def post_code_counts(t):
    return rank_counts(count_by_section(t.users)["post_code"])


@register_reference("post_code, n_users bigint")
def top_post_codes(t):
    return post_code_counts(t)[:10]


@register_reference("reg_year int, n_users bigint")
def registrations_by_year(t):
    return rank_counts(Counter(map(year, t.users)))


@register_reference("reg_year int, n_users bigint, place bigint")
def frequency_order(t):
    return [(*row, rank) for rank, row in enumerate(registrations_by_year(t), 1)]
