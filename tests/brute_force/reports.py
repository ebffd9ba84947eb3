"""Brute-force reference implementations of the reports and monitors."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby

import numpy as np

from tests.brute_force.loads import POSITION_DDL
from tests.brute_force.tables import (
    DETAIL_FIELDS,
    FLAT_FIELDS,
    STORED_FIELDS,
    as_int,
    as_text,
    country,
    get_nested_value,
    digits,
    first_by_key,
    folded,
    group_by_key,
    instant,
    json_type,
    position,
    register_reference,
    values,
    year,
)

MILLISECOND = timedelta(milliseconds=1)


def rank_counts(counts: Counter) -> list:
    return sorted(
        ((key, n) for key, n in counts.items() if key is not None),
        key=lambda item: (-item[1], item[0]),
    )


def count_by_section(users) -> dict[str, Counter]:
    return {
        "total": Counter({"all": len(users)}),
        "gender": Counter(user["gender"] for user in users),
        "post_code": Counter(user["post_code"] for user in users),
        "year": Counter(str(year(user)) for user in users if year(user)),
    }


def month_number(user):
    registered_at = instant(user["registered_date"])
    return registered_at and registered_at.year * 12 + registered_at.month - 1


def first_day_of_month(month: int) -> date:
    return date(month // 12, month % 12 + 1, 1)


def capped_edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, capped at 2."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return 0 if a == b else 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else 2


def cluster_users(users) -> list[list[dict]]:
    by_email = group_by_key(users, lambda u: folded(u["email"]))
    by_phone = group_by_key(users, lambda u: digits(u["phone"]))
    by_email[None], by_phone[None] = [], []
    visited, clusters = set(), []
    for start in users:
        members, stack = [], [start]
        while stack:
            if (user := stack.pop())["id"] not in visited:
                visited.add(user["id"])
                members.append(user)
                stack += by_email.pop(folded(user["email"]), []) + by_phone.pop(
                    digits(user["phone"]), []
                )
        clusters.append(sorted(members, key=lambda user: user["id"]))
    return [members for members in clusters if members]


@register_reference("section, label, n_users bigint, share double, place int")
def dashboard_report(t):
    for section, counts in count_by_section(t.users).items():
        rows = rank_counts(counts)[: 10 if section == "post_code" else None]
        for rank, (label, n) in enumerate(rows, 1):
            yield section, label, n, (
                n / sum(n for _, n in rows) if section == "gender" else None
            ), rank


@register_reference("section, label, n_users bigint")
def stream_dashboard(t):
    for section, counts in count_by_section(
        first_by_key(t.valid_messages).values()
    ).items():
        yield from (
            (section, *row)
            for row in rank_counts(counts)[: 10 if section == "post_code" else None]
        )


@register_reference("section, label, n_before bigint, n_added bigint, n_after bigint")
def refresh_dashboard_counts(t):
    before = count_by_section(t.users)
    for section, counts in count_by_section(
        [
            m
            for user_id, m in first_by_key(t.valid_messages).items()
            if user_id not in t.stored
        ]
    ).items():
        for label, n in rank_counts(+counts):
            yield section, label, before[section][label], n, before[section][label] + n


@register_reference("grouped_by, gender, reg_year int, country, n_users bigint")
def dashboard_cube(t):
    dimensions = ["gender", "reg_year", "country"]
    counts = Counter({("", None, None, None): 0})
    for user in t.users:
        cell = dict(zip(dimensions, (user["gender"], year(user), country(user))))
        for grouping_set in (
            subset for size in range(4) for subset in combinations(dimensions, size)
        ):
            counts[
                (
                    ",".join(grouping_set),
                    *(
                        cell[name] if name in grouping_set else None
                        for name in dimensions
                    ),
                )
            ] += 1
    return [(*key, n) for key, n in counts.items()]


@register_reference(
    "id, row_no bigint, page_no bigint, first_name, last_name, gender, address, post_code, email, username",
    "registered_date timestamp, phone, picture",
)
def page_user_listing(t):
    by_id = sorted(t.users, key=lambda user: user["id"])
    dated_users = sorted(
        filter(year, by_id),
        key=lambda user: instant(user["registered_date"]),
        reverse=True,
    )
    for n, user in enumerate(dated_users + [user for user in by_id if not year(user)]):
        yield user["id"], n + 1, n // 100 + 1, *values(user, DETAIL_FIELDS, typed=True)


@register_reference("post_code, n_users bigint, place bigint")
def post_code_frequencies(t):
    return [
        (*row, rank)
        for rank, row in enumerate(
            rank_counts(count_by_section(t.users)["post_code"]), 1
        )
    ]


@register_reference("country, post_code, n_users bigint, share double, place int")
def top_post_codes_by_country(t):
    for country_name, users in group_by_key(t.users, country).items():
        rows = (
            rank_counts(Counter(user["post_code"] for user in users))
            if country_name is not None
            else []
        )
        for rank, (post_code, n) in enumerate(rows[:10], 1):
            yield country_name, post_code, n, n / sum(n for _, n in rows), rank


@register_reference(
    "reg_month date, n_users bigint, total_users bigint, yearly_ratio double"
)
def monthly_registration_growth(t):
    counts = Counter(filter(None, map(month_number, t.users)))
    total = 0
    for month in range(min(counts, default=1), max(counts, default=0) + 1):
        total += counts[month]
        yield first_day_of_month(month), counts[month], total, (
            counts[month] / counts[month - 12] if counts[month - 12] else None
        )


@register_reference("country, reg_month date, forecast double")
def forecast_registrations(t):
    users = [user for user in t.users if country(user) is not None and year(user)]
    months = range(
        min(map(month_number, users), default=0),
        max(map(month_number, users), default=0) + 1,
    )
    for country_name, country_users in group_by_key(users, country).items():
        counts = Counter(map(month_number, country_users))
        coefficients = np.polyfit(
            range(len(months)),
            [counts[month] for month in months],
            min(1, len(months) - 1),
        )
        for step in range(len(months), len(months) + 12):
            yield country_name, first_day_of_month(months[0] + step), max(
                0.0, float(np.polyval(coefficients, step))
            )


@register_reference(
    "age_band int, n_female bigint, n_male bigint, n_other bigint, n_users bigint"
)
def age_gender_pyramid(t):
    def get_age_band(message):
        return (
            message["age"] // 10 * 10
            if message["age"] is not None and message["age"] >= 0
            else None
        )

    for age_band, users in group_by_key(
        first_by_key(t.user_messages).values(), get_age_band
    ).items():
        counts = Counter(user["gender"] for user in users)
        yield age_band, counts["female"], counts["male"], len(users) - counts[
            "female"
        ] - counts["male"], len(users)


@register_reference(
    "reg_year int, n_users bigint, mean_age double, p25_age double, p50_age double, p75_age double"
)
def signup_age_by_year(t):
    date_pairs = [
        values(m, ["dob", "registered_date"], typed=True)
        for m in first_by_key(t.user_messages).values()
    ]
    for reg_year, cohort in group_by_key(
        [(b, r) for b, r in date_pairs if b and r and b <= r], lambda pair: pair[1].year
    ).items():
        ages = [
            (registered_at - dob) / timedelta(days=365.25)
            for dob, registered_at in cohort
        ]
        yield reg_year, len(ages), sum(ages) / len(ages), *map(
            float, np.quantile(ages, [0.25, 0.5, 0.75])
        )


@register_reference(
    "depth int, country, state, city, n_users bigint, parent_share double"
)
def location_rollup(t):
    counts = Counter({(): 0})
    for r in first_by_key(t.identified, "uuid").values():
        location = tuple(
            as_text(get_nested_value(r["profile"], f"location.{level}"))
            for level in ("country", "state", "city")
        )
        counts.update(location[:depth] for depth in range(4))
    return [
        (
            len(key),
            *(*key, None, None, None)[:3],
            n,
            n / counts[key[:-1]] if key else None,
        )
        for key, n in counts.items()
    ]


@register_reference(
    "id, complete boolean, street_number, street_name, city, state, country"
)
def split_addresses(t):
    for user in t.users:
        parts = [None] * 5
        if country(user) is not None:
            street, *location = user["address"].rsplit(", ", 3)
            parts = [
                *(
                    street.split(" ", 1)
                    if re.match("([0-9]+|None) ", street)
                    else (None, street)
                ),
                *location,
            ]
        yield user["id"], country(user) is not None, *(
            None if part == "None" else part for part in parts
        )


@register_reference(
    "field_name, n_values bigint, max_length int, n_over_limit bigint, n_over_50 bigint"
)
def length_limit_audit(t):
    for name in STORED_FIELDS:
        lengths, limit = [len(m[name]) for m in t.messages if m[name] is not None], (
            2250 if name == "id" else 250
        )
        yield name, len(lengths), max(lengths, default=None), sum(
            n > limit for n in lengths
        ), sum(n > 50 for n in lengths)


@register_reference(
    "in_topic boolean, in_snapshot boolean, in_table boolean, n_ids bigint, least_id"
)
def reconcile_stores(t):
    stores = [set(first_by_key(rows)) for rows in (t.user_messages, t.records, t.users)]
    groups = group_by_key(
        set().union(*stores),
        lambda user_id: tuple(user_id in store for store in stores),
    )
    return [
        (*presence_flags, len(ids), min(ids)) for presence_flags, ids in groups.items()
    ]


@register_reference("id, field_name, stored_value, topic_value")
def stale_stored_fields(t):
    for user_id, latest_message in first_by_key(reversed(t.user_messages)).items():
        for name in DETAIL_FIELDS if user_id in t.stored else []:
            if values(latest_message, [name], typed=True) != values(
                t.stored[user_id], [name], typed=True
            ):
                yield user_id, name, t.stored[user_id][name], latest_message[name]


@register_reference(
    "id, n_deliveries bigint, n_messages bigint, n_profiles bigint, first_ts timestamp, last_ts timestamp"
)
def repeated_id_report(t):
    for user_id, rows in group_by_key(t.deliveries, "id").items():
        if user_id is not None and len(rows) > 1:
            n_profiles = len({values(m, DETAIL_FIELDS) for m in rows})
            yield user_id, len(rows), len(
                first_by_key(rows, position)
            ), n_profiles, rows[0]["msg_ts"], rows[-1]["msg_ts"]


@register_reference("id, n_uuids bigint, n_responses bigint, kept_uuid")
def id_collisions(t):
    for user_id, rows in group_by_key(t.identified, "id").items():
        if len(first_by_key(rows, "uuid")) > 1:
            yield user_id, len(first_by_key(rows, "uuid")), len(rows), rows[0]["uuid"]


@register_reference(
    "msg_day date, field_name, json_type, n_messages bigint, declared boolean"
)
def message_schema_drift(t):
    objects = [m for m in t.messages if isinstance(m["value"], dict)]
    counts = Counter(
        (m["msg_ts"].date(), key, json_type(value))
        for m in objects
        for key, value in m["value"].items()
    )
    return [(*key, n, key[1] in FLAT_FIELDS) for key, n in counts.items()]


@register_reference(
    "country, n_users bigint, n_with_code bigint, n_lost bigint, lost_share double"
)
def post_code_type_loss(t):
    profiles = [r["profile"] for r in first_by_key(t.identified, "uuid").values()]
    for country_name, group in group_by_key(
        profiles, lambda profile: as_text(get_nested_value(profile, "location.country"))
    ).items():
        codes = [
            code
            for profile in group
            if as_text(code := get_nested_value(profile, "location.postcode"))
            is not None
        ]
        n_lost = sum(as_int(code) is None for code in codes)
        yield country_name, len(group), len(codes), n_lost, (
            n_lost / len(codes) if codes else None
        )


@register_reference(
    "field_name, n_null bigint, n_blank bigint, n_distinct bigint, min_length int, max_length int",
    "top_value, top_count bigint",
)
def users_column_profile(t):
    for name in STORED_FIELDS:
        non_nulls = [user[name] for user in t.users if user[name] is not None]
        length_range = min(map(len, non_nulls), default=None), max(
            map(len, non_nulls), default=None
        )
        most_common = (rank_counts(Counter(non_nulls)) or [(None, 0)])[0]
        n_blank = sum(not text.strip(" ") for text in non_nulls)
        yield name, len(t.users) - len(non_nulls), n_blank, len(
            set(non_nulls)
        ), *length_range, *most_common


@register_reference(POSITION_DDL, "id, stated_age int, true_age int")
def age_mismatches(t):
    for m in t.user_messages:
        if (dob := instant(m["dob"])) and m["age"] is not None:
            msg_ts = m["msg_ts"]
            if m["age"] != (
                age := msg_ts.year
                - dob.year
                - ((msg_ts.month, msg_ts.day) < (dob.month, dob.day))
            ):
                yield *position(m), m["id"], m["age"], age


@register_reference(
    "msg_partition bigint, first_missing bigint, last_missing bigint, n_missing bigint"
)
def offset_gaps(t):
    positions = sorted(map(position, t.messages))
    return [
        (p, a + 1, b - 1, b - a - 1)
        for (p, a), (q, b) in zip(positions, positions[1:])
        if p == q and b > a + 1
    ]


@register_reference(
    "msg_partition bigint, committed_offset bigint, end_offset bigint, n_pending bigint, oldest_pending timestamp"
)
def consumer_lag(t):
    messages = group_by_key(t.messages, "msg_partition")
    for partition in {*messages, *t.positions}:
        pending = [
            m["msg_ts"]
            for m in messages[partition]
            if m["msg_offset"] > t.positions.get(partition, -math.inf)
        ]
        end_offset = max((m["msg_offset"] for m in messages[partition]), default=None)
        yield partition, t.positions.get(partition), end_offset, len(pending), min(
            pending, default=None
        )


@register_reference(POSITION_DDL, "committed_at timestamp, delay_ms bigint")
def message_commit_delay(t):
    commits = group_by_key(t.commits, "msg_partition")
    for m in t.messages:
        commit_times = [
            c["committed_at"]
            for c in commits[m["msg_partition"]]
            if c["last_offset"] >= m["msg_offset"]
        ]
        committed_at = min(commit_times, default=None)
        yield *position(m), committed_at, committed_at and (
            committed_at - m["msg_ts"]
        ) // MILLISECOND


@register_reference(
    POSITION_DDL, "msg_ts timestamp, newest_before timestamp, late_ms bigint"
)
def late_messages(t):
    for messages in group_by_key(
        sorted(t.messages, key=position), "msg_partition"
    ).values():
        max_event_time = messages[0]["msg_ts"]
        for m in messages:
            if max_event_time - m["msg_ts"] > timedelta(seconds=60):
                yield *position(m), m["msg_ts"], max_event_time, (
                    max_event_time - m["msg_ts"]
                ) // MILLISECOND
            max_event_time = max(max_event_time, m["msg_ts"])


@register_reference(
    "run_id bigint, run_state, n_polls bigint, n_requests bigint, n_failed bigint, p50_ms int, p95_ms int",
    "n_snapshots bigint, hours_missed bigint",
)
def run_health(t):
    responses = group_by_key(t.responses, "run_id")
    files = group_by_key(t.files, "run_id")
    for previous, run in zip(t.runs[:1] + t.runs, t.runs):
        rows = responses[run["run_id"]]
        latencies = sorted(r["elapsed_ms"] for r in rows if r["elapsed_ms"] is not None)
        percentiles = [
            latencies[math.ceil(pct * len(latencies) / 100) - 1] if latencies else None
            for pct in (50, 95)
        ]
        hours_missed = max(
            0,
            (run["scheduled_at"] - previous["scheduled_at"]) // timedelta(hours=1) - 1,
        )
        counts = (
            len(first_by_key(rows, "poll_id")),
            len(rows),
            sum(r["failed"] for r in rows),
        )
        yield run["run_id"], run["run_state"], *counts, *percentiles, len(
            files[run["run_id"]]
        ), hours_missed


@register_reference(
    "first_request_id bigint, poll_id bigint, n_failed bigint, started_at timestamp, ended_at timestamp",
    "recovered boolean",
)
def request_failure_streaks(t):
    for poll_id, rows in group_by_key(
        sorted(t.responses, key=lambda r: r["requested_at"]), "poll_id"
    ).items():
        for failed, streak in (
            (failed, list(streak))
            for failed, streak in groupby(rows, lambda r: r["failed"])
        ):
            if failed and len(streak) >= 3:
                time_range = streak[0]["requested_at"], streak[-1]["requested_at"]
                yield streak[0]["request_id"], poll_id, len(
                    streak
                ), *time_range, streak[-1] is not rows[-1]


@register_reference(
    "address_key, n_users bigint, n_last_names bigint, first_registered timestamp, last_registered timestamp"
)
def shared_addresses(t):
    for key, users in group_by_key(
        [u for u in t.users if country(u) is not None], lambda u: folded(u["address"])
    ).items():
        last_names = {
            user["last_name"].lower() for user in users if user["last_name"] is not None
        }
        reg_times = [instant(user["registered_date"]) for user in users if year(user)]
        if len(users) > 1:
            yield key, len(users), len(last_names), min(reg_times, default=None), max(
                reg_times, default=None
            )


@register_reference("kind, identifier, n_users bigint, least_id")
def shared_identifiers(t):
    for kind, normalize in (("email", folded), ("username", folded), ("phone", digits)):
        for identifier, pairs in group_by_key(
            [(normalize(user[kind]), user["id"]) for user in t.users], 0
        ).items():
            if identifier and len(pairs) > 1:
                yield kind, identifier, len(pairs), min(pairs)[1]


@register_reference("contact_id, user_id, matched_on, n_candidates bigint")
def match_contacts_to_users(t):
    def get_match_keys(person):
        name_address = [
            folded(person[name]) for name in ("first_name", "last_name", "address")
        ]
        return [
            key
            for key in (
                ("email", folded(person["email"])),
                ("name_address", *name_address),
            )
            if all(key)
        ]

    index = group_by_key(
        [(key, user["id"]) for user in t.users for key in get_match_keys(user)], 0
    )
    for contact in t.contacts:
        matches = [
            (min(index[key])[1], key[0], len(index[key]))
            for key in get_match_keys(contact)
            if key in index
        ]
        yield contact["id"], *(matches or [(None, "none", 0)])[0]


@register_reference("id_a, id_b, post_code, distance int")
def similar_name_pairs(t):
    candidates = [
        user
        for user in t.users
        if user["first_name"] and user["last_name"] and user["post_code"]
    ]
    for post_code, users in group_by_key(candidates, "post_code").items():
        names = sorted(
            (user["id"], f"{user['first_name']} {user['last_name']}".lower())
            for user in users
        )
        for (id_a, name_a), (id_b, name_b) in combinations(names, 2):
            if (distance := capped_edit_distance(name_a, name_b)) <= 1:
                yield id_a, id_b, post_code, distance


@register_reference("id, cluster_id, cluster_size bigint")
def identity_clusters(t):
    return [
        (user["id"], members[0]["id"], len(members))
        for members in cluster_users(t.users)
        for user in members
    ]


@register_reference(
    "person_id, n_users bigint, first_registered timestamp",
    "first_name, last_name, gender, address, post_code, email, phone",
)
def merge_duplicate_people(t):
    for members in cluster_users(t.users):
        dated_users = sorted(
            filter(year, members),
            key=lambda user: instant(user["registered_date"]),
            reverse=True,
        )
        newest_first = dated_users + [user for user in members if not year(user)]
        details = (
            next((user[name] for user in newest_first if folded(user[name])), None)
            for name in (
                "first_name",
                "last_name",
                "gender",
                "address",
                "post_code",
                "email",
                "phone",
            )
        )
        yield members[0]["id"], len(members), (
            instant(dated_users[-1]["registered_date"]) if dated_users else None
        ), *details


@register_reference(
    "hour_start timestamp, n_messages bigint, n_damaged bigint, n_users bigint, n_new_users bigint"
)
def stream_hourly_traffic(t):
    seen_ids = set()
    for hour, rows in group_by_key(
        t.messages, lambda m: m["msg_ts"].replace(minute=0, second=0, microsecond=0)
    ).items():
        ids = {m["id"] for m in rows} - {None}
        yield hour, len(rows), sum(m["id"] is None for m in rows), len(ids), len(
            ids - seen_ids
        )
        seen_ids |= ids


@register_reference(
    "window_start timestamp, n_requests bigint, n_failed bigint, failure_rate double, mean_elapsed_ms double"
)
def stream_failure_rate(t):
    def get_window_starts(ts):
        latest_start = ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0)
        return [latest_start - timedelta(minutes=15 * n) for n in range(4)]

    for start, pairs in group_by_key(
        [(s, r) for r in t.responses for s in get_window_starts(r["requested_at"])], 0
    ).items():
        n_failed = sum(r["failed"] for _, r in pairs)
        latencies = [r["elapsed_ms"] for _, r in pairs if r["elapsed_ms"] is not None]
        yield start, len(pairs), n_failed, n_failed / len(pairs), (
            sum(latencies) / len(latencies) if latencies else None
        )


@register_reference("id, burst_start timestamp, burst_end timestamp, n_messages bigint")
def stream_resend_bursts(t):
    for user_id, messages in group_by_key(t.user_messages, "id").items():
        bursts = []
        for ts in (m["msg_ts"] for m in messages):
            if not bursts or ts - bursts[-1][-1] > timedelta(minutes=5):
                bursts.append([])
            bursts[-1].append(ts)
        yield from (
            (user_id, burst[0], burst[-1], len(burst))
            for burst in bursts
            if len(burst) > 1
        )


@register_reference(POSITION_DDL, "id, email, n_others bigint, other_id")
def stream_email_conflicts(t):
    by_email = group_by_key(t.users, lambda user: folded(user["email"]))
    for m in t.user_messages:
        if (email := folded(m["email"])) and (
            other_ids := {user["id"] for user in by_email[email]} - {m["id"]}
        ):
            yield *position(m), m["id"], email, len(other_ids), min(other_ids)


@register_reference(
    "snapshot_id bigint, n_records bigint, n_confirmed bigint, n_unconfirmed bigint"
)
def stream_delivery_check(t):
    messages_by_id = group_by_key(t.user_messages, "id")
    for snapshot_id, records in group_by_key(t.records, "snapshot_id").items():
        end = records[0]["written_at"]
        n_confirmed = sum(
            any(
                end - timedelta(seconds=60) <= m["msg_ts"] <= end
                for m in messages_by_id[r["id"]]
            )
            for r in records
        )
        yield snapshot_id, len(records), n_confirmed, len(records) - n_confirmed
