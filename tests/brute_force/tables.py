"""The tables as lists of dictionaries, and the formats inside their columns."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from functools import cached_property

import pyarrow.parquet as pq

FLAT_FIELDS = "id first_name last_name gender address post_code email username dob registered_date phone picture age".split()
STORED_FIELDS = [name for name in FLAT_FIELDS if name not in ("dob", "age")]
DETAIL_FIELDS = STORED_FIELDS[1:]
PROFILE_PATHS = (
    "gender name.first name.last location.street.number location.street.name location.city location.state "
    "location.country location.postcode email login.uuid login.username dob.date dob.age registered.date phone "
    "picture.medium"
).split()
MISSING = object()

# Query name -> (its columns, a function from Tables to its rows)
EXPECTED = {}


def register_reference(*columns: str):
    """Registers a brute-force version under its name. A column without a type is text."""

    def register(function):
        declared = [column.split() for group in columns for column in group.split(", ")]
        EXPECTED[function.__name__] = (
            [(name, (*kind, "string")[0]) for name, *kind in declared],
            function,
        )
        return function

    return register


def build_schema_ddl(names, typed=False) -> str:
    kinds = {"age": " int"} | dict.fromkeys(
        ["dob", "registered_date"], " timestamp" if typed else ""
    )
    return ", ".join(name + kinds.get(name, "") for name in names)


def values(row, names, typed=False) -> tuple:
    return tuple(
        instant(row.get(n)) if typed and n in ("dob", "registered_date") else row.get(n)
        for n in names
    )


def try_parse_json(text):
    def refuse(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text, parse_constant=refuse
        )
    except (TypeError, ValueError):
        return MISSING


def get_nested_value(value, path):
    for key in path.split("."):
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def as_text(value):
    if value is None or value is MISSING:
        return None
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def as_int(value):
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def json_type(value):
    names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return None if value is MISSING else names.get(type(value), "null")


def to_flat_user(value) -> dict:
    return {
        name: (as_int if name == "age" else as_text)(get_nested_value(value, name))
        for name in FLAT_FIELDS
    }


def instant(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)?)?",
        text or "",
        re.ASCII,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def year(user):
    registered = instant(user["registered_date"])
    return registered and registered.year


def country(user):
    pieces = (user["address"] or "").split(", ")
    return pieces[-1] if len(pieces) > 3 else None


def folded(text):
    return (text or "").strip(" ").lower() or None


def digits(text):
    return re.sub("[^0-9]", "", text or "") or None


def too_long(user) -> bool:
    return any(
        len(user.get(name) or "") > (2250 if name == "id" else 250)
        for name in STORED_FIELDS
    )


def group_by_key(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def first_by_key(rows, key="id") -> dict:
    return {value: group[0] for value, group in group_by_key(rows, key).items()}


def position(message) -> tuple:
    return message["msg_partition"], message["msg_offset"]


def flatten_profile(profile) -> dict:
    def text(path):
        return as_text(get_nested_value(profile, path))

    number, street, city, state, land = (str(text(path)) for path in PROFILE_PATHS[3:8])
    return {
        "id": (text("login.uuid") or "")[10:],
        "first_name": text("name.first"),
        "last_name": text("name.last"),
        "address": ", ".join([f"{number} {street}", city, state, land]),
        "post_code": text("location.postcode"),
        "username": text("login.username"),
        "dob": text("dob.date"),
        "registered_date": text("registered.date"),
        "picture": text("picture.medium"),
        "age": as_int(get_nested_value(profile, "dob.age")),
    } | {name: text(name) for name in ("gender", "email", "phone")}


class Tables:
    """The rows of a dataset. Messages, records and responses are in their order of arrival."""

    def __init__(self, folder: str):
        self.folder = folder
        self.users = self._read("stored_users")
        self.stored = first_by_key(self.users)
        self.contacts = list(first_by_key(self._read("contact_records")).values())
        self.commits = sorted(
            self._read("consumer_commits"),
            key=lambda c: (c["committed_at"], c["commit_id"]),
        )
        self.positions = {
            commit["msg_partition"]: commit["last_offset"] for commit in self.commits
        }
        self.runs = sorted(
            self._read("ingest_runs"),
            key=lambda run: (run["scheduled_at"], run["run_id"]),
        )

    def _read(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    @cached_property
    def deliveries(self):
        rows = sorted(
            self._read("topic_messages"), key=lambda row: (row["msg_ts"], position(row))
        )
        return [
            row
            | {"value": (value := try_parse_json(row["msg_value"]))}
            | to_flat_user(value)
            for row in rows
        ]

    @cached_property
    def messages(self):
        return list(first_by_key(self.deliveries, position).values())

    @cached_property
    def user_messages(self):
        return [message for message in self.messages if message["id"] is not None]

    @cached_property
    def valid_messages(self):
        return [message for message in self.user_messages if not too_long(message)]

    @cached_property
    def files(self):
        rows = sorted(
            self._read("snapshot_files"),
            key=lambda row: (row["written_at"], row["snapshot_id"]),
        )
        for row in rows:
            content = try_parse_json(row.pop("file_text"))
            elements = content if isinstance(content, list) else []
            row["elements"] = [
                row | {"pos": n, "value": e} | to_flat_user(e)
                for n, e in enumerate(elements, 1)
            ]
            row["readable"] = isinstance(content, list)
        return rows

    @cached_property
    def records(self):
        return [
            element
            for file in self.files
            for element in file["elements"]
            if element["id"] is not None
        ]

    @cached_property
    def responses(self):
        rows = sorted(self._read("api_responses"), key=lambda row: row["request_id"])
        for row in rows:
            row["value"] = try_parse_json(row["body"])
            results = get_nested_value(row["value"], "results")
            row["results"] = results if isinstance(results, list) else None
            row["profile"] = (
                results[0] if row["results"] and isinstance(results[0], dict) else None
            )
            row["missing"] = [
                path
                for path in PROFILE_PATHS
                if get_nested_value(row["profile"], path) is MISSING
            ]
            row["uuid"] = (
                uuid
                if isinstance(
                    uuid := get_nested_value(row["profile"], "login.uuid"), str
                )
                else None
            )
            row["failed"] = row["http_status"] != 200
            row.update(flatten_profile(row["profile"]))
        return rows

    @cached_property
    def accepted(self):
        return [row for row in self.identified if not row["missing"]]

    @cached_property
    def identified(self):
        return [row for row in self.responses if row["uuid"] is not None]
