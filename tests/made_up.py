"""Synthetic test data: fake users and deliberately malformed response bodies, messages and files."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.schemas import CONTACT_FIELDS, PROFILE_PATHS, TABLE_FIELDS
from rollcall.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 12, 31, 22, tzinfo=timezone.utc)

DATES = [
    "2011-04-09T17:02:45.310Z",
    "2011-04-09 17:02:45.31+00",
    "2011-04-09T19:02:45.310+02:00",
    "2018-12-31T23:59:59.9999999Z",
    "2018-12-31T20:30:00-05:00",
    "2019-01-01T03:00:00+09",
    "2019-09-29 02:50:00",
    "2020-02-29",
    "1969-12-31T23:59:59.999Z",
    "1952-01-01T00:00:00Z",
    "2019-02-30T10:00:00.000Z",
    "2019-01-01T24:00:00Z",
    "2019-01-01T10:00Z",
    "2019-01-01\n",
    " 2019-01-01",
    "0000-01-01",
    "2019",
    "unknown",
    "",
    None,
]
NAMES = [
    "Ana",
    "ana",
    "Anna",
    "Annna",
    "Naa",
    "Zoé",
    "Zoe\u0301",
    "Zo𐐷",
    "D'Arcy",
    'A "B" \\',
    "آرش",
    " ",
    "",
    None,
]
ADDRESSES = [
    "1 Elm St, Ton, Shire, Landia",
    " 1 ELM St, Ton, Shire, Landia ",
    "None Oak, Upper, Way, Ton, None, Isles",
    "12a Line\nBreak, Ton, Shire, None",
    "7 None, , , ",
    "None, Ton, Shire, Isles",
    "٣ شارع, Ton, Shire, Landia",
    "5 Cut, Short, ",
    "",
    None,
]
MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[]",
    b"ping",
    b"12",
    b'"text"',
    b'[{"id": "in-array"}]',
    b' [ {"id": "in-array", "last_name": "Lat\xedn"}\n]\n',
    b'[{"id": "u5"}]',
    b'[{"id": "one"}, {"id": "two"}]',
    b'[[{"id": "nested"}]]',
    b'{"id": "cut-off", "first_na',
    b'{"id": "trailing"} junk',
    b'{"id": "one"}{"id": "two"}',
    b'{"id": "one"}, {"id": "two"}',
    b'{"id": "bracket"}]',
    b'{"id": "reopened"}],"x":[1',
    b'{"id": "closed"}],"closed":true} junk',
    b'{}],"enclosed":[{"id": "second-key"}',
    b"{'id': 'single-quoted'}",
    b'{"id": "comma",}',
    b'{"id": "nan", "age": NaN}',
    b'{"id": "raw\n, "x": 1}',
    b'{"id": "bad-bytes\xff"}',
    b'{"ID": "wrong-case"}',
    b'{"id": null}',
    b' {"id": "padded"}\n',
    b'{"id": "first", "id": "second", "age": 1, "age": "2"}',
    b'{"id": 7, "phone": 12345678901, "gender": true, "age": {"years": 3}, "tags": [1], "meta": {"id": "inner"}}',
]
# Non-string values for string fields, which a naive parser would reformat.
NON_STRING_VALUES = {
    "id": 7.0,
    "first_name": {"b": 1, "a": [2.0, "x"]},
    "last_name": [],
    "phone": 10**25,
    "post_code": -1.25,
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_user(user_id, **overrides) -> dict:
    """Build a flattened user record with valid defaults."""
    return {
        "id": user_id,
        "first_name": "Ana",
        "last_name": "Bel",
        "gender": "female",
        "address": ADDRESSES[0],
        "post_code": "01234",
        "email": f"{str(user_id)[:30]}@mail.example",
        "username": "ana1",
        "dob": "1980-05-05T10:00:00.000Z",
        "registered_date": DATES[0],
        "phone": None,
        "picture": "https://pictures.example/1.jpg",
        "age": 44,
    } | overrides


def stored(user_id, **overrides) -> dict:
    return {name: make_user(user_id, **overrides)[name] for name in TABLE_FIELDS}


def make_message(offset: int, value, seconds: float = 0, partition: int = 0) -> dict:
    encoded = (
        json.dumps(value, ensure_ascii=offset % 2 == 0).encode()
        if isinstance(value, dict)
        else value
    )
    envelope = {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "users_created",
        "msg_ts_type": 0,
    }
    return envelope | {"msg_value": encoded, "msg_ts": at(seconds)}


def make_profile(uuid, **location_overrides) -> dict:
    """Build a complete profile in the API response format."""
    location = {
        "street": {"number": 1, "name": "Elm St"},
        "city": "Ton",
        "state": "Shire",
        "country": "Landia",
    }
    return {
        "gender": "female",
        "name": {"title": "Ms", "first": "Zoé", "last": "Bel"},
        "location": location | {"postcode": 1234} | location_overrides,
        "email": None,
        "login": {"uuid": uuid, "username": "zoe1"},
        "dob": {"date": "1960-01-01T00:00:00.000Z", "age": 64},
        "registered": {"date": DATES[0]},
        "phone": "012-345",
        "picture": {"medium": "https://pictures.example/1.jpg"},
    }


def make_response(request_id: int, body, run_id: int = 1, **overrides) -> dict:
    text = (
        json.dumps({"results": [body], "info": {}}) if isinstance(body, dict) else body
    )
    metadata = {
        "poll_id": 1,
        "requested_at": at(request_id),
        "elapsed_ms": 100,
        "http_status": 200,
    }
    return (
        {"request_id": request_id, "run_id": run_id, "body": text}
        | metadata
        | overrides
    )


def snapshot(snapshot_id: int, content, seconds: float = 0) -> dict:
    text = (
        json.dumps(content, indent=4, ensure_ascii=False)
        if isinstance(content, list)
        else content
    )
    return {
        "snapshot_id": snapshot_id,
        "run_id": snapshot_id % 9,
        "written_at": at(seconds),
        "file_text": text,
    }


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of three Parquet files. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        for part in range(3):
            write_table(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                tables.get(table, [])[part::3],
            )
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build small tables with ties, duplicates, boundary values and malformed data. One hot id has a third of the messages."""
    rng = random.Random(seed)
    ids = [f"u{n}" for n in range(90)] + [
        "",
        " ",
        "U1",
        "u1 ",
        "u70 ",
        "o'id",
        "\uffff",
        "𐐷",
        "𐐷" * 2250,
    ]
    users = [
        {name: _as_text(_edge_case_user(rng, i)[name]) for name in TABLE_FIELDS}
        for i in ids[:60] + ids[-8::2]
    ]
    contacts = [
        {name: rng.choice(users)[name] for name in CONTACT_FIELDS}
        | {"id": f"c{n}", **overrides}
        for n, overrides in enumerate(
            [{}] * 20
            + [{"email": e} for e in ("new@x", " NEW@x", "b@x", "c@x", None) * 2]
        )
    ]
    contacts += [
        {n: u[n] for n in CONTACT_FIELDS} | {"id": f"k{u['id'][:5]}", "email": "z"}
        for u in users[:20]
    ]
    contacts += [contacts[0] | {"id": "u1", "email": "d@x"}]
    contacts += [contacts[0] | {"id": "a", "email": "b@x", "gender": "x" * 251}]
    commits = [
        (0, 30, 50),
        (0, 10, 50),
        (0, 20, 40),
        (0, 30, 10),
        (1, 2**31 + 2**14, 900),
        (1, 5, 20),
        (9, 1, 0),
    ]
    hours = [0, 1, 1, 2, 5.5, 7, 30, 31]
    return {
        "stored_users": users
        + [dict.fromkeys(TABLE_FIELDS) | {"id": i} for i in ("only-id", "only-id ")],
        "contact_records": contacts + contacts[:4],
        "topic_messages": _edge_case_messages(rng, ids + ["x" * 2251]),
        "snapshot_files": _edge_case_snapshots(
            rng, ids + ["x" * 2251, "unsent", "cut-off", None]
        ),
        "api_responses": _edge_case_responses(rng, ids),
        "consumer_commits": [
            {
                "commit_id": n,
                "msg_partition": partition,
                "last_offset": offset,
                "committed_at": at(seconds),
            }
            for n, (partition, offset, seconds) in enumerate(commits)
        ],
        "ingest_runs": [
            {
                "run_id": run_id,
                "scheduled_at": at(3600 * hour),
                "run_state": rng.choice(["success", "failed", None]),
            }
            for run_id, hour in zip([3, 2, 1, 5, 4, 6, 20, 7], hours)
        ],
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def _as_text(value):
    return None if value is None else str(value)


def _edge_case_user(rng: random.Random, user_id) -> dict:
    return make_user(
        user_id,
        first_name=rng.choice(NAMES),
        last_name=rng.choice(["Bel", "Bel", "BEL", "Bell", "Ble", "𐐷" * 250, "", None]),
        gender=rng.choice(["female", "male", "male ", "Female", "", None]),
        address=rng.choice(ADDRESSES),
        post_code=rng.choice(
            [11111] * 9 + ["11111", "01234", "K1A 0B1", "", None, None, *range(12)]
        ),
        email=rng.choice(
            [f"m{rng.randrange(40)}@x", f" M{rng.randrange(40)}@X ", "hot@x", " ", None]
        ),
        username=rng.choice(["ana1", " Ana1", "hot@x", "", None, f"n{rng.random()}"]),
        dob=rng.choice(
            DATES + ["1952-01-01T00:00:00Z", "1960-02-29", "1990-12-31"] * 4
        ),
        registered_date=rng.choice(DATES),
        phone=rng.choice(
            [
                *(
                    template.format(rng.randrange(40))
                    for template in ("(0{})", "0-{}", "{}")
                ),
                "n/a",
                "٣",
                None,
            ]
        ),
        age=rng.choice(
            [
                0,
                9,
                10,
                34,
                64,
                72,
                73,
                -1,
                2**31 - 1,
                2**31,
                41.0,
                41.5,
                "41",
                True,
                None,
            ]
        ),
    )


def _edge_case_seconds(rng: random.Random) -> float:
    """Return a time offset on, or one microsecond from, a minute, burst, hour, day or year boundary."""
    start = rng.choice([0, 0, 0, 3600, 7200, 86400 * 6, 86400 * 7])
    return start + 60 * rng.randrange(30) + rng.choice([0, 0, 1e-6, -1e-6])


def _edge_case_messages(rng: random.Random, ids: list[str]) -> list[dict]:
    hot_profiles = [_edge_case_user(rng, "hot") for _ in range(2)]
    values = [
        _edge_case_user(rng, rng.choice(ids)) for _ in range(170)
    ] + MALFORMED_VALUES
    values += [
        make_user("long", picture="é" * 251),
        make_user("long"),
        make_user("u2", post_code="9" * 251),
        {"id": "u3"},
    ]
    values += [make_user(None) | NON_STRING_VALUES]
    values += [rng.choices(hot_profiles, [4, 1])[0] for _ in range(100)]
    rng.shuffle(values)
    offsets = {0: 0, 1: 2**31, 2: 2**14 - 20}
    rows = []
    for value in values:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 2**15])
        rows.append(
            make_message(offsets[partition], value, _edge_case_seconds(rng), partition)
        )
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _edge_case_snapshots(rng: random.Random, ids: list) -> list[dict]:
    without_phone = {
        name: value for name, value in make_user("no-phone").items() if name != "phone"
    }
    ids = ids[55:] + ["hot"] * 9
    contents = [
        [_edge_case_user(rng, rng.choice(ids)) for _ in range(rng.randrange(8))]
        for _ in range(30)
    ]
    contents += [
        None,
        "",
        "[]",
        " [ ] ",
        "null",
        json.dumps(make_user("lone")),
        '[{"id": "a"}, {"id',
        '[{"id": "b"}] junk',
    ]
    contents += [
        [make_user("s1"), None, make_user("s2")],
        [
            make_user("s3"),
            json.dumps(make_user("double-encoded")),
            [make_user("nested")],
            5,
        ],
        [make_user("s4"), without_phone],
        [make_user("s5"), make_user("s6"), make_user("s5", first_name="Changed")],
        [make_user("s7", address="x" * 251), make_user("s7"), make_user(8)],
        '[{"id": "first", "id": "last"}]',
        '[{"id": "z"}],"end of envelope"] junk',
        '[{"id": "y"}],[{"id": "z"}]',
        [make_user("s8"), make_user(None) | NON_STRING_VALUES],
        [make_user(f"u{n}", post_code=n) for n in range(0, 60, 2)],
    ]
    return [
        snapshot(n, content, _edge_case_seconds(rng))
        for n, content in enumerate(contents + contents[:2])
    ]


def _edge_case_responses(rng: random.Random, ids: list[str]) -> list[dict]:
    def make_edge_case_profile() -> dict:
        profile = make_profile(
            rng.choice(["0123456789", "abcdefghi𐐷"]) + rng.choice(ids + ["x" * 2251]),
            city=rng.choice(["Ton", "Vil", None, "x" * 250]),
            state=rng.choice(["Shire", None]),
            country=rng.choice(["Landia", "Isles", "None", "", None]),
            postcode=rng.choice([1234, "1234", "01234", "K1A", 2**31, None]),
        )
        profile["registered"]["date"] = rng.choice(DATES)
        return profile | {"dob": {"date": None, "age": rng.choice([3, "3", 3.5])}}

    def make_malformed_profile(path: str, *replacement) -> dict:
        profile = node = make_edge_case_profile()
        *parents, leaf = path.split(".")
        for name in parents:
            node = node[name]
        del node[leaf]
        node.update({leaf: value for value in replacement})
        return profile

    bodies = [make_edge_case_profile() for _ in range(120)] + [
        make_profile(uuid) for uuid in ("short", "tiny", "", 12345678901234)
    ]
    bodies += [make_malformed_profile(path) for path in PROFILE_PATHS] + [
        make_malformed_profile(path, None) for path in PROFILE_PATHS
    ]
    bodies += [
        make_malformed_profile(path, value)
        for path in ("name", "location.street", "login")
        for value in (None, "text", [])
    ]
    valid_json = json.dumps(make_profile("0123456789whole"))
    bodies += [None, None, "", " ", "<html>", "null", "5", '"text"', "[]", "{}"]
    edge_case_results = [
        "[]",
        "[null]",
        valid_json,
        f"[{valid_json}, 5]",
        f"[5, {valid_json}]",
        "[{}]",
    ]
    bodies += [f'{{"results": {results}}}' for results in edge_case_results]
    bodies += [
        f'{{"results": [{valid_json}]}} junk',
        f'{{"results": [{valid_json}]',
        f'{{"Results": [{valid_json}]}}',
    ]
    bodies += [
        f'{{"results": 1, "results": [{valid_json}]}}',
        json.dumps({"results": [valid_json]}),
    ]
    bodies += [f'{{"results": [{valid_json}]}},"end of envelope"']
    bodies += [
        make_profile(
            "0123456789unquoted",
            postcode=NON_STRING_VALUES["id"],
            city=NON_STRING_VALUES["first_name"],
        )
    ]
    rng.shuffle(bodies)
    return [
        make_response(
            request_id,
            body,
            run_id=rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99]),
            poll_id=(poll_id := rng.choice([1, 1, 1, 2, 3, 4, 5, 6])),
            requested_at=at(
                poll_id * 890 + rng.randrange(14) + rng.choice([0, 0, 1e-6])
            ),
            elapsed_ms=(
                None
                if poll_id == 6
                else rng.choice([5, -5, None, rng.randrange(900) * 3])
            ),
            http_status=rng.choice([200, 200, 500, 429, None]),
            error_text="timed out" if body is None else None,
        )
        for request_id, body in enumerate(bodies)
    ]
