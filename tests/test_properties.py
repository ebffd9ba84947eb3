"""Property-based tests for serialization and parsing, using generated input that is partly corrupted on purpose."""

import json
from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_timestamp, utc_day
from rollcall.operators.messages import serialize_user, with_user_fields
from rollcall.operators.responses import extract_valid_users, with_outcome
from rollcall.schemas import FLAT_FIELDS, FLAT_USER_SCHEMA
from tests.brute_force.tables import MISSING, instant, try_parse_json
from tests.comparing import assert_same_rows
from tests.made_up import make_dataframe, make_message, make_response, snapshot

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

flat_users = st.tuples(
    *[st.none() | st.text(max_size=8)] * 12,
    st.none() | st.integers(-(2**31), 2**31 - 1)
)


@st.composite
def damaged(draw, texts, alphabet: str) -> str:
    """Draw a string and replace up to two characters at a random position with up to two from `alphabet`."""
    text = draw(texts)
    position = draw(st.integers(0, len(text)))
    return (
        text[:position]
        + draw(st.text(alphabet, max_size=2))
        + text[position + draw(st.integers(0, 2)) :]
    )


malformed_json = damaged(
    st.just(json.dumps({"id": "a\n", "x": [1.5, {}], "age": None})), '{}[]",:\\ \n0e-'
)
malformed_dates = damaged(
    st.builds(
        lambda timestamp, separator, utc_offset: timestamp.isoformat(separator)
        + utc_offset,
        st.datetimes(datetime(1100, 1, 1), datetime(8800, 1, 1)),
        st.sampled_from("T "),
        st.sampled_from(["", "Z", "+00", "-01:00"]),
    ),
    "01-:.TZ ",
)


@few_large_examples
@given(users=st.lists(flat_users, min_size=10, max_size=20))
def test_user_serialization_round_trips(spark, users):
    serialized_df = spark.createDataFrame(users, FLAT_USER_SCHEMA).select(
        serialize_user().alias("msg_value")
    )
    assert_same_rows(with_user_fields(serialized_df).select(*FLAT_FIELDS), users)


@few_large_examples
@given(texts=st.lists(malformed_json, min_size=100, max_size=100))
def test_message_and_response_parsers_match_strict_json_parser(spark, texts):
    messages_df = with_user_fields(
        make_dataframe(
            spark,
            "topic_messages",
            [make_message(n, t.encode()) for n, t in enumerate(texts)],
        )
    )
    assert_same_rows(
        messages_df.select("msg_offset", "readable"),
        enumerate(isinstance(try_parse_json(t), dict) for t in texts),
    )
    responses_df = with_outcome(
        make_dataframe(
            spark,
            "api_responses",
            [make_response(n, text) for n, text in enumerate(texts)],
        )
    )
    expected_outcomes = (
        "not_json" if try_parse_json(text) is MISSING else "json" for text in texts
    )
    assert_same_rows(
        responses_df.select("request_id", "outcome"), enumerate(expected_outcomes)
    )


@few_large_examples
@given(texts=st.lists(malformed_dates, min_size=50, max_size=50))
def test_timestamp_parsing_matches_python_datetime(spark, texts):
    timestamp_col = parse_timestamp(F.col("text"))
    parsed_df = spark.createDataFrame(pa.table({"text": texts})).withColumns(
        {"time": timestamp_col, "day": utc_day(timestamp_col)}
    )
    assert_same_rows(
        parsed_df,
        [
            (text, instant(text), instant(text) and instant(text).date())
            for text in texts
        ],
    )
