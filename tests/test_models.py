"""Test that the models recover known patterns injected into synthetic users."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollcall.models.country import predict_countries, train_country_model
from rollcall.models.forecast import forecast_registrations
from rollcall.models.linkage import BLOCKING_KEYS, score_duplicate_pairs
from rollcall.models.outliers import score_profile_outliers
from rollcall.models.segments import segment_users
from rollcall.sources.dataset import Dataset
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import make_dataframe, stored


def random_word(rng: random.Random, length: int = 7) -> str:
    return "".join(rng.choices("abcdefghiklmnoprstuv", k=length))


def random_user(rng: random.Random, user_id: str) -> dict:
    return stored(
        user_id,
        first_name=random_word(random.Random(rng.randrange(200))),
        last_name=random_word(random.Random(rng.randrange(1_000, 1_600))),
        address=f"{rng.randrange(100, 999)} {random_word(rng)}, Ton, Shire, Landia",
        email=f"{random_word(rng, 10)}@mail.example",
        phone=f"0{rng.randrange(10**8, 10**9)}",
    )


def test_linkage_distinguishes_duplicates_from_relatives(spark):
    rng = random.Random(0)
    users = [random_user(rng, f"a{n}") for n in range(2_000)]
    for original in users[:100]:
        changed_field = rng.choice(["email", "phone"])
        typo = {"last_name": original["last_name"][1:]} if rng.random() < 0.5 else {}
        users.append(
            original
            | typo
            | {
                "id": f"again-{original['id']}",
                changed_field: random_user(rng, "")[changed_field],
            }
        )
    for original in users[100:200]:
        shared_fields = ["last_name", "address"] + ["phone"] * (rng.random() < 0.3)
        users.append(
            random_user(rng, f"relative-{original['id']}")
            | {name: original[name] for name in shared_fields}
        )

    scores = {
        row[1]: row[-1]
        for row in collect_rows(
            score_duplicate_pairs(make_dataframe(spark, "stored_users", users))
        )
    }
    assert np.mean([scores[f"again-a{n}"] > 0.9 for n in range(100)]) >= 0.95
    assert np.mean([scores[f"relative-a{n}"] < 0.1 for n in range(100, 200)]) >= 0.95


def test_duplicates_are_paired_when_other_users_share_all_blocks(spark):
    rng = random.Random(1)
    users = [random_user(rng, f"s{n}") for n in range(2_000)]
    for n, original in enumerate(users[:200]):
        changed_field = rng.choice(["email", "phone"])
        typo = rng.choice([{}, {"first_name": original["first_name"][1:]}])
        users.append(
            original
            | typo
            | {"id": f"t{n}", changed_field: random_user(rng, "")[changed_field]}
        )
    for n in range(60):
        person = random_user(rng, f"b{n}")
        typo_index = n % len(person["first_name"])
        typo = (
            person["first_name"][:typo_index]
            + "z" * (n % 2)
            + person["first_name"][typo_index + 1 :]
        )
        users += [person, person | {"id": f"d{n}", "first_name": typo, "email": None}]
        household = {name: person[name] for name in ("last_name", "address", "phone")}
        users += [random_user(rng, f"{relative}{n}") | household for relative in "ace"]

    scores = {
        row[:2]: row[-1]
        for row in collect_rows(
            score_duplicate_pairs(make_dataframe(spark, "stored_users", users))
        )
    }
    assert all((f"b{n}", f"d{n}") in scores for n in range(60))
    assert np.mean([scores[f"b{n}", f"d{n}"] > 0.5 for n in range(60)]) >= 0.95


def pairs_in_blocks(users: list[dict]) -> list[tuple[str, str]]:
    user_keys = sorted(
        (user["id"], [tuple(user[name] for name in fields) for fields in BLOCKING_KEYS])
        for user in users
    )
    return [
        (id_a, id_b)
        for (id_a, keys_a), (id_b, keys_b) in combinations(user_keys, 2)
        if any(a == b and None not in a for a, b in zip(keys_a, keys_b))
    ]


def test_skewed_phone_block_compares_all_pairs_and_only_duplicates_score_high(spark):
    rng = random.Random(2)
    users = [
        random_user(rng, f"a{n}") | ({"phone": "5550000"} if n < 600 else {})
        for n in range(1_800)
    ]
    for n in range(0, 1_800, 10):
        # Inject typos at both ends of the name so it is far from the original in any sort order.
        field = rng.choice(["first_name", "last_name"])
        address_override = (
            {"address": random_user(rng, "")["address"]} if rng.random() < 0.3 else {}
        )
        email = rng.choice([users[n]["email"], None])
        users.append(
            users[n]
            | address_override
            | {"id": f"b{n}", field: f"z{users[n][field][1:-1]}z", "email": email}
        )

    scored_pairs = collect_rows(
        score_duplicate_pairs(make_dataframe(spark, "stored_users", users)).select(
            "id_a", "id_b", "probability"
        )
    )
    assert_same_rows([row[:2] for row in scored_pairs], pairs_in_blocks(users))
    is_true_positive = [
        id_a[1:] == id_b[1:]
        for id_a, id_b, probability in scored_pairs
        if probability > 0.5
    ]
    assert sum(is_true_positive) >= 0.95 * 180 and np.mean(is_true_positive) >= 0.95


def test_tiling_emits_each_candidate_pair_once(spark, without_broadcasts):
    rng = random.Random(3)
    blocking_fields = sorted({name for block in BLOCKING_KEYS for name in block})
    users = [
        stored(
            f"u{n}",
            **{name: rng.choice(["1", "2", "3", None]) for name in blocking_fields},
        )
        for n in range(100)
    ]
    scored_df = score_duplicate_pairs(
        make_dataframe(spark, "stored_users", users), rows_per_tile=4
    )
    assert_same_rows(scored_df.select("id_a", "id_b"), pairs_in_blocks(users))


def test_outlier_profiles_rank_first(spark):
    rng = random.Random(0)
    outlier_values = {
        "first_name": "x" * 200,
        "phone": "call me",
        "gender": "asdf",
        "email": "a@junk.example",
    }
    users = [random_user(rng, f"u{n}") for n in range(500)]
    users += [
        random_user(rng, f"j{n}") | {name: value}
        for n, (name, value) in enumerate(outlier_values.items())
    ]
    top_df = (
        score_profile_outliers(make_dataframe(spark, "stored_users", users))
        .filter("place <= 4")
        .select("id", "oddest_trait")
    )
    assert dict(collect_rows(top_df)) == {
        "j0": "first_name_form",
        "j1": "phone_shape",
        "j2": "gender",
        "j3": "email_domain",
    }


def test_country_model_generalizes_to_held_out_users(spark, datasets):
    users_df = Dataset(spark, datasets["sample"]).users()
    model = train_country_model(users_df.filter("hash(id) % 2 = 0"))
    predictions_df = predict_countries(
        users_df.filter("hash(id) % 2 != 0"), model, trained_on_users=False
    )
    assert (
        np.mean(
            [
                label == predicted
                for _, label, predicted in collect_rows(predictions_df)
                if label
            ]
        )
        > 0.85
    )


@pytest.mark.parametrize("max_labelled_users", [2_000, 500_000])
def test_country_model_handles_high_cardinality_labels(spark, max_labelled_users):
    phones = [f"{n:09b}".replace("1", "-") for n in range(400)]
    rows = [
        stored(
            str(n), address=f"1 Elm St, Ton, Shire, L{n % 400}", phone=phones[n % 400]
        )
        for n in range(4_000)
    ]
    users_df = make_dataframe(spark, "stored_users", rows)
    model = train_country_model(users_df, max_labelled_users)
    assert model.filter("feature = 0").groupBy().sum("n_users").first()[0] == min(
        max_labelled_users, len(rows)
    )
    predictions = collect_rows(
        predict_countries(users_df, model, trained_on_users=True)
    )
    assert np.mean([label == predicted for _, label, predicted in predictions]) > 0.95


def test_leave_one_out_matches_retraining_without_user(spark, datasets):
    users_df = Dataset(spark, datasets["awkward"]).users()
    predictions = collect_rows(
        predict_countries(
            users_df, train_country_model(users_df), trained_on_users=True
        )
    )
    for row in [row for row in predictions if row[1]][:3]:
        model = train_country_model(users_df.filter(users_df.id != row[0]))
        assert collect_rows(
            predict_countries(
                users_df.filter(users_df.id == row[0]), model, trained_on_users=False
            )
        ) == [row]


@pytest.mark.parametrize(
    "countries, expected", [(["A", "B"], ["B", "A"]), (["A", "None"], [None, "A"])]
)
def test_country_prediction_has_no_label_leakage(spark, countries, expected):
    users_df = make_dataframe(
        spark,
        "stored_users",
        [stored(c, address=f"1 Elm St, Ton, Shire, {c}") for c in countries],
    )
    predictions_df = predict_countries(
        users_df, train_country_model(users_df), trained_on_users=True
    )
    assert [row[2] for row in sorted(collect_rows(predictions_df))] == expected


@pytest.mark.parametrize("n_points", [1, 2, 5])
def test_few_distinct_points_get_separate_segments(spark, n_points):
    birth_dates = [
        "1950-01-01",
        "1990-01-01 00:00:00",
        "1990-01-01 00:00:01",
        "1990-01-01 00:10:00",
        "1990-03-01",
    ]
    rows = [
        (f"u{n}", dob, "2020-01-01")
        for n, dob in enumerate(birth_dates[:n_points] + birth_dates[:1] * 50)
    ]
    segmented_df = segment_users(
        spark.createDataFrame(rows, "id string, dob string, registered_date string")
    )
    pairs = set(collect_rows(segmented_df.select("dob", "segment")))
    assert len(pairs) == len({segment for _, segment in pairs}) == n_points


def test_forecast_from_a_single_month_is_flat(spark):
    forecast_df = forecast_registrations(
        make_dataframe(spark, "stored_users", [stored("a"), stored("b")])
    )
    assert [row[2] for row in collect_rows(forecast_df)] == [2.0] * 12
