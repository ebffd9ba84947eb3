"""Jobs that write a corrected or derived copy of the users table.

None of them writes in place. The source table is only read, so an interrupted job loses no data and can be rerun to
completion. `target_path` must therefore differ from the source path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_timestamp, utc_year
from rollcall.operators.groups import repartition_with_salt, first_per_key, last_per_key
from rollcall.operators.identity import (
    assign_cluster_ids,
    find_linked_users,
    build_person_records,
)
from rollcall.operators.messages import (
    get_first_user_messages,
    validate_messages,
    user_messages,
)
from rollcall.operators.ordered import collapse_runs
from rollcall.operators.snapshots import RECORD_ORDER, user_records
from rollcall.operators.users import with_typed_dates
from rollcall.schemas import (
    ARRIVAL_ORDER,
    DETAIL_FIELDS,
    FLAT_FIELDS,
    LENGTH_LIMITS,
    TABLE_FIELDS,
)
from rollcall.sources.quarantine import MessageQuarantine
from rollcall.sources.tables import save_table
from rollcall.sources.users_table import UsersTable
from rollcall.workspace import materialize, scratch_tables


def upsert_latest_profiles(
    users: DataFrame,
    messages: DataFrame,
    target_path: str,
    quarantine: MessageQuarantine,
) -> DataFrame:
    """Upsert the latest valid message per id into a copy of `users`, and quarantine invalid messages.

    The extra `action` column records whether each user was 'inserted', 'updated' or 'unchanged'.
    """
    is_valid = F.col("reason").isNull()
    details = F.struct(*DETAIL_FIELDS)
    with scratch_tables(users.sparkSession) as checkpoint:
        validated = validate_messages(messages, TABLE_FIELDS)
        validated = checkpoint(
            validated.withColumn("msg_value", F.when(~is_valid, F.col("msg_value")))
        )
        quarantine.add(validated.filter(~is_valid))

        latest = last_per_key(
            validated.filter(is_valid).select(
                *ARRIVAL_ORDER, "id", details.alias("sent")
            ),
            ["id"],
            ARRIVAL_ORDER,
        )
        joined = users.select("id", details.alias("stored")).join(latest, "id", "full")
        incoming = F.col("sent")
        existing = F.col("stored")
        action = (
            F.when(existing.isNull(), "inserted")
            .when(incoming != existing, "updated")
            .otherwise("unchanged")
        )
        upserted = joined.select(
            "id", F.coalesce(incoming, existing).alias("newest"), action.alias("action")
        )
        return save_table(upserted.select("id", "newest.*", "action"), target_path)


def migrate_users_table(
    users: DataFrame, messages: DataFrame, target_path: str, bad_dates_path: str
) -> DataFrame:
    """Migrate 11 string columns to 13 typed columns, backfilling `dob` and `age` from each user's earliest message.

    Unparseable registration dates become null, and their raw values are saved to `bad_dates_path`.
    """
    registered_date = F.col("registered_date")
    bad_dates = users.filter(
        registered_date.isNotNull() & parse_timestamp(registered_date).isNull()
    )
    save_table(bad_dates.select("id", "registered_date"), bad_dates_path)
    enriched = users.join(get_first_user_messages(messages, "dob", "age"), "id", "left")
    return save_table(with_typed_dates(enriched.select(*FLAT_FIELDS)), target_path)


def repair_post_codes(
    users: DataFrame, messages: DataFrame, snapshot_files: DataFrame, target_path: str
) -> DataFrame:
    """Copy `users`, backfilling null postcodes from the earliest message, or else snapshot record, that has one.

    Returns each user whose postcode was null, with the backfilled value and its `origin`; both are null if not found.
    """
    from_topic = user_messages(messages, "post_code").select(
        "id",
        "post_code",
        F.lit("topic").alias("origin"),
        F.lit(1).alias("preference"),
        *ARRIVAL_ORDER
    )
    from_snapshots = user_records(snapshot_files, "post_code").select(
        "id", "post_code", F.lit("snapshot"), F.lit(2), *RECORD_ORDER
    )
    candidates = from_topic.union(from_snapshots).filter(
        F.length("post_code") <= LENGTH_LIMITS["post_code"]
    )
    best_candidates = first_per_key(
        candidates, ["id"], ["preference", *ARRIVAL_ORDER]
    ).select("id", "post_code", "origin")

    is_missing = F.col("post_code").isNull()
    repaired = materialize(
        users.filter(is_missing).drop("post_code").join(best_candidates, "id", "left")
    )
    save_table(
        users.filter(~is_missing).unionByName(repaired.drop("origin")), target_path
    )
    return repaired.select("id", "post_code", "origin")


def export_users_by_year(users: DataFrame, target_path: str) -> DataFrame:
    """Write a typed copy partitioned by registration year, and return summary statistics per year."""
    typed_users = with_typed_dates(users).withColumn(
        "reg_year", utc_year(F.col("registered_date"))
    )
    exported = save_table(
        repartition_with_salt(typed_users, ["reg_year"], spread_by=["id"]),
        target_path,
        partition_by=["reg_year"],
    )
    return exported.groupBy("reg_year").agg(
        F.count("*").alias("n_users"),
        F.min("registered_date").alias("first_registered"),
        F.max("registered_date").alias("last_registered"),
    )


def compact_users_table(users: UsersTable, target_path: str) -> UsersTable:
    """Compact the table into evenly sized files without superseded rows. Lineage is kept so loaders can resume."""
    save_table(users.read_with_lineage().hint("rebalance"), target_path)
    return UsersTable(users.spark, target_path, users.schema)


def write_profile_history(messages: DataFrame, target_path: str) -> DataFrame:
    """Write each user's profile history as an SCD Type 2 table with `valid_from` and `valid_to` timestamps.

    A message starts a new version if any table field differs from the user's previous message.
    """
    profiles = user_messages(messages, *DETAIL_FIELDS).distinct()
    versions = collapse_runs(
        profiles, "id", ARRIVAL_ORDER, F.struct(*DETAIL_FIELDS)
    ).select(
        "id",
        F.col("run_no").cast("int").alias("version_no"),
        F.col("first.msg_ts").alias("valid_from"),
        F.col("next.msg_ts").alias("valid_to"),
        F.col("n_rows").alias("n_messages"),
        "value.*",
    )
    return save_table(versions, target_path)


def merge_duplicate_people(
    users: DataFrame, people_path: str, mapping_path: str
) -> DataFrame:
    """Write and return one merged record per person. Also write a mapping from each user `id` to its `person_id`."""
    linked_users = find_linked_users(users)
    save_table(
        assign_cluster_ids(users, linked_users).withColumnRenamed(
            "cluster_id", "person_id"
        ),
        mapping_path,
    )
    return save_table(build_person_records(users, linked_users), people_path)
