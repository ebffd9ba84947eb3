"""Dashboard metrics, updated incrementally from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs.saved_counts import VersionedCountStore, get_first_valid_messages
from rollcall.operators.groups import first_per_key
from rollcall.reports.dashboard import COUNTED_FIELDS, count_labels, shown_counts
from rollcall.schemas import ARRIVAL_ORDER, TIMESTAMP, LONG, STRING
from rollcall.streaming.batches import StreamJob
from rollcall.workspace import scratch_tables


class LiveDashboard(StreamJob):
    """Counts each id once, using its earliest valid message, and saves the counts after every batch.

    For each id in a batch, the previously counted message is retracted and the current earliest message is added.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = VersionedCountStore(spark, f"{folder}/counts")
        msg_fields = {"msg_ts": TIMESTAMP, "msg_partition": LONG, "msg_offset": LONG}
        self._users = self.keyed_log(
            "users",
            "id",
            id=STRING,
            **msg_fields,
            **dict.fromkeys(COUNTED_FIELDS, STRING),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*ARRIVAL_ORDER, "msg_value")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as stage:
            incoming = stage(get_first_valid_messages(batch_df)).withColumn(
                "batch", F.lit(batch_id)
            )
            previous = first_per_key(
                self._users.matching(incoming).filter(F.col("batch") < batch_id),
                ["id"],
                ARRIVAL_ORDER,
            )
            current = first_per_key(
                incoming.unionByName(previous), ["id"], ARRIVAL_ORDER
            )
            changes = stage(
                current.withColumn("sign", F.lit(1)).unionByName(
                    previous.withColumn("sign", F.lit(-1))
                )
            )
            self._users.append(changes.filter(F.col("batch") == batch_id))
            self._counts.apply(count_labels(changes, F.col("sign")), batch_id)

    def result(self) -> DataFrame:
        return shown_counts(self._counts.read())
