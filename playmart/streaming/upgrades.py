"""Summarize plays in the hour before each subscription upgrade, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import clock
from playmart.operators.joins import skew_join
from playmart.operators.ordered import with_running
from playmart.plays import PLAY_PAGE, SUBMIT_UPGRADE_PAGE, has_play_key
from playmart.scratch import stored
from playmart.streaming import batches
from playmart.streaming.batches import Changelog
from playmart.tables import TEXT, Table
from playmart.warehouse import Warehouse

LOOKBACK_MILLIS = clock.MILLIS_PER_HOUR

# Store both sides of the join in a table. A stream-stream join without a watermark would accumulate
# unbounded state on the executors.
PLAYS_AND_UPGRADES = Table(
    "plays_and_upgrades",
    {
        "user_id": "BIGINT",
        "ts": "BIGINT",
        "is_upgrade": "BOOLEAN",
        "artist": TEXT,
        "song": TEXT,
    },
)
UPGRADE_CONTEXTS = Changelog(
    Table(
        "upgrade_contexts",
        {
            "user_id": "BIGINT",
            "upgrade_ts": "BIGINT",
            "plays_before": "BIGINT",
            "last_song": TEXT,
            "last_artist": TEXT,
        },
    ),
    key=("user_id", "upgrade_ts"),
)


def track_upgrade_contexts(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per upgrade in `UPGRADE_CONTEXTS`. Each batch reads only nearby hours."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(PLAYS_AND_UPGRADES, batch_df, load_id)
        incoming_df = warehouse.read(PLAYS_AND_UPGRADES, [load_id])
        periods = batches.collect_distinct_periods(incoming_df, _to_period("ts"))
        history_df = warehouse.read(PLAYS_AND_UPGRADES)

        def filter_nearby_periods(offsets: list[int]) -> DataFrame:
            shifted_periods = [
                period + offset for period in periods for offset in offsets
            ]
            return history_df.filter(
                clock.in_periods("ts", shifted_periods, LOOKBACK_MILLIS)
            )

        affected_upgrades_df = (
            filter_nearby_periods([0, 1])
            .filter("is_upgrade")
            .select("user_id", "ts")
            .distinct()
        )
        plays_df = filter_nearby_periods([-1, 0, 1]).filter(~F.col("is_upgrade"))
        with stored(affected_upgrades_df) as upgrades_df:
            UPGRADE_CONTEXTS.apply(
                warehouse, upgrade_contexts(upgrades_df, plays_df), load_id
            )

    is_upgrade = F.col("page") == SUBMIT_UPGRADE_PAGE
    is_play = (F.col("page") == PLAY_PAGE) & has_play_key()
    stream = (
        events.dropna(subset=["userid", "ts"])
        .filter(is_upgrade | is_play)
        .select(
            F.col("userid").alias("user_id"),
            "ts",
            is_upgrade.alias("is_upgrade"),
            "artist",
            "song",
        )
    )
    tables = [PLAYS_AND_UPGRADES, UPGRADE_CONTEXTS.table]
    state_tables = {PLAYS_AND_UPGRADES: "ts"}
    return batches.start(
        stream,
        warehouse,
        "upgrade_contexts",
        tables,
        process_batch,
        every,
        state_tables,
    )


def upgrade_contexts(upgrades_df: DataFrame, plays_df: DataFrame) -> DataFrame:
    """Return the prior hour's play count and last play for each distinct upgrade (`user_id`, `ts`).

    The count is the difference between the running totals at the window's end and start. This
    avoids a many-to-many join of upgrades and plays, which could explode for very active users.
    """
    window_bounds = F.array(F.col("ts") - LOOKBACK_MILLIS, F.col("ts"))
    bounds_df = upgrades_df.select(
        "user_id",
        F.col("ts").alias("upgrade_ts"),
        F.posexplode(window_bounds).alias("is_end", "ts"),
    )
    join_keys_df = bounds_df.select("user_id", _to_period("ts")).distinct()
    nearby_plays_df = skew_join(
        plays_df.select("*", _to_period("ts")),
        join_keys_df,
        ["user_id", "period"],
        "left_semi",
    )
    plays_by_ts_df = nearby_plays_df.groupBy("user_id", "ts").agg(
        F.count("*").alias("plays"),
        F.max(F.struct("ts", "artist", "song")).alias("play"),
    )
    running_totals_df = with_running(
        plays_by_ts_df.unionByName(bounds_df, allowMissingColumns=True),
        {"plays_so_far": (F.sum, "plays"), "latest": (F.max, "play")},
        keys=["user_id"],
        order=["ts"],
        bucket=clock.epoch_hour(),
    )
    is_end = F.col("is_end") == 1
    running_count = F.coalesce("plays_so_far", F.lit(0))
    is_in_lookback = is_end & (
        F.col("latest.ts") >= F.col("upgrade_ts") - LOOKBACK_MILLIS
    )
    latest_play = F.max(F.when(is_in_lookback, F.col("latest")))
    return (
        running_totals_df.filter(F.col("upgrade_ts").isNotNull())
        .groupBy("user_id", "upgrade_ts")
        .agg(
            F.sum(F.when(is_end, running_count).otherwise(-running_count)).alias(
                "plays_before"
            ),
            latest_play["song"].alias("last_song"),
            latest_play["artist"].alias("last_artist"),
        )
    )


def _to_period(millis_column: str) -> Column:
    return clock.floor_div(millis_column, LOOKBACK_MILLIS).alias("period")
