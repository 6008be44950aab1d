"""Song and artist popularity: rankings, geographic breakdowns and catalog coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.joins import skew_join
from playmart.operators.ordered import top_k, with_overall_position
from playmart.plays import (
    SONG_MATCH_KEYS,
    filter_valid_timestamps,
    filter_listener_plays,
    get_catalog_entries,
    filter_named_songs,
    plays,
    count_plays_per_logged_song,
    build_song_lookup,
    with_artist_id,
)
from playmart.scratch import materialize

GRID_DEGREES = 10


def weekly_song_chart(
    events: DataFrame, catalog: DataFrame, size: int = 40
) -> DataFrame:
    """Return each week's top catalog songs, with their previous position and weeks on the chart.

    Songs are ranked by play count. Distinct listener counts are far more expensive, so they are
    computed in a second scan for the charted songs only.
    """
    play_events = filter_named_songs(plays(filter_valid_timestamps(events))).withColumn(
        "week", clock.week_start()
    )
    song_lookup = build_song_lookup(catalog)
    weekly_counts = (
        play_events.groupBy("week", *SONG_MATCH_KEYS)
        .count()
        .join(song_lookup, SONG_MATCH_KEYS)
        .groupBy("week", "song_id")
        .agg(F.sum("count").alias("plays"))
    )
    chart = top_k(weekly_counts, ["week"], [F.desc("plays"), "song_id"], size)
    chart_lookup = materialize(song_lookup.join(F.broadcast(chart), "song_id"))

    song_window = Window.partitionBy("song_id").orderBy("week")
    was_on_chart = F.lag("week").over(song_window) == F.date_sub("week", 7)
    return (
        skew_join(play_events, chart_lookup, ["week", *SONG_MATCH_KEYS])
        .groupBy("week", "position", "song_id", "plays")
        .agg(F.count_distinct("userid").alias("listeners"))
        .withColumns(
            {
                "previous_position": F.when(
                    was_on_chart, F.lag("position").over(song_window)
                ),
                "weeks_on_chart": F.row_number().over(song_window),
            }
        )
    )


def top_artists_by_location(
    events: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return each location's top `k` artists by listeners. `lift` is local over global share."""
    located_plays = filter_listener_plays(events).filter(F.col("location").isNotNull())
    artist_listeners = (
        with_artist_id(located_plays, catalog)
        .select("location", "artist_id", "userid")
        .distinct()
    )
    # Both grouping keys are non-null in the input, so a null in the cube marks a subtotal.
    listener_counts = materialize(
        artist_listeners.cube("location", "artist_id").agg(
            F.count_distinct("userid").alias("listeners")
        )
    )
    all_locations = F.col("location").isNull()
    all_artists = F.col("artist_id").isNull()
    local_counts = listener_counts.filter(~all_locations & ~all_artists)
    location_totals = listener_counts.filter(~all_locations & all_artists).select(
        "location", F.col("listeners").alias("in_location")
    )
    artist_totals = listener_counts.filter(all_locations & ~all_artists).select(
        "artist_id", F.col("listeners").alias("of_artist")
    )
    total_listeners = (
        listener_counts.filter(all_locations & all_artists).select("listeners").scalar()
    )

    top_artists = top_k(
        local_counts, ["location"], [F.desc("listeners"), "artist_id"], k
    )
    top_artists = top_artists.join(location_totals, "location")
    local_share = F.col("listeners") / F.col("in_location")
    return skew_join(
        top_artists, artist_totals, ["artist_id"], keys_from=local_counts
    ).select(
        "location",
        "position",
        "artist_id",
        "listeners",
        local_share.alias("local_share"),
        (local_share / (F.col("of_artist") / total_listeners)).alias("lift"),
    )


def artist_monthly_summary(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute monthly fact row counts, listeners, new listeners, play share and growth per artist."""
    first_month = F.min("month").over(Window.partitionBy("artist_id", "userid"))
    monthly_stats = materialize(
        with_artist_id(plays(filter_valid_timestamps(events)), catalog)
        .groupBy("artist_id", "userid", clock.month_start().alias("month"))
        .agg(F.sum("fact_rows").alias("fact_rows"))
        .withColumn(
            "is_new", F.col("userid").isNotNull() & (F.col("month") == first_month)
        )
        .groupBy("artist_id", "month")
        .agg(
            F.sum("fact_rows").alias("total_plays"),
            F.count("userid").alias("listeners"),
            F.count_if("is_new").alias("new_listeners"),
        )
    )
    month_totals = monthly_stats.groupBy("month").agg(
        F.sum("total_plays").alias("month_plays")
    )
    artist_window = Window.partitionBy("artist_id").orderBy("month")
    has_prev_month = F.lag("month").over(artist_window) == F.add_months("month", -1)
    prev_month_plays = F.when(has_prev_month, F.lag("total_plays").over(artist_window))
    return monthly_stats.join(F.broadcast(month_totals), "month").select(
        *monthly_stats.columns,
        (F.col("total_plays") / F.col("month_plays")).alias("play_share"),
        (F.col("total_plays") / prev_month_plays).alias("growth"),
    )


def catalog_by_decade(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare catalog and played song counts by release decade, which is null for unknown years."""
    play_counts = (
        count_plays_per_logged_song(events)
        .join(build_song_lookup(catalog), SONG_MATCH_KEYS)
        .select("song_id", "plays")
    )
    songs = (
        catalog.filter(F.col("song_id").isNotNull())
        .select("song_id", "year", "duration")
        .unionByName(play_counts, allowMissingColumns=True)
        .groupBy("song_id")
        .agg(
            F.max("year").alias("year"),
            F.max("duration").alias("duration"),
            F.sum("plays").alias("plays"),
        )
    )
    year = F.col("year")
    decade_stats = materialize(
        songs.groupBy(F.when(year > 0, year - year % 10).alias("decade")).agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
            F.avg(F.col("duration").cast("double")).alias("mean_duration"),
        )
    )
    total_plays = decade_stats.agg(F.sum("plays")).scalar()
    return decade_stats.withColumn("play_share", F.try_divide("plays", total_plays))


def artist_origin_grid(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count artists, fact rows and listeners per ten-degree grid cell (null if no coordinates)."""
    valid_catalog = catalog.filter(F.col("artist_id").isNotNull())
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    coordinates = F.min(F.when(has_coordinates, F.array(latitude, longitude)))
    corner = F.transform(
        coordinates,
        lambda degrees: (degrees - F.pmod(degrees, GRID_DEGREES)).cast("long"),
    )
    cell_cols = ["cell_latitude", "cell_longitude"]
    artist_cells = valid_catalog.groupBy("artist_id").agg(
        corner[0].alias(cell_cols[0]), corner[1].alias(cell_cols[1])
    )
    cells_by_title = materialize(
        skew_join(get_catalog_entries(valid_catalog), artist_cells, ["artist_id"])
        .groupBy(*SONG_MATCH_KEYS, *cell_cols)
        .agg(F.count("*").alias("fact_rows"))
    )
    return (
        skew_join(plays(events), cells_by_title, SONG_MATCH_KEYS)
        .select(*cell_cols, "userid", "fact_rows")
        .unionByName(artist_cells, allowMissingColumns=True)
        .groupBy(*cell_cols)
        .agg(
            F.count("artist_id").alias("artists"),
            F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("total_plays"),
            F.count_distinct("userid").alias("listeners"),
        )
    )


def popularity_concentration(events: DataFrame) -> DataFrame:
    """Rank all logged songs by play count, with the cumulative share of plays at each position."""
    sort_order = [F.desc("plays"), "artist", "song"]
    return with_overall_position(
        count_plays_per_logged_song(events), sort_order, weight="plays"
    ).select(
        *SONG_MATCH_KEYS,
        "plays",
        "position",
        (F.col("running_total") / F.col("grand_total")).alias("cumulative_share"),
    )
