"""Batch jobs over the typed report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import analytics, congestion, detectors, journeys, quality, sessions, tolls, tracks, traffic, zones
from roadlens.sources import feed, sinks, tables
from roadlens.workspace import checkpoint_root, run_folder


def speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fine per report above 90 mph."""
    return detectors.speed_fines(tables.position_reports(spark, tables_dir))


def stopped_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of four consecutive stopped reports at one place, with its span."""
    return detectors.stopped_windows(tables.position_reports(spark, tables_dir))


def accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts: four stopped reports at one place spanning exactly 90 s."""
    return detectors.accidents(tables.position_reports(spark, tables_dir))


def zone_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session of reports in segments 52-56, with counts and extremes."""
    return sessions.zone_sessions(tables.position_reports(spark, tables_dir))


def zone_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete pass of segments 52-56 with its average speed, fined or not."""
    return sessions.zone_passes(tables.position_reports(spark, tables_dir))


def avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete passes of segments 52-56 above 60 mph on average."""
    return sessions.avg_speed_fines(tables.position_reports(spark, tables_dir))


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per vehicle, highway and direction over the whole road."""
    return sessions.trip_sessions(tables.position_reports(spark, tables_dir))


def ingest_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports of every well-formed line of the text feed."""
    return feed.decode(tables.report_lines(spark, tables_dir))


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed feed line with its file, line number and reason."""
    return feed.quarantine(tables.report_lines(spark, tables_dir))


def ingest_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feed lines decoded, or an error naming a malformed line."""
    return feed.decode_strict(tables.report_lines(spark, tables_dir))


def feed_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered, declared, repeated and malformed line counts per feed file."""
    return feed.manifest_check(
        tables.feed_files(spark, tables_dir), tables.report_lines(spark, tables_dir)
    )


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.position_reports(spark, tables_dir)


def speeding_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-fine counts, vehicles and speeds per highway, direction and segment."""
    return analytics.speeding_hotspots(detectors.speed_fines(_reports(spark, tables_dir)))


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident-alert counts per highway, direction and segment."""
    return analytics.accident_hotspots(detectors.accidents(_reports(spark, tables_dir)))


def top_speeders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicles with the most speed fines."""
    return analytics.top_speeders(detectors.speed_fines(_reports(spark, tables_dir)))


def fines_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: speed fines, average-speed fines, accident alerts, top fined speed."""
    reports = _reports(spark, tables_dir)
    return analytics.fines_per_vehicle(
        detectors.speed_fines(reports), sessions.avg_speed_fines(reports), detectors.accidents(reports)
    )


def segment_traffic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, vehicles, mean speed and stopped vehicles per segment and minute."""
    return analytics.segment_traffic_stats(_reports(spark, tables_dir))


def lane_traffic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, vehicles and mean speed per lane, segment and minute."""
    return analytics.lane_traffic_stats(_reports(spark, tables_dir))


def trip_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose average speed over the whole road exceeds the limit."""
    return sessions.trip_speed_fines(_reports(spark, tables_dir))


def approx_distinct_vehicles_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per highway, direction and segment."""
    return analytics.approx_distinct_vehicles(_reports(spark, tables_dir))


def approx_speed_quantiles_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of speed per highway, direction and segment."""
    return analytics.approx_speed_quantiles(_reports(spark, tables_dir))


def accident_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping accident alerts of one vehicle at one place merged into episodes."""
    return analytics.accident_episodes(detectors.accidents(_reports(spark, tables_dir)))


def accident_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other vehicles' speed on the segment of each accident, before it and during it."""
    checkpoint_root(spark)
    return journeys.accident_impact(_reports(spark, tables_dir), accident_episodes(spark, tables_dir).checkpoint())


def entry_exit_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between every entry ramp and exit ramp, with their mean travel time."""
    return journeys.entry_exit_flows(_reports(spark, tables_dir))


def penalty_notices(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Writes the notices to send as ``issued`` and those of shared ids as ``held``; returns both.

    Earlier results in ``output_dir`` are replaced.
    """
    output_dir = output_dir or run_folder(spark, "penalty_notices")
    notices = journeys.penalty_notices(_reports(spark, tables_dir)).persist()
    try:
        paths = [sinks.write_table(notices.where(F.col("status") == x), output_dir, x) for x in ("issued", "held")]
    finally:
        notices.unpersist()
    return spark.read.schema(notices.schema).parquet(*paths)


def dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct report with its number of copies."""
    return quality.dedupe_reports(_reports(spark, tables_dir))


def validate_reports(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Writes reports failing a check to the table ``quarantine``; returns it, one row per report and failed check.

    An earlier table in ``output_dir`` is replaced.
    """
    flagged = quality.validate_reports(_reports(spark, tables_dir))
    path = sinks.write_table(flagged, output_dir or run_folder(spark, "validate_reports"), "quarantine")
    return spark.read.schema(flagged.schema).parquet(path)


def shared_transponder_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids seen at two places at one time."""
    return quality.shared_transponder_ids(_reports(spark, tables_dir))


def zone_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines of every configured enforcement zone."""
    return zones.zone_avg_speed_fines(
        _reports(spark, tables_dir), tables.enforcement_zones(spark, tables_dir)
    )


def zone_pass_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes, fined passes and mean average speed per zone and hour."""
    return zones.zone_pass_stats(_reports(spark, tables_dir), tables.enforcement_zones(spark, tables_dir))


def split_shared_transponder_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of shared transponder ids, each labelled with its reconstructed vehicle track."""
    return tracks.split_shared_transponder_tracks(_reports(spark, tables_dir))


def track_gap_stitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks of the vehicles behind each transponder id, joined across single missing reports."""
    return tracks.stitched_tracks(_reports(spark, tables_dir))


def traffic_before_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each speed fine with how fast other vehicles last drove on its segment before it."""
    return traffic.traffic_before_fines(_reports(spark, tables_dir))


def segment_speed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment at which each segment's traffic speed changed most."""
    return traffic.segment_speed_changes(_reports(spark, tables_dir))


def congestion_tolls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toll of each trip for each segment it entered, by the traffic there just before."""
    return tolls.congestion_tolls(_reports(spark, tables_dir))


def congestion_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic jams as connected areas of slow traffic in road and time."""
    return congestion.congestion_areas(_reports(spark, tables_dir))


def rolling_speed_percentiles(spark: SparkSession, tables_dir: str, *, output_dir: str | None = None) -> DataFrame:
    """Stores a speed summary per segment and quarter hour as ``speed_summaries``; returns each past hour's percentiles.

    An earlier table in ``output_dir`` is replaced.
    """
    found = congestion.speed_summaries(_reports(spark, tables_dir))
    path = sinks.write_table(found, output_dir or run_folder(spark, "rolling_speed_percentiles"), "speed_summaries")
    return congestion.rolling_speed_percentiles(spark.read.schema(found.schema).parquet(path))
