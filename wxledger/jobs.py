"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables named ``station_daily``,
``fetch_log``, ``stations`` and ``watch_list``.  Each job reads the tables it
needs, runs the library operators and returns the result DataFrame without
acting on it (jobs that must write a table do so and return what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.operators import (
    analyses,
    cleaning,
    climatology,
    deliveries,
    elements,
    fetches,
    indices,
    presentation,
    profiling,
    quantiles,
    runs,
    spatial,
    trends,
)
from wxledger.plans import current_table, quality_control, tables
from wxledger.session import job_dir, read_table

# ----------------------------------------------------------------------------- inputs


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_daily")


def load_fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_log")


def load_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def load_watch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watch_list")


def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.raw_from_deliveries(load_deliveries(spark, tables_dir))


def load_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.prepare_observations(load_raw(spark, tables_dir))


def load_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.latest_observations(
        load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
    )


def load_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.monthly_temperature(load_obs(spark, tables_dir))


# ----------------------------------------------------------------------------- cleaning


def prepare_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean observation table from every delivered row, written and read back."""
    result = tables.prepare_clean_table(load_raw(spark, tables_dir), job_dir(spark, "obs"))
    return result.obs


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, dropped as incomplete, dropped for bad dates, kept."""
    return cleaning.cleaning_audit(load_raw(spark, tables_dir))


def measure_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the text cells of each measure column read."""
    return cleaning.measure_parse_audit(load_deliveries(spark, tables_dir))


def raw_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row count and date-text range."""
    return profiling.raw_coverage(load_raw(spark, tables_dir))


def clean_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean row count, year range and station count."""
    return profiling.clean_coverage(load_obs(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types and row count of the clean table."""
    return profiling.table_profile(load_obs(spark, tables_dir))


# ----------------------------------------------------------------------------- analyses


def monthly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature statistics per station (the flagship analysis)."""
    return load_monthly(spark, tables_dir)


def annual_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly precipitation statistics, all stations pooled."""
    return analyses.annual_precipitation(load_obs(spark, tables_dir))


def station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station extremes of daily mean temperature and precipitation."""
    return analyses.station_extremes(load_obs(spark, tables_dir))


def seasonal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal means and extremes, in season order."""
    return analyses.seasonal_summary(load_obs(spark, tables_dir))


def annual_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean temperature and precipitation."""
    return analyses.annual_trend(load_obs(spark, tables_dir))


def temp_precip_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature-precipitation correlation with its strength label."""
    return analyses.temp_precip_correlation(load_obs(spark, tables_dir))


def station_temp_precip_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station temperature-precipitation correlation."""
    return analyses.station_temp_precip_correlation(load_obs(spark, tables_dir))


def overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the clean table."""
    return analyses.overall_summary(load_obs(spark, tables_dir))


def record_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row record figures of the clean table."""
    return analyses.record_summary(load_obs(spark, tables_dir))


def monthly_median_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly medians and variances per station."""
    return analyses.monthly_median_variance(load_obs(spark, tables_dir))


def duplicate_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days delivered more than once in the clean table."""
    return analyses.duplicate_station_days(load_obs(spark, tables_dir))


# ----------------------------------------------------------------------------- presentation


def earliest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three stations reporting earliest."""
    return presentation.earliest_stations(load_monthly(spark, tables_dir))


def monthly_series_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 50 months of the three earliest stations."""
    return presentation.monthly_series_head(load_monthly(spark, tables_dir))


def top_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten stations with the highest daily mean temperature, ranked and labelled."""
    extremes = analyses.station_extremes(load_obs(spark, tables_dir))
    return presentation.top_extremes(extremes)


def seasonal_value_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text labels of the seasonal means."""
    seasonal = analyses.seasonal_summary(load_obs(spark, tables_dir))
    return presentation.seasonal_value_labels(seasonal)


def notable_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warmest, coldest, wettest and driest years."""
    trend = analyses.annual_trend(load_obs(spark, tables_dir))
    return presentation.notable_years(trend)


# ----------------------------------------------------------------------------- deliveries


def ingest_deliveries_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table built by upserting every delivery into a new state folder."""
    table = current_table.CurrentTable(spark, job_dir(spark, "current"))
    table.upsert(load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir))
    return table.latest()


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches applied in request order in batches: a first run stops after two
    batches, a second run resumes from the commits and finishes."""
    table = current_table.CurrentTable(spark, job_dir(spark, "current"))
    deliveries, fetch_log = load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
    current_table.ingest_in_request_order(table, deliveries, fetch_log, max_batches=2)
    current_table.ingest_in_request_order(table, deliveries, fetch_log)
    return table.latest()


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days whose values changed between deliveries."""
    return deliveries.revision_changes(
            load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
        )


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that changed a day's values more than 30 days later."""
    return deliveries.late_corrections(
        load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
    )


def long_format_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values unpivoted to one row per element with flags."""
    return deliveries.long_format_elements(
            load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
        )


def _long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.long_format_elements(
        load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
    )


def snow_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and winter: snowfall days, total snowfall and days with snow cover."""
    return elements.snow_season_summary(_long(spark, tables_dir))


def wind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: mean wind and the fastest two-minute wind."""
    return elements.wind_summary(_long(spark, tables_dir))


def growing_degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: warmth above 10 °C that crops grow by."""
    return climatology.growing_degree_days(load_latest(spark, tables_dir))


def fetch_retry_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: how long failed fetches waited for the next successful one."""
    return fetches.fetch_retry_latency(load_fetch_log(spark, tables_dir))


def quality_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, element and quality flag: counts and shares."""
    return deliveries.quality_flag_summary(_long(spark, tables_dir))


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and element: years with data and value counts."""
    return deliveries.station_inventory(_long(spark, tables_dir))


# ----------------------------------------------------------------------------- climatology


def calendar_month_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar month: long-term means."""
    return climatology.calendar_month_climatology(load_latest(spark, tables_dir))


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean temperature against the station's climate for that month."""
    return climatology.monthly_anomalies(load_latest(spark, tables_dir))


def daily_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days more than three standard deviations from the month's climate."""
    return climatology.daily_temperature_anomalies(load_latest(spark, tables_dir))


def diurnal_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean and largest daily temperature range."""
    return climatology.diurnal_temperature_range(load_latest(spark, tables_dir))


def summer_winter_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station summer-winter temperature contrast."""
    return climatology.summer_winter_contrast(load_latest(spark, tables_dir))


def frost_and_summer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly frost, icing, summer days and tropical nights."""
    return climatology.frost_and_summer_days(load_latest(spark, tables_dir))


def rain_day_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly shares of dry and heavy-rain days."""
    return climatology.rain_day_shares(load_latest(spark, tables_dir))


def station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record span, missing share and the selection rule per station."""
    return climatology.station_completeness(load_latest(spark, tables_dir))


def monthly_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete days per station and month inside its record."""
    return climatology.monthly_completeness(load_latest(spark, tables_dir))


def record_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and holders of the all-time records."""
    return climatology.record_dates(load_latest(spark, tables_dir))


def hottest_day_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's hottest day of each year."""
    return climatology.hottest_day_per_year(load_latest(spark, tables_dir))


def top_wettest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 wettest station-days."""
    return climatology.top_wettest_days(load_latest(spark, tables_dir))


def cumulative_precipitation_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date precipitation per station and day."""
    return climatology.cumulative_precipitation_ytd(load_latest(spark, tables_dir))


def rolling_30_day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-calendar-day mean temperature per station and day."""
    return climatology.rolling_30_day_mean(load_latest(spark, tables_dir))


def year_over_year_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean against the same month a year earlier."""
    return climatology.year_over_year_monthly_change(load_monthly(spark, tables_dir))


def monthly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve monthly means per station and year as columns."""
    return climatology.monthly_pivot(load_monthly(spark, tables_dir))


# ----------------------------------------------------------------------------- runs


def heat_wave_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more days at 35 °C or more."""
    return runs.heat_wave_events(load_latest(spark, tables_dir))


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest dry spell and long spells per station and year."""
    return runs.dry_spells(load_latest(spark, tables_dir))


def max_precip_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest one-day and five-day totals per station and year."""
    return runs.max_precip_intensity(load_latest(spark, tables_dir))


def station_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each station's record."""
    return runs.station_day_gaps(load_latest(spark, tables_dir))


def interpolate_short_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear fill of short gaps in the daily mean temperature."""
    return runs.interpolate_short_gaps(load_latest(spark, tables_dir))


# ----------------------------------------------------------------------------- trends


def annual_trend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight lines through the yearly means, with significance."""
    trend = analyses.annual_trend(load_obs(spark, tables_dir))
    return trends.annual_trend_regression(trend)


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station warming or cooling rate."""
    return trends.station_temperature_trend(load_latest(spark, tables_dir))


def temperature_changepoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station best two-segment split of the yearly means."""
    return trends.temperature_changepoint(load_latest(spark, tables_dir))


# ----------------------------------------------------------------------------- approximate


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per station."""
    return quantiles.approx_temperature_quantiles(load_latest(spark, tables_dir))


def heavy_rain_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 95th percentile of wet-day precipitation and days above it."""
    return quantiles.heavy_rain_threshold(load_latest(spark, tables_dir))


def approx_daily_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of reporting stations per day."""
    return quantiles.approx_daily_active_stations(load_deliveries(spark, tables_dir))


# ----------------------------------------------------------------------------- geography


def nearest_neighbor_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three nearest stations of every station."""
    return spatial.nearest_neighbor_stations(load_stations(spark, tables_dir))


def complete_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily temperature series without gaps for every station, and where each value is from."""
    return runs.complete_daily_series(load_latest(spark, tables_dir), nearest_neighbor_stations(spark, tables_dir))


def network_temperature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperature of the whole network, whichever stations report."""
    return indices.network_temperature_index(load_latest(spark, tables_dir))


def station_day_gap_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year, days without a temperature: filled ones and those left."""
    return runs.gap_fill_report(load_latest(spark, tables_dir))


def rain_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rainfall to expect once in 10, 50 and 100 years, per station."""
    return indices.rain_return_levels(load_latest(spark, tables_dir))


def quality_control_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faulty values of the current table; a table without them is written beside."""
    return quality_control.quality_control_run(load_latest(spark, tables_dir), job_dir(spark, "quality"))


def drought_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized precipitation index over three months, per station and month."""
    return indices.drought_index(load_latest(spark, tables_dir))


def climate_type_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Köppen climate type of every station."""
    return indices.climate_type_classification(load_latest(spark, tables_dir))


def observation_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each station-day with its time of validity, written and read back."""
    history = deliveries.observation_version_history(
        load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
    )
    return tables.written(history, job_dir(spark, "observation_versions"))


def neighbor_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maxima far from their neighbours' mean."""
    neighbors = spatial.nearest_neighbor_stations(load_stations(spark, tables_dir))
    return spatial.neighbor_consistency_check(load_latest(spark, tables_dir), neighbors)


def elevation_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means by 500 m elevation band."""
    return spatial.elevation_band_summary(load_latest(spark, tables_dir), load_stations(spark, tables_dir))


def regional_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, state and year summary."""
    return spatial.regional_summary(load_latest(spark, tables_dir), load_stations(spark, tables_dir))


def station_metadata_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose files disagree with the metadata."""
    return spatial.station_metadata_drift(
        load_deliveries(spark, tables_dir), load_stations(spark, tables_dir)
    )


# ----------------------------------------------------------------------------- fetches


def fetch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station download outcomes."""
    return fetches.fetch_failure_report(load_fetch_log(spark, tables_dir))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines delivered per fetch attempt."""
    return fetches.source_audit(load_fetch_log(spark, tables_dir), load_deliveries(spark, tables_dir))


def volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total fetched bytes against the 0.5 GiB minimum."""
    return fetches.fetched_volume_check(load_fetch_log(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct CSV layouts of fetched files."""
    return fetches.header_layouts(load_fetch_log(spark, tables_dir))


def watch_list_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch list matched to metadata and fetch results."""
    return fetches.watch_list_coverage(
        load_watch_list(spark, tables_dir),
        load_stations(spark, tables_dir),
        load_fetch_log(spark, tables_dir),
    )


# ----------------------------------------------------------------------------- written tables


def climate_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean table written once, then the five analyses, correlation and summary
    written from it; returns the monthly temperature table."""
    obs_path = job_dir(spark, "obs")
    tables.prepare_clean_table(load_raw(spark, tables_dir), obs_path)
    run = tables.climate_analysis_run(spark, obs_path, job_dir(spark, "analysis"))
    return run.monthly


def export_observations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table written partitioned by year; rows and stations per year."""
    result = tables.export_observations_by_year(load_obs(spark, tables_dir), job_dir(spark, "by-year"))
    return result.report


def sample_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 5% seeded per-station sample of the clean table, written as its own table."""
    result = tables.write_sample(load_obs(spark, tables_dir), job_dir(spark, "sample"))
    return result.sample


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the clean table, with failing rows quarantined."""
    result = tables.validate_and_quarantine(load_obs(spark, tables_dir), job_dir(spark, "validation"))
    return result.violations


def drop_flagged_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table of current values without quality-flagged days, written."""
    flagged = deliveries.flagged_kept_deliveries(
        load_deliveries(spark, tables_dir), load_fetch_log(spark, tables_dir)
    )
    result = tables.write_quality_filtered(flagged, job_dir(spark, "quality-filtered"))
    return result.table


# ----------------------------------------------------------------------------- models


def next_day_temperature_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day temperature model scored on the last two years, per station."""
    from wxledger.models.forecast import next_day_temperature_model as fit

    return fit(load_latest(spark, tables_dir))


def reading_anomaly_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicion scores of held-out stations' daily maxima."""
    from wxledger.models.anomaly import reading_anomaly_detector as fit

    return fit(_long(spark, tables_dir))


def extreme_rain_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day heavy-rain classifier scored on the last two years, per station."""
    from wxledger.models.rain import extreme_rain_classifier as fit

    return fit(load_latest(spark, tables_dir))


def climate_zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped into climate zones."""
    from wxledger.models.zones import climate_zone_clusters as fit

    return fit(load_latest(spark, tables_dir), load_stations(spark, tables_dir))


# ----------------------------------------------------------------------------- single steps


def _raw_chain(spark: SparkSession, tables_dir: str, steps: int) -> DataFrame:
    chain = [
        cleaning.drop_incomplete,
        cleaning.parse_dates,
        cleaning.drop_invalid_dates,
        cleaning.date_parts,
        cleaning.daily_mean_temperature,
        cleaning.scale_units,
    ]
    df = load_raw(spark, tables_dir)
    for step in chain[:steps]:
        df = df.transform(step)
    return df


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with all three measures present."""
    return _raw_chain(spark, tables_dir, 1)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete raw rows with their parsed date (null when not a real day)."""
    return _raw_chain(spark, tables_dir, 2)


def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete raw rows with a real date."""
    return _raw_chain(spark, tables_dir, 3)


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete dated rows with year, month and day."""
    return _raw_chain(spark, tables_dir, 4)


def daily_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete dated rows with the daily mean temperature."""
    return _raw_chain(spark, tables_dir, 5)


def scale_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete dated rows with measures in degrees and millimetres."""
    return _raw_chain(spark, tables_dir, 6)


def assign_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with each row's meteorological season."""
    return analyses.assign_season(load_obs(spark, tables_dir))


def period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly table with a YYYY-MM period label."""
    from wxledger.functions.calendar import period_label as label

    monthly = load_monthly(spark, tables_dir)
    return monthly.withColumn("period", label("obs_year", "obs_month"))


def correlation_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the daily temperature-precipitation correlation and its label."""
    return analyses.yearly_temp_precip_correlation(load_obs(spark, tables_dir))


def extremes_rank_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart labels Est-1 ... Est-10 of the ten hottest stations."""
    extremes = analyses.station_extremes(load_obs(spark, tables_dir))
    return presentation.extremes_rank_labels(extremes)


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly table sorted by year, month and station."""
    return analyses.chronological_order(load_monthly(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 15 rows of the monthly table in chronological order."""
    return analyses.preview(load_monthly(spark, tables_dir), 15, ["obs_year", "obs_month", "station"])
