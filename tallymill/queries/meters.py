"""Queries over the meter readings and the raw meter exports."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.formatting import join_fields
from tallymill.jobs import meters as jobs
from tallymill.models import clustering, linear
from tallymill.models.load_forecast import forecast_load
from tallymill.operators import cleaning, drift, sketches, statistics
from tallymill.plans import meters
from tallymill.plans.meters import MEASURES
from tallymill.sources.delimited import read_unquoted_csv
from tallymill.sources.files import read_lines
from tallymill.sources.replay import stage_as_files
from tallymill.sources.sinks import read_output_lines, write_lines, write_table
from tallymill.sources.tables import load_corpus, load_table
from tallymill.streaming import ingest
from tallymill.workspace import materialize, create_scratch_dir


def _load_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "meter_readings")


def _load_clean_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return meters.clean_readings(_load_readings(spark, sf_dir))


def _stage_meter_files(spark: SparkSession, sf_dir: str) -> str:
    return stage_as_files(load_table(spark, sf_dir, "meter_files"))


def meter_report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the meter job end to end, producing both reports and the scaled readings from the raw exports."""
    return jobs.run_meter_report(
        spark, _stage_meter_files(spark, sf_dir), create_scratch_dir(spark, "meters")
    )


def meter_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the min, max, count, mean and standard deviation of each measure over the complete readings."""
    return jobs.write_profile(
        _load_clean_readings(spark, sf_dir), create_scratch_dir(spark, "meters")
    )


def meter_normalize_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale each measure to [0, 1] using its global range and write the scaled readings."""
    cleaned_df = materialize(
        meters.clean_readings(load_corpus(spark, sf_dir, "meter_readings")), "readings"
    )
    return jobs.write_scaled(cleaned_df, create_scratch_dir(spark, "meters"))


def meter_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw exports and return every line with its status and, if valid, its parsed reading."""
    output_dir = create_scratch_dir(spark, "meter-intake")
    ingest.load_meter_files(
        spark, _stage_meter_files(spark, sf_dir), output_dir
    ).awaitTermination()
    tables = ingest.get_meter_ingest_tables(spark, output_dir)
    return tables.accepted.read().unionByName(
        tables.quarantine.read(), allowMissingColumns=True
    )


def meter_missing_value_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each column's missing values and the rows that cleaning drops solely because of that column."""
    return cleaning.audit_missing(_load_readings(spark, sf_dir), meters.TEXT_COLUMNS)


def meter_load_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each meter's load profile by hour of day, for weekdays and weekends separately."""
    return meters.compute_load_profile(_load_readings(spark, sf_dir))


def meter_daily_energy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each meter's daily energy into its three circuits and the unmetered remainder."""
    return meters.compute_daily_energy(_load_readings(spark, sf_dir))


def meter_gap_fill_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each meter's power resampled to one-minute intervals, interpolating gaps shorter than an hour."""
    return write_table(
        meters.resample_to_minutes(_load_readings(spark, sf_dir)),
        f"{create_scratch_dir(spark, 'meters')}/minutes",
    )


def meter_delivery_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the stored readings and the raw exports."""
    classified_lines = meters.classify_lines(
        read_lines(spark.read, _stage_meter_files(spark, sf_dir))
    )
    return drift.compare_samples(
        _load_clean_readings(spark, sf_dir), classified_lines, MEASURES
    )


def meter_load_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each meter's mean power for the next hour, using the later months as a holdout set."""
    return forecast_load(meters.parse_power_readings(_load_readings(spark, sf_dir)))


def meter_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Pearson correlation for each pair of measures."""
    return statistics.compute_correlations(
        _load_clean_readings(spark, sf_dir), MEASURES
    )


def meter_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values more than three standard deviations from their measure's mean."""
    return statistics.find_outliers(_load_clean_readings(spark, sf_dir), MEASURES)


def approx_meter_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate seven percentiles of each measure with a relative rank error of at most 0.001."""
    return sketches.estimate_percentiles(
        _load_clean_readings(spark, sf_dir), MEASURES, (1, 5, 25, 50, 75, 95, 99)
    )


def meter_load_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the scaled measures into four operating states."""
    return clustering.cluster_operating_states(
        _load_clean_readings(spark, sf_dir), MEASURES
    )


def meter_intensity_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear regression of current intensity on active power, reactive power and voltage."""
    *features, target = MEASURES
    fit_df = linear.fit_least_squares(
        _load_clean_readings(spark, sf_dir), features, target
    )
    return fit_df.withColumnsRenamed(
        {name: f"coef_{name.removeprefix('global_')}" for name in features}
    )


def meter_principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the principal components of the scaled measures and their explained variance."""
    return linear.compute_principal_components(
        _load_clean_readings(spark, sf_dir), MEASURES
    )


def scan_csv_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw exports without cleaning, with every column as a string."""
    return read_unquoted_csv(
        spark,
        _stage_meter_files(spark, sf_dir),
        meters.FILE_COLUMNS,
        meters.FILE_SEPARATOR,
    )


def sink_delimited_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the complete readings as comma-delimited text and return the written lines."""
    readings = cleaning.drop_incomplete(_load_readings(spark, sf_dir))
    path = f"{create_scratch_dir(spark, 'meters')}/readings"
    write_lines(readings, join_fields(",", *readings.columns), path)
    return read_output_lines(spark, path)


def null_sentinel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the '?' sentinel in the readings with null."""
    return cleaning.replace_sentinel_with_null(_load_readings(spark, sf_dir))


def drop_incomplete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop readings that contain a null, empty or '?' value."""
    return cleaning.drop_incomplete(_load_readings(spark, sf_dir))


def cast_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the measure columns to 32-bit floats, converting unparseable values to null."""
    return cleaning.cast_columns(
        _load_readings(spark, sf_dir), dict.fromkeys(MEASURES, "float")
    )


def column_extents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum, maximum and count of each measure."""
    return statistics.summarize(
        _load_clean_readings(spark, sf_dir), MEASURES, statistics.extents
    )


def column_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of each measure."""
    return statistics.summarize(
        _load_clean_readings(spark, sf_dir), MEASURES, statistics.moments
    )


def minmax_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete readings with each measure min-max scaled to [0, 1], without writing them."""
    return meters.normalize(_load_clean_readings(spark, sf_dir))
