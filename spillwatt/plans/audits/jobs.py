"""Jobs that audit the staged samples, the published files and the load manifest."""

from pyspark.sql import DataFrame, SparkSession

from spillwatt.operators import audits, provenance
from spillwatt.operators.mart import build_plant_monthly
from spillwatt.plans.mart.jobs import generation_monthly
from spillwatt.plans.samples.jobs import read_samples
from spillwatt.sources.archive import Archive
from spillwatt.sources.datasets import CURTAILMENT_DATASETS
from spillwatt.sources.manifest import read_log_table
from spillwatt.sources.tables import Tables


def _read_all_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    generation = Tables(spark, data_dir)["generation_hourly"]
    return audits.union_samples(read_samples(spark, data_dir), generation)


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by file period and sample month. Fails on unparseable timestamps."""
    return audits.samples_by_period_and_month(_read_all_samples(spark, data_dir))


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row floors, missing values and value ranges of every staged period."""
    return audits.period_checks(_read_all_samples(spark, data_dir))


def duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate samples, whether exact duplicates or ones with conflicting values."""
    return audits.duplicate_samples(read_samples(spark, data_dir))


def plant_monthly_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's energy totals and rate using only the latest version of each sample."""
    return audits.deduplicated_monthly_energy(read_samples(spark, data_dir))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each plant's half-hourly time series, which understate monthly totals."""
    return audits.sample_gaps(read_samples(spark, data_dir))


def generation_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the curtailment files with the generation dataset for each plant and month."""
    mart = build_plant_monthly(read_samples(spark, data_dir))
    return audits.reconcile_generation(mart, generation_monthly(spark, data_dir))


def unattributed_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise curtailed energy with no plant ID, which makes reason totals exceed the mart's."""
    return audits.summarize_unattributed_curtailment(read_samples(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each plant's curtailed energy when the publisher revised a file."""
    archive = Archive.of(Tables(spark, data_dir))
    valid_versions = archive.headers(CURTAILMENT_DATASETS).where("valid")
    readings = archive.parse(valid_versions, ["id_ons", *audits.READING_COLUMNS])
    return audits.compute_revision_impact(valid_versions, readings)


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full load manifest as typed records. Fails on invalid JSON."""
    return read_log_table(Tables(spark, data_dir))


def manifest_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manifest record, with all its fields, for each dataset and period."""
    return provenance.get_latest_records(manifest_scan(spark, data_dir))


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hash, row count, size and fetch time of loaded files by dataset and period."""
    return provenance.summarize_manifest(manifest_scan(spark, data_dir))


def manifest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each period was reloaded, revised or reverted to an older version."""
    return provenance.count_revisions(manifest_scan(spark, data_dir))
