"""Ready-to-run reports over a folder of check-up tables.

Each function takes a session and the folder holding the Parquet tables
(``checkups``, ``centers``, ``checkup_lines``, ``upload_files``) and returns
a DataFrame.  Reports and models over the current records (one row per
record, highest version wins) read a stored clean table, which is built once
and again when the check-ups have changed; so only that step shuffles them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import current as cur
from cohortlens.operators import explore, quality, summaries
from cohortlens.sources import tables
from cohortlens.sources.catalog import stored_folder

# Load columns that reports grouping by center, person or time carry along.
_KEEP = ["version", "person_id", "center_id", "exam_ts"]


def _clean_folder(spark: SparkSession, folder: str) -> str:
    """Where the clean table of the present check-ups is stored, with the load
    columns.  The first report after a change of the check-ups builds it."""
    return stored_folder(spark, _store(spark, "clean", folder),
                         lambda: cur.clean_table(tables.checkups(spark, folder), keep=_KEEP))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean table of the present check-ups."""
    return spark.read.parquet(_clean_folder(spark, folder))


# -- current records and derived tables ---------------------------------------

def current_checkups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its highest version, all columns unchanged."""
    return cur.current_records(tables.checkups(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with BMI, bands, risk flags and lifestyle group,
    stored as catalog table ``feature_table`` (replacing an earlier one)."""
    from cohortlens.sources.catalog import materialize_table

    df = cur.feature_table(tables.checkups(spark, folder))
    path = os.path.join(_store(spark, "tables", folder), "feature_table")
    return materialize_table(df, "feature_table", path)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table plus the seven outlier flags, stored as catalog table
    ``clean_table`` (replacing an earlier one)."""
    from cohortlens.schema import CLEAN_TABLE_COLUMNS
    from cohortlens.sources.catalog import materialize_table

    df = _clean(spark, folder).select(*CLEAN_TABLE_COLUMNS)
    path = os.path.join(_store(spark, "tables", folder), "clean_table")
    return materialize_table(df, "clean_table", path)


# -- data quality ---------------------------------------------------------------

def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, and per key column the records where it is null (or empty text)."""
    return quality.missing_counts(_clean(spark, folder))


def category_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Every smoking code and drinking flag value, null included, with its record count."""
    return quality.category_domains(_clean(spark, folder))


def measurement_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest value of nine key measurements, nulls ignored."""
    return quality.value_ranges(_clean(spark, folder))


def invalid_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose age, height, weight, pressures or glucose lie outside plausible ranges."""
    return quality.invalid_counts(_clean(spark, folder))


def invalid_record_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record and measurement outside its plausible range, with the center."""
    return quality.invalid_record_listing(_clean(spark, folder))


def outlier_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records flagged by each of the seven outlier rules, with their share."""
    return quality.outlier_flag_counts(_clean(spark, folder))


def outlier_invalid_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """How outlier rules and plausible ranges agree for weight, pressures and glucose."""
    return quality.outlier_invalid_crosstab(_clean(spark, folder))


def code_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per center, the non-standard sex and drinking codes it sends and how often."""
    return quality.code_variant_report(_clean(spark, folder))


def repeated_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload, rows loaded more than once: repeated distinct rows and extra copies."""
    return quality.repeated_row_report(tables.checkups(spark, folder))


def correction_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values changed between consecutive versions of each corrected record."""
    return quality.correction_change_report(tables.checkups(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per center, first deliveries loaded more than 60 days after the exam, and the longest delay."""
    return quality.late_arrival_profile(tables.checkups(spark, folder))


def center_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per center, the shares of current records with missing, implausible
    or non-standard values."""
    return quality.center_quality_scorecard(_clean(spark, folder))


def smoking_by_drinking_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Records and share per stored smoking code and drinking flag pair."""
    return summaries.smoking_by_drinking_codes(_clean(spark, folder))


# -- population and group summaries ---------------------------------------------

def population_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean blood pressures, glucose and BMI over current records, and the record count."""
    return summaries.population_means(_clean(spark, folder))


def risk_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Records with high blood pressure, high glucose and liver risk, and their shares."""
    return summaries.risk_prevalence(_clean(spark, folder))


def lifestyle_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current records in each smoking-and-drinking lifestyle group."""
    return summaries.group_counts(_clean(spark, folder))


def lifestyle_group_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each lifestyle group with high blood pressure, high glucose
    and liver risk (null when a group has no flagged record)."""
    return summaries.group_prevalence(_clean(spark, folder))


def lifestyle_group_bmi(spark: SparkSession, folder: str) -> DataFrame:
    """Mean BMI of each lifestyle group."""
    return summaries.group_means(_clean(spark, folder))


def demographic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, risk prevalence and mean BMI by age group and by sex."""
    return summaries.demographic_summary(_clean(spark, folder))


def risk_flag_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Records and share in each combination of the three risk flags."""
    return summaries.risk_flag_combinations(_clean(spark, folder))


def age_lifestyle_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Risk prevalence in each (age group, lifestyle group) cell."""
    return summaries.age_lifestyle_prevalence(_clean(spark, folder))


def center_risk_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Risk prevalence per screening center, with its region and name."""
    return summaries.center_risk_prevalence(_clean(spark, folder), tables.centers(spark, folder))


def region_risk_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Risk prevalence and smoker and drinker shares per region."""
    return summaries.region_risk_prevalence(_clean(spark, folder), tables.centers(spark, folder))


def yearly_risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Risk prevalence per exam year (UTC) and lifestyle group."""
    return summaries.yearly_risk_trend(_clean(spark, folder))


def bmi_category_risk_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Records and the three risk prevalences per BMI band."""
    return summaries.bmi_category_risk_prevalence(_clean(spark, folder))


def bmi_category_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """BMI band mix within each stored sex value."""
    return summaries.bmi_category_by_sex(_clean(spark, folder))


# -- exploration ------------------------------------------------------------------

def value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each age, smoking code and drinking value."""
    return explore.value_distribution(_clean(spark, folder))


def pairwise_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of key measurements, overall and per heart-risk group."""
    return explore.pairwise_correlations(_clean(spark, folder))


def high_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Age mix, smoker share and drinker share of the high heart-risk cohort."""
    return explore.high_risk_profile(_clean(spark, folder))


def measurement_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and 95th percentile of key measurements per lifestyle group."""
    return explore.measurement_percentiles(_clean(spark, folder))


def distinct_persons_per_center(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct persons per center, per exam year and over all years."""
    return explore.distinct_persons_per_center(tables.checkups(spark, folder))


def person_lifestyle_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between lifestyle groups from a person's check-up to their next."""
    return explore.person_lifestyle_transitions(_clean(spark, folder))


def risk_onset_by_lifestyle(spark: SparkSession, folder: str) -> DataFrame:
    """New cases of each risk at the next check-up, per lifestyle group and follow-up time."""
    return explore.risk_onset_by_lifestyle(_clean(spark, folder))


def exam_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per center and exam day, as the exam-day stream must end with."""
    return explore.exam_day_counts(tables.checkups(spark, folder))


def _harmonized_folder(spark: SparkSession, folder: str) -> str:
    """Where the harmonised records of the present check-ups are stored."""
    from cohortlens.operators.harmonize import harmonize

    return stored_folder(spark, _store(spark, "harmonized", folder),
                         lambda: harmonize(_clean(spark, folder), keep=_KEEP))


def harmonized_cohort_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every current record with unified codes, no impossible values and filled gaps,
    and the names of the columns that changed.  Table ``harmonized_cohort`` then
    names the stored records, with their load columns."""
    from cohortlens.sources.catalog import external_table

    stored = external_table(spark, "harmonized_cohort", _harmonized_folder(spark, folder))
    return stored.drop(*_KEEP)


def smoker_matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Each smoker's record with the like non-smoker's record nearest in time, and the
    heart risk of both.  The shares at risk are exported as report ``matched_smoking_risk``."""
    from cohortlens.plans import smoking
    from cohortlens.plans.baseline import export_reports

    pairs = spark.read.parquet(stored_folder(
        spark, _store(spark, "smoker-controls", folder),
        lambda: smoking.match_smokers(spark.read.parquet(_harmonized_folder(spark, folder)))))
    export_reports(spark, {"matched_smoking_risk": smoking.risk_shares(pairs)},
                   _exports(spark, "smoker-controls", folder), {"matched_smoking_risk"})
    return pairs


# -- uploads and ingest -------------------------------------------------------------

def _fingerprint(spark: SparkSession, folder: str) -> str:
    """Digest of path, size and time of every file of the check-up table: stored
    tables and models are reused only for unchanged input.  Spark lists the files
    and does not open them."""
    import hashlib

    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables.table_path(folder, "checkups"))
    found = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count(F.lit(1)), F.bit_xor("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{os.path.abspath(folder)}|{'|'.join(map(str, found))}".encode()).hexdigest()


def _store(spark: SparkSession, job: str, folder: str) -> str:
    """Fixed folder for a resumable job over the tables in ``folder``."""
    from cohortlens.session import stable_dir

    return stable_dir(spark, f"{job}-{_fingerprint(spark, folder)[:12]}")


def _named_store(spark: SparkSession, job: str, folder: str) -> str:
    """Fixed folder for a job that goes on as the tables in ``folder`` grow."""
    import hashlib

    from cohortlens.session import stable_dir

    return stable_dir(spark, f"{job}-{hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]}")


def checkup_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed line; the typed rows become catalog table
    ``checkup_rows`` and rejected lines table ``checkup_quarantine``."""
    from cohortlens.plans.ingest import ingest_lines
    from cohortlens.session import work_dir

    return ingest_lines(spark, tables.checkup_lines(spark, folder), work_dir(spark, "csv-ingest"))


def checkup_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that parsing rejects, with the reason."""
    from cohortlens.sources.csv_lines import quarantine

    return quarantine(tables.checkup_lines(spark, folder))


def upload_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against delivered rows per upload, with a status."""
    from cohortlens.operators.uploads import upload_reconciliation as recon

    return recon(tables.upload_files(spark, folder), tables.checkups(spark, folder),
                 tables.checkup_lines(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose content was delivered more than once, with the first delivery."""
    from cohortlens.operators.uploads import duplicate_deliveries as dups

    return dups(tables.upload_files(spark, folder))


def incremental_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending first delivery once, in arrival order; reruns
    resume from the ledger and return the same rows."""
    from cohortlens.plans.ingest import incremental_file_ingest as ingest

    return ingest(
        spark,
        tables.upload_files(spark, folder),
        tables.checkup_lines(spark, folder),
        tables.checkups(spark, folder),
        _named_store(spark, "incremental-ingest", folder),
    )


# -- model inputs -----------------------------------------------------------------------

def risk_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-risk and diabetes-risk targets of every current record."""
    from cohortlens.models import prepare

    return prepare.risk_targets(_clean(spark, folder))


def binary_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed 0/1 codes of sex and drinking for the classifiers."""
    from cohortlens.models import prepare

    return prepare.binary_encodings(_clean(spark, folder))


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ranked vocabularies of sex, drinking flag and smoking code."""
    from cohortlens.models import prepare

    return prepare.category_index(_clean(spark, folder))


def smoking_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's smoking index and one-hot vector (last level dropped)."""
    from cohortlens.models import prepare

    return prepare.smoking_one_hot(_clean(spark, folder))


def forest_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-slot feature vector of the heart-risk forest for every complete record."""
    from cohortlens.models import prepare

    return prepare.forest_feature_vectors(_clean(spark, folder))


def logistic_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The diabetes model feature vector, smoking one-hot encoded, per complete record."""
    from cohortlens.models import prepare

    return prepare.logistic_feature_vectors(_clean(spark, folder))


def mixture_standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 standardised features the segmentation mixture clusters on."""
    from cohortlens.models import prepare

    return prepare.mixture_standardized_features(_clean(spark, folder))


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable train/test split of current records by a hash of the record key."""
    from cohortlens.models import prepare

    return prepare.keyed_train_test_split(_clean(spark, folder))


def complete_case_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, records with every input it needs and records dropped."""
    from cohortlens.models import prepare

    return prepare.complete_case_report(_clean(spark, folder))


# -- models -------------------------------------------------------------------------------

def _models(spark: SparkSession, folder: str) -> str:
    return _store(spark, "models", folder)


def _exports(spark: SparkSession, job: str, folder: str) -> str:
    """Where the exports of ``job`` over ``folder`` lie; a new run replaces them."""
    return os.path.join(_named_store(spark, "exports", folder), job)


def cvd_risk_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the heart-risk forest; its reports are
    exported to a fixed folder under the checkpoint folder."""
    from cohortlens.plans import jobs

    return jobs.cvd_risk_forest(spark, _clean(spark, folder), _models(spark, folder),
                                _exports(spark, "cvd-risk-forest", folder))


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The stored heart-risk forest's impurity importance per feature."""
    from cohortlens.plans import jobs

    model = jobs.stored_forest(spark, _clean(spark, folder), _models(spark, folder))
    return jobs.forest_feature_importance_df(spark, model)


def diabetes_risk_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the diabetes logistic regression; reports are exported."""
    from cohortlens.plans import jobs

    return jobs.diabetes_risk_logistic(spark, _clean(spark, folder), _models(spark, folder),
                                       _exports(spark, "diabetes-risk-logistic", folder))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The stored diabetes model's signed coefficient per named slot."""
    from cohortlens.plans import jobs

    model = jobs.stored_logistic(spark, _clean(spark, folder), _models(spark, folder))
    return jobs.logistic_coefficients_df(spark, model)


def health_segmentation_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete record's cluster in the stored mixture; reports are exported."""
    from cohortlens.plans import jobs

    out = jobs.health_segmentation_mixture(spark, _clean(spark, folder), _models(spark, folder),
                                           _exports(spark, "health-segmentation", folder))
    return out.select("record_id", "cluster", "cluster_label")


def mixture_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Each mixture component's mean in standardised units."""
    from cohortlens.plans import jobs

    model = jobs.stored_mixture(spark, _clean(spark, folder), _models(spark, folder))
    return jobs.mixture_centroids_df(spark, model)


def mixture_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records and share per mixture cluster."""
    from cohortlens import evaluation as ev
    from cohortlens.plans import jobs

    out = jobs.health_segmentation_mixture(spark, _clean(spark, folder), _models(spark, folder))
    return ev.cluster_summary(out)


def mixture_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the mixture's clusters on the standardised features, graded."""
    from cohortlens import evaluation as ev
    from cohortlens.plans import jobs

    out = jobs.health_segmentation_mixture(spark, _clean(spark, folder), _models(spark, folder))
    return ev.silhouette(out)


def publish_models(spark: SparkSession, folder: str) -> None:
    """Train on the present check-ups, if not done yet, and publish the models
    that the two batch-scoring reports use from then on."""
    from cohortlens.plans import jobs

    jobs.publish_models(spark, _clean(spark, folder), _models(spark, folder), _published(spark, folder))


def _published(spark: SparkSession, folder: str) -> str:
    return _named_store(spark, "published-models", folder)


def cvd_risk_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the rows added by the incremental ingest with the published forest."""
    from cohortlens.models import registry
    from cohortlens.plans import jobs

    model, _ = registry.load(spark, _published(spark, folder), "cvd_forest")
    return jobs.score_new_rows_forest(model, incremental_file_ingest(spark, folder))


def model_scoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per center and month, the share of newly ingested rows that the published
    forest scores as high risk, against the share among its training records."""
    from cohortlens.models import registry
    from cohortlens.plans import jobs

    model, facts = registry.load(spark, _published(spark, folder), "cvd_forest")
    return jobs.scoring_drift(model, incremental_file_ingest(spark, folder), facts["baseline_pct"])


def cluster_assignment_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the rows added by the incremental ingest to the published mixture's clusters."""
    from cohortlens.models import registry
    from cohortlens.plans import jobs

    model, _ = registry.load(spark, _published(spark, folder), "health_mixture")
    return jobs.assign_new_rows(model, incremental_file_ingest(spark, folder))


def population_risk_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every current record with its heart-risk and diabetes-risk probability and
    class and its health cluster, from the stored models of the present check-ups;
    exported with its summaries.  Never trains: ``publish_models`` does."""
    from cohortlens.models import registry
    from cohortlens.plans import register

    models = [registry.load(spark, _models(spark, folder), name)[0]
              for name in ("cvd_forest", "diabetes_logistic", "health_mixture")]
    return register.publish_register(spark, _clean(spark, folder), *models, _exports(spark, "risk-register", folder))


def next_checkup_risk_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts, for persons the model has not seen, of heart risk at the next
    check-up.  The model is stored, and table ``next_checkup_forecasts`` gets a
    forecast from every person's latest complete check-up."""
    from cohortlens.models import registry
    from cohortlens.plans import forecast
    from cohortlens.sources.catalog import materialize_table

    clean = _clean(spark, folder)
    pairs = forecast.checkup_pairs(clean)
    model = registry.stored(spark, _models(spark, folder), "next_checkup_forest", lambda: forecast.train(pairs))
    materialize_table(forecast.latest_forecasts(model, clean), "next_checkup_forecasts",
                      os.path.join(_store(spark, "tables", folder), "next_checkup_forecasts"))
    return forecast.held_out_forecasts(model, pairs)


def lifestyle_change_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts, for persons the model has not seen, of the smoking and drinking group
    at the next check-up.  The model is stored, and table ``lifestyle_forecasts`` gets a
    forecast from every person's latest check-up."""
    from cohortlens.models import registry
    from cohortlens.plans import lifestyle
    from cohortlens.sources.catalog import materialize_table

    rows = lifestyle.histories(_clean(spark, folder)).checkpoint()
    pairs = lifestyle.lifestyle_pairs(rows)
    model = registry.stored(spark, _models(spark, folder), "lifestyle_forest", lambda: lifestyle.train(pairs))
    materialize_table(lifestyle.latest_forecasts(model, rows), "lifestyle_forecasts",
                      os.path.join(_store(spark, "tables", folder), "lifestyle_forecasts"))
    return lifestyle.held_out_forecasts(model, pairs)


# -- whole jobs -----------------------------------------------------------------------

def clean_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the files that the check-up table has gained since the last call
    into a stored clean table; returns the stored table's current rows."""
    from cohortlens.plans.upsert import apply_new_files

    return apply_new_files(spark, tables.table_path(folder, "checkups"), _named_store(spark, "clean-upsert", folder))


def center_year_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Store every center's current records, one extract per exam year, at a fixed
    place, and describe the extracts as read back from there."""
    from cohortlens.plans import extracts

    path = _exports(spark, "center-extracts", folder)
    clean = _clean(spark, folder)
    extracts.store_extracts(clean, path)
    spark.catalog.refreshByPath(path)
    return extracts.describe_extracts(extracts.read_extracts(spark, path, clean))


def monthly_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """The lifestyle report as it stood at each month's end, before later
    corrections and late records.  The stored history grows with each new load."""
    from cohortlens.plans.history import extend_history

    return extend_history(spark, tables.table_path(folder, "checkups"), _named_store(spark, "report-history", folder))


def cohort_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load all new uploads, bring the stored cohort up to date with them and
    report risk and size per lifestyle group, new people included."""
    from cohortlens.plans import ingest, refresh

    incremental_file_ingest(spark, folder)
    return refresh.refresh_cohort(
        spark, _clean_folder(spark, folder), tables.checkups(spark, folder),
        ingest.ingested_rows(spark, _named_store(spark, "incremental-ingest", folder)),
        _named_store(spark, "cohort", folder), _exports(spark, "cohort-refresh", folder))


def baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole baseline analysis as one long table
    (report, group_value, metric, value)."""
    from cohortlens.plans.baseline import baseline_report as run

    return run(_clean(spark, folder))


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the baseline reports (one file each) and the row-level tables
    (many files: the records as the three models score them, the invalid value
    listing and the risk targets) as headed CSV folders at a fixed place, replacing
    those of an earlier run; returns what was written.  Domains and lifestyle
    groups are sorted."""
    from cohortlens.models import prepare
    from cohortlens.plans import jobs
    from cohortlens.plans.baseline import export_reports

    def by_group(report: DataFrame) -> DataFrame:
        return summaries.sort_report(report, "lifestyle_group", one_task=True)

    clean = _clean(spark, folder)
    small = {
        "missing_value_counts": quality.missing_counts(clean),
        "category_domains": summaries.sort_report(quality.category_domains(clean), "column_name", name="value", one_task=True),
        "measurement_ranges": quality.value_ranges(clean),
        "invalid_value_counts": quality.invalid_counts(clean),
        "population_means": summaries.population_means(clean),
        "risk_prevalence": summaries.risk_prevalence(clean),
        "lifestyle_group_counts": by_group(summaries.group_counts(clean)),
        "lifestyle_group_prevalence": by_group(summaries.group_prevalence(clean)),
        "lifestyle_group_bmi": by_group(summaries.group_means(clean)),
    }
    models = _models(spark, folder)
    large = {
        "cvd_risk_predictions": jobs.cvd_risk_forest(spark, clean, models),
        "diabetes_risk_predictions": jobs.diabetes_risk_logistic(spark, clean, models),
        "health_segments": jobs.health_segmentation_mixture(spark, clean, models).select(
            "record_id", "cluster", "cluster_label", "max_probability"),
        "invalid_record_listing": quality.invalid_record_listing(clean),
        "risk_targets": prepare.risk_targets(clean),
    }
    return export_reports(spark, {**small, **large}, _exports(spark, "reports", folder), set(small))
