"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed Parquet tables
(``shipments``, ``sites``, ``dosing_events``, ``landing_shipments``, ``ground_truth``) and
returns a DataFrame; jobs that publish tables write them under the session's checkpoint
folder (see :mod:`trialguard.plans.warehouse`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialguard.config import RuleConfig
from trialguard.operators import checks, cold_chain, dosing, enrollment, gate
from trialguard.sources import tables

DEFAULT_RULES = RuleConfig()


# -- anomaly rules ----------------------------------------------------------------------------

def cold_chain_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Did each shipment's cold chain break for 30 minutes or more, and how badly?"""
    return cold_chain.cold_chain_breach(
        tables.shipments(spark, tables_dir), DEFAULT_RULES.breach_minutes
    )


def reading_excursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment's logger readings in time order with their distance outside range."""
    return cold_chain.reading_excursions(tables.shipments(spark, tables_dir))


def excursion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive out-of-range readings grouped into runs with start, end and peak."""
    return cold_chain.excursion_runs_table(tables.shipments(spark, tables_dir))


def longest_excursion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment's longest excursion run; the earliest wins a tie."""
    return cold_chain.longest_excursion(tables.shipments(spark, tables_dir))


def total_excursion_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All time each shipment spent in out-of-range runs."""
    return cold_chain.total_excursion_minutes(tables.shipments(spark, tables_dir))


def reading_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger coverage per shipment: readings, largest gap, repeated instants, off-transit."""
    return cold_chain.reading_gap_audit(tables.shipments(spark, tables_dir))


def dosing_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses outside their three-day window or flagged by the site."""
    return dosing.dosing_deviation(
        tables.dosing_events(spark, tables_dir), DEFAULT_RULES.window_days
    )


def dosing_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dose's offset from schedule graded by multiples of the window."""
    return dosing.dosing_severity(
        tables.dosing_events(spark, tables_dir), DEFAULT_RULES.window_days
    )


def enrollment_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's enrollment projected linearly to its deadline."""
    return enrollment.enrollment_projection(tables.sites(spark, tables_dir), DEFAULT_RULES.as_of)


def enrollment_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site classified complete, on track, at risk or missed, with a shortfall score."""
    return enrollment.enrollment_risk(tables.sites(spark, tables_dir), DEFAULT_RULES.as_of)


# -- structural checks ------------------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per required shipment column."""
    return checks.null_counts(tables.shipments(spark, tables_dir), checks.SHIPMENT_REQUIRED)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment ids on more than one row."""
    return checks.repeated_values(tables.shipments(spark, tables_dir), "shipment_id")


def check_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier values outside the approved list, with their row counts."""
    return checks.values_outside(
        tables.shipments(spark, tables_dir), "carrier", DEFAULT_RULES.carriers
    )


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site rows whose enrollment counts break their lower bounds."""
    s = tables.sites(spark, tables_dir)
    actual_fails = F.coalesce(F.col("enrollment_actual") < 0, F.lit(False))
    target_fails = F.coalesce(F.col("enrollment_target") < 1, F.lit(False))
    return s.select(
        "site_id",
        "batch_id",
        "enrollment_actual",
        "enrollment_target",
        actual_fails.alias("actual_fails"),
        target_fails.alias("target_fails"),
    ).where(F.col("actual_fails") | F.col("target_fails"))


def check_pair_greater(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments that arrived no later than they were shipped."""
    s = tables.shipments(spark, tables_dir)
    return s.where(F.col("actual_arrival") <= F.col("ship_timestamp")).select(
        "shipment_id", "batch_id", "ship_timestamp", "actual_arrival"
    )


def check_nested_plausible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose temperature log holds a physically implausible reading."""
    s = tables.shipments(spark, tables_dir)
    return s.select(
        "shipment_id",
        "batch_id",
        "landed_at",
        checks.implausible_reading(F.col("temperature_log")).alias("has_implausible_reading"),
    )


def cross_batch_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment rows whose id already arrived in an earlier batch."""
    from trialguard.operators import history

    return history.cross_batch_repeats(tables.shipments(spark, tables_dir), "shipment_id")


def suite_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve shipment checks over the whole table, with failing row counts."""
    return checks.suite_report(
        tables.shipments(spark, tables_dir), checks.shipments_suite(DEFAULT_RULES.carriers)
    )


def suite_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine site checks over the whole table, with failing row counts."""
    return checks.suite_report(tables.sites(spark, tables_dir), checks.sites_suite())


def suite_dosing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven dosing checks over the whole table, with failing row counts."""
    return checks.suite_report(tables.dosing_events(spark, tables_dir), checks.dosing_suite())


# -- the gate, evaluated without writing --------------------------------------------------------

def _landed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, table)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every landed batch of the three tables."""
    parts = []
    for table in ("shipments", "sites", "dosing_events"):
        suite = checks.suite_for(table)
        keys = gate.key_audit(gate.with_row_mask(_landed(spark, tables_dir, table), suite), suite)
        parts.append(
            gate.batch_summary(keys, suite).select(
                F.lit(table).alias("table_name"),
                "batch_id",
                "total_rows",
                "checks_passed",
                "checks_failed",
                "success",
                "failed_ids",
                "null_id_rows",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failing shipment id of each batch with the labels of the checks it failed."""
    suite = checks.shipments_suite(DEFAULT_RULES.carriers)
    flagged = gate.with_row_mask(tables.shipments(spark, tables_dir), suite)
    return gate.failing_ids(flagged, suite).select(
        "batch_id", "shipment_id", F.col(gate.REASONS).alias("reasons")
    )


def split_valid_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipments row with its validity and failure reason."""
    suite = checks.shipments_suite(DEFAULT_RULES.carriers)
    return gate.annotate(tables.shipments(spark, tables_dir), suite)


# -- write-audit-publish ----------------------------------------------------------------------

def _gate(spark: SparkSession, tables_dir: str, table: str, name: str, **kwargs):
    from trialguard.plans.ingest import GateRun, gate_table
    from trialguard.plans.warehouse import Warehouse

    run = GateRun(Warehouse.fresh(spark, name), checks.suite_for(table), table)
    gate_log = gate_table(run, _landed(spark, tables_dir, table), **kwargs)
    return run, gate_log


def gated_ingest_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every landed shipments batch; return the published table."""
    run, _ = _gate(spark, tables_dir, "shipments", "gated_ingest_shipments")
    return run.warehouse.read(run.tables["published"])


def gated_ingest_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every landed site-master batch; return the published table."""
    run, _ = _gate(spark, tables_dir, "sites", "gated_ingest_sites")
    return run.warehouse.read(run.tables["published"])


def gated_ingest_dosing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every landed dosing batch; return the published table."""
    run, _ = _gate(spark, tables_dir, "dosing_events", "gated_ingest_dosing_events")
    return run.warehouse.read(run.tables["published"])


def ensure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the published shipments table, empty, from the batch schema."""
    from trialguard.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "ensure_table")
    wh.ensure("shipments", tables.shipments(spark, tables_dir).schema)
    return wh.read("shipments")


def stage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every landed shipments batch out of sight of the published table."""
    from trialguard.plans.ingest import GateRun, landing_order, read_staged, stage
    from trialguard.plans.warehouse import Warehouse

    landed = tables.shipments(spark, tables_dir)
    run = GateRun(Warehouse.fresh(spark, "stage_batch"), checks.suite_for("shipments"), "shipments")
    stage(run, landed, landing_order(landed))
    return read_staged(run)


def read_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every shipments batch, then read each back: rows, distinct ids, null ids."""
    from trialguard.plans import ingest
    from trialguard.plans.warehouse import Warehouse

    landed = tables.shipments(spark, tables_dir)
    run = ingest.GateRun(
        Warehouse.fresh(spark, "read_staged"), checks.suite_for("shipments"), "shipments"
    )
    ingest.stage(run, landed, ingest.landing_order(landed))
    ident = F.col("shipment_id")
    return (
        ingest.read_staged(run)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(ident).alias("distinct_ids"),
            F.count_if(ident.isNull()).alias("null_ids"),
        )
    )


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every shipments batch; return the quarantine table."""
    run, _ = _gate(spark, tables_dir, "shipments", "quarantine_rows")
    return run.warehouse.read(run.tables["quarantine"])


def quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every shipments batch, then publish the quarantined rows that pass once repeated rows
    and carrier spelling are repaired; return those."""
    from trialguard.plans.release import release_repaired

    run, _ = _gate(spark, tables_dir, "shipments", "quarantine_release")
    return release_repaired(run, DEFAULT_RULES.carriers)


def _published_where(spark: SparkSession, tables_dir: str, name: str, kind) -> DataFrame:
    run, gate_log = _gate(spark, tables_dir, "shipments", name)
    chosen = gate_log.where(kind(F.col("published_count"), F.col("quarantined_count")))
    published = run.warehouse.read(run.tables["published"])
    return published.join(chosen.select("batch_id"), "batch_id", "left_semi").select(*published.columns)


def publish_clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows that came from batches without an invalid row."""
    return _published_where(spark, tables_dir, "publish_clean_batch", lambda p, q: (q == 0) & (p > 0))


def publish_valid_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows that came from batches mixing valid and invalid rows."""
    return _published_where(spark, tables_dir, "publish_valid_subset", lambda p, q: (q > 0) & (p > 0))


def publish_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: whole, partial or no publish, with the counts."""
    _, gate_log = _gate(spark, tables_dir, "shipments", "publish_outcome")
    return gate_log.select(
        "table_name", "batch_id", "published_count", "quarantined_count", "fast_forwarded"
    )


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate shipments batches in landing order, in small commit groups that a restart resumes;
    report what the published and quarantine tables hold per batch."""
    run, _ = _gate(spark, tables_dir, "shipments", "resume_ingest", batches_per_commit=64)
    from trialguard.plans.ingest import table_counts

    return table_counts(run, tables.shipments(spark, tables_dir))


def current_shipment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per shipment id, merged from the published batches."""
    from trialguard.plans import current

    run, _ = _gate(spark, tables_dir, "shipments", "current_shipment_state")
    published = run.warehouse.read(run.tables["published"])
    current.merge(run.warehouse, "shipments_current", published, "shipment_id")
    return current.read(run.warehouse, "shipments_current")


# -- gold rule tables -------------------------------------------------------------------------

def _gold(spark: SparkSession, tables_dir: str, table: str, name: str) -> DataFrame:
    from trialguard.plans import gold

    run, _ = _gate(spark, tables_dir, table, name)
    gold.refresh(run.warehouse, table, DEFAULT_RULES)
    return run.warehouse.read(gold.RULES[table][0])


def gold_cold_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cold-chain verdicts of every published shipment, written as the gold breach table."""
    from trialguard.operators.cold_chain import VERDICT_COLUMNS

    return _gold(spark, tables_dir, "shipments", "gold_cold_chain").select(
        "shipment_id", "batch_id", *VERDICT_COLUMNS
    )


def gold_dosing_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dosing verdicts of every published dosing event, written as the gold table."""
    return _gold(spark, tables_dir, "dosing_events", "gold_dosing_deviation").select(
        "event_id", "batch_id", *dosing.VERDICT_COLUMNS
    )


def gold_enrollment_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment verdicts of every published site record, written as the gold table."""
    return _gold(spark, tables_dir, "sites", "gold_enrollment_risk").select(
        "site_id", "batch_id", *enrollment.VERDICT_COLUMNS
    )


def gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three gold tables from published rows and count verdicts per rule."""
    from trialguard.plans import gold
    from trialguard.plans.ingest import GateRun, gate_table
    from trialguard.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "gold_tables")
    for table in ("shipments", "dosing_events", "sites"):
        gate_table(GateRun(wh, checks.suite_for(table), table), _landed(spark, tables_dir, table))
        gold.refresh(wh, table, DEFAULT_RULES)
    return gold.verdict_counts(wh)


def gold_refresh_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate the landing days in two goes, each followed by a refresh of only the gold rows whose
    batches it published; return the refresh log."""
    from trialguard.plans import refresh
    from trialguard.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "gold_refresh")
    for table in ("shipments", "dosing_events", "sites"):
        refresh.gate_and_refresh(wh, table, _landed(spark, tables_dir, table), DEFAULT_RULES, goes=2)
    return refresh.refresh_log(wh)


def daily_ingest_and_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate all landing days of the three tables, publish, quarantine and refresh gold."""
    from trialguard.plans.daily import run_daily
    from trialguard.plans.warehouse import Warehouse

    landed = {t: _landed(spark, tables_dir, t) for t in ("shipments", "sites", "dosing_events")}
    return run_daily(spark, landed, Warehouse.fresh(spark, "daily"), DEFAULT_RULES)


# -- reports ----------------------------------------------------------------------------------
# Reports read the same rows the gate publishes and the gold tables hold; here they are
# derived in one plan from the landed tables (gate, then rule) instead of from written tables.

def _published(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    landed = _landed(spark, tables_dir, table)
    valid = gate.annotate(landed, checks.suite_for(table)).where(F.col("is_valid"))
    return valid.select(*landed.columns)


def _gold_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Verdicts of the rows that the gate publishes.

    The rule is applied to the landed rows, whose logs are then dropped, so that only narrow rows meet
    the failing ids.
    """
    from trialguard.plans import gold

    landed, suite = _landed(spark, tables_dir, table), checks.suite_for(table)
    judged = gold.RULES[table][1](landed, DEFAULT_RULES)
    failing = gate.failing_ids(gate.with_row_mask(landed, suite), suite)
    return gate.annotate(judged, suite, failing=failing).where("is_valid").select(*judged.columns)


def carrier_breach_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers compared by how often and how badly their published shipments broke."""
    from trialguard.operators import reports

    return reports.carrier_breach_rates(_gold_rows(spark, tables_dir, "shipments"))


def lane_breach_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depot-to-site lanes ranked by cold-chain breach rate."""
    from trialguard.operators import reports

    return reports.lane_breach_rates(_gold_rows(spark, tables_dir, "shipments"))


def breach_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cold-chain breaches per temperature profile by ship week."""
    from trialguard.operators import reports

    return reports.breach_trend_weekly(_gold_rows(spark, tables_dir, "shipments"))


def top_breach_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten destination sites with the most cold-chain breaches."""
    from trialguard.operators import reports

    return reports.top_breach_sites(_gold_rows(spark, tables_dir, "shipments"), 10)


def worst_excursions_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred breached shipments with the largest temperature excursion."""
    from trialguard.operators import reports

    return reports.worst_excursions(_gold_rows(spark, tables_dir, "shipments"), 100)


def rule_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach counts and severities at thresholds from 15 to 120 minutes."""
    from trialguard.operators import reports

    return reports.threshold_sweep(_published(spark, tables_dir, "shipments"))


def breach_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded random review sample of at most 25 breached shipments per severity."""
    from trialguard.operators import reports

    return reports.breach_review_sample(_gold_rows(spark, tables_dir, "shipments"), seed=42)


def shipment_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's arrival delays against expected arrival, with exact median and p95."""
    from trialguard.operators import reports

    return reports.shipment_delay_stats(_published(spark, tables_dir, "shipments"))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay quantiles per carrier over all landed shipments."""
    from trialguard.operators import reports

    return reports.approx_delay_quantiles(tables.shipments(spark, tables_dir))


def temperature_profile_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published logger readings summarised per temperature profile."""
    from trialguard.operators import reports

    return reports.temperature_profile_stats(_published(spark, tables_dir, "shipments"))


def approx_hot_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination sites receiving a large share of all shipments."""
    from trialguard.operators import reports

    return reports.hot_destinations(tables.shipments(spark, tables_dir))


def dosing_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dosing deviations and their sources for windows from 1 to 14 days."""
    from trialguard.operators import reports

    return reports.window_sweep(_published(spark, tables_dir, "dosing_events"))


def approx_distinct_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients dosed per trial, estimated from sketches."""
    from trialguard.operators import reports

    return reports.approx_distinct_patients(tables.dosing_events(spark, tables_dir))


def site_dosing_deviation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites compared by how often their patients' doses deviate, by signal."""
    from trialguard.operators import reports

    return reports.site_dosing_deviation_rates(_gold_rows(spark, tables_dir, "dosing_events"))


def patient_deviation_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, the longest run of consecutive deviating doses."""
    from trialguard.operators import reports

    return reports.patient_deviation_streaks(_gold_rows(spark, tables_dir, "dosing_events"))


def flag_reliability_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each site's own deviation flag agrees with the dose dates."""
    from trialguard.operators import reports

    return reports.flag_reliability_by_site(
        _published(spark, tables_dir, "dosing_events"), DEFAULT_RULES.window_days
    )


def flag_accuracy_vs_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial, how often the site flag catches labelled deviations and fires falsely."""
    from trialguard.operators import reports

    return reports.flag_accuracy_vs_labels(
        tables.dosing_events(spark, tables_dir), tables.ground_truth(spark, tables_dir)
    )


def enrollment_pace_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites of each trial ranked by enrollment pace, slowest first."""
    from trialguard.operators import reports

    return reports.enrollment_pace_rank(_gold_rows(spark, tables_dir, "sites"))


def trial_enrollment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment risk rolled up by trial and country with subtotals and a total."""
    from trialguard.operators import reports

    return reports.trial_enrollment_rollup(_gold_rows(spark, tables_dir, "sites"))


def trial_supply_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per trial joining breaches, dosing deviations and enrollment risk."""
    from trialguard.operators import reports

    return reports.trial_supply_summary(
        _gold_rows(spark, tables_dir, "shipments"),
        _gold_rows(spark, tables_dir, "dosing_events"),
        _gold_rows(spark, tables_dir, "sites"),
    )


def site_risk_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per site: enrollment risk, inbound breaches and patients' deviations."""
    from trialguard.operators import reports

    return reports.site_risk_dashboard(
        _gold_rows(spark, tables_dir, "shipments"),
        _gold_rows(spark, tables_dir, "dosing_events"),
        _gold_rows(spark, tables_dir, "sites"),
    )


def breach_exposed_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doses given from a site's latest delivery when that had broken the cold chain."""
    from trialguard.operators import exposure, history

    deliveries = history.latest_per_key(_gold_rows(spark, tables_dir, "shipments"), "shipment_id")
    doses = history.latest_per_key(_published(spark, tables_dir, "dosing_events"), "event_id")
    return exposure.breach_exposed_doses(deliveries, doses)


def site_enrollment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's enrollment count across successive extracts of the site master."""
    from trialguard.operators import history

    snapshots, suite = _landed(spark, tables_dir, "site_snapshots"), checks.suite_for("sites")
    return history.enrollment_history(gate.annotate(snapshots, suite).where("is_valid").select(*snapshots.columns))


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published shipments and doses pointing to unknown sites or to foreign trials."""
    from trialguard.operators import reports

    return reports.referential_integrity(
        _published(spark, tables_dir, "shipments"),
        _published(spark, tables_dir, "dosing_events"),
        _published(spark, tables_dir, "sites"),
    )


def _invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for table in ("shipments", "sites", "dosing_events"):
        annotated = gate.annotate(_landed(spark, tables_dir, table), checks.suite_for(table))
        parts.append(
            annotated.select(
                F.lit(table).alias("table_name"), "batch_id", "landed_at", "is_valid", "failure_reason"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per table and failed check across all batches."""
    from trialguard.operators import reports

    return reports.quarantine_reason_counts(_invalid_rows(spark, tables_dir).where(~F.col("is_valid")))


def batch_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's rejected share batch by batch, with a running share."""
    from trialguard.operators import reports

    per_batch = (
        _invalid_rows(spark, tables_dir)
        .groupBy("table_name", "batch_id")
        .agg(
            F.min("landed_at").alias("batch_start"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        )
    )
    return reports.batch_quality_trend(per_batch)


def late_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records land after the event they describe, per table and batch."""
    from trialguard.operators import reports

    ship = reports.late_landing_rows(
        tables.shipments(spark, tables_dir), "shipments", F.col("actual_arrival")
    )
    dose = reports.late_landing_rows(
        tables.dosing_events(spark, tables_dir),
        "dosing_events",
        reports.dose_event_time(F.col("actual_date")),
    )
    return ship.unionByName(dose)


def duplicate_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment ids landed more than once, and whether the copies differ."""
    from trialguard.operators import history

    return history.version_report(tables.shipments(spark, tables_dir), "shipment_id")


# -- extracts and sidecars --------------------------------------------------------------------

def csv_export_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments exported as a CSV extract, read back as text."""
    from trialguard.plans.warehouse import Warehouse
    from trialguard.sources import extracts

    shipments = tables.shipments(spark, tables_dir)
    path = Warehouse.fresh(spark, "csv_export").path("shipments_extract")
    extracts.write_extract(shipments, path)
    return extracts.read_extract_text(spark, path, shipments.columns)


def csv_ingest_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shipment extract lines typed, with parsed logs and ranges."""
    from trialguard.sources import extracts

    return extracts.type_shipment_lines(tables.landing_shipments(spark, tables_dir))


def landing_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw extract lines typed, gated per landing day, published and quarantined."""
    from trialguard.plans.ingest import GateRun, gate_table
    from trialguard.plans.warehouse import Warehouse
    from trialguard.sources import extracts

    typed = extracts.type_shipment_lines(tables.landing_shipments(spark, tables_dir))
    shipment_columns = [c for c in typed.columns if c not in ("source_file", "line_no")]
    typed = typed.select(
        *shipment_columns,
        extracts.landing_batch(F.col("source_file")).alias("batch_id"),
        "source_file",
        "line_no",
    )
    run = GateRun(Warehouse.fresh(spark, "landing_extract_ingest"), checks.suite_for("shipments"), "landing_shipments")
    gate_table(run, typed)
    return run.warehouse.read(run.tables["published"])


def label_sidecar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injected labels written to one sidecar per entity, read back."""
    from trialguard.plans.warehouse import Warehouse
    from trialguard.sources import sidecars

    path = Warehouse.fresh(spark, "label_sidecar").path("labels")
    sidecars.write_sidecars(tables.ground_truth(spark, tables_dir), path)
    return sidecars.read_sidecars(spark, path)


# -- labelled synthetic data ------------------------------------------------------------------

def synth_temperature_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A generated logger series for each landed shipment, some with a labelled excursion."""
    from trialguard.synth import generators

    return generators.synth_temperature_logs(tables.shipments(spark, tables_dir), seed=42)


SITE_COUNTRIES = (
    "United States", "Germany", "France", "United Kingdom", "Spain", "Italy",
    "Poland", "Japan", "South Korea", "Brazil", "Canada", "Australia",
)


def synth_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A labelled site master in 20 trials, with as many sites as have landed."""
    from trialguard.synth import generators

    n = tables.sites(spark, tables_dir).where("site_id is not null").select("site_id").distinct().count()
    countries = spark.createDataFrame([(c,) for c in SITE_COUNTRIES], "country string")
    return generators.synth_sites(spark, n, countries, n_trials=20, seed=42, id_digits=5)


def synth_dosing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled dosing events for patients of the landed sites, as many as landed doses."""
    from trialguard.synth import generators

    n = tables.dosing_events(spark, tables_dir).count()
    return generators.synth_dosing_events(spark, tables.sites(spark, tables_dir), n, seed=42)


def synth_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled shipments addressed to the landed sites, as many as landed shipments."""
    from trialguard.synth import generators

    n = tables.shipments(spark, tables_dir).count()
    return generators.synth_shipments(spark, tables.sites(spark, tables_dir), n, seed=42)


# -- scoring and evidence runs ----------------------------------------------------------------

def label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injected anomalies and defects per entity."""
    from trialguard.operators import scoring

    return scoring.label_totals(tables.ground_truth(spark, tables_dir))


def detection_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many labelled anomalies each rule flagged, and how many flags were wrong."""
    from trialguard.operators import scoring

    predicted = scoring.predictions(
        _gold_rows(spark, tables_dir, "shipments"),
        _gold_rows(spark, tables_dir, "dosing_events"),
        _gold_rows(spark, tables_dir, "sites"),
    )
    return scoring.confusion(predicted, tables.ground_truth(spark, tables_dir)).select(
        "entity", "scored", "tp", "fp", "fn", "tn", "recall", "precision"
    )


def _dataset_size(spark: SparkSession, tables_dir: str):
    from trialguard.plans.evaluation import DatasetSize

    sites = tables.sites(spark, tables_dir)
    return DatasetSize(
        sites=max(sites.where(F.col("site_id").isNotNull()).select("site_id").distinct().count(), 1),
        shipments=tables.shipments(spark, tables_dir).count(),
        dosing_events=tables.dosing_events(spark, tables_dir).count(),
    )


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trialguard.functions.keys import normalise_key

    s = tables.sites(spark, tables_dir)
    return s.where(F.col("country").isNotNull()).select(F.initcap(normalise_key(F.col("country"))).alias("country"))


def generate_labelled_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate labelled tables the size of the landed ones, export extracts and sidecars;
    report the label totals read back from the sidecars."""
    from trialguard.operators import scoring
    from trialguard.plans import evaluation
    from trialguard.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "generated")
    paths = evaluation.generate_dataset(
        spark, wh, _dataset_size(spark, tables_dir), _countries(spark, tables_dir), seed=42
    )
    return scoring.label_totals(evaluation.read_labels(spark, paths["labels"]))


def detection_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end evidence: generate, export, ingest, gate, publish, apply, score."""
    from trialguard.plans import evaluation
    from trialguard.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "evaluation")
    paths = evaluation.generate_dataset(
        spark, wh, _dataset_size(spark, tables_dir), _countries(spark, tables_dir), seed=42
    )
    return evaluation.evaluate(spark, wh, paths, DEFAULT_RULES)


# -- streaming --------------------------------------------------------------------------------

def _stream(spark: SparkSession, tables_dir: str, table: str, name: str, alerts=None):
    from trialguard.plans.warehouse import Warehouse
    from trialguard.schemas import TABLE_SCHEMAS
    from trialguard.streaming.gate import GateStream

    wh = Warehouse.fresh(spark, name)
    stream = GateStream(
        spark, wh, checks.suite_for(table), table, TABLE_SCHEMAS[table],
        on_published=alerts(DEFAULT_RULES) if alerts else None,
    )
    # A glob selects the one table file inside the folder of landed tables.
    stream.run_to_end(tables.table_path(tables_dir, table) + "*", wh.path("_stream_checkpoint"))
    return wh


def streaming_shipment_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments gated as a stream, batch by batch once complete; the published table."""
    wh = _stream(spark, tables_dir, "shipments", "streaming_shipment_gate")
    return wh.read("shipments")


def streaming_cold_chain_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach alerts raised as gated shipment batches are published from a stream."""
    from trialguard.streaming.gate import cold_chain_alerts

    wh = _stream(spark, tables_dir, "shipments", "streaming_cold_chain_alerts", cold_chain_alerts)
    return wh.read("cold_chain_alerts")


def streaming_dosing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviation alerts raised as gated dosing batches are published from a stream."""
    from trialguard.streaming.gate import dosing_alerts

    wh = _stream(spark, tables_dir, "dosing_events", "streaming_dosing_alerts", dosing_alerts)
    return wh.read("dosing_alerts")


def breach_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a breach model on three quarters of the labelled published shipments and score
    the held-out quarter."""
    from trialguard.functions.rows import with_fingerprint
    from trialguard.operators import risk_model

    rows = risk_model.labelled(
        with_fingerprint(_published(spark, tables_dir, "shipments")), tables.ground_truth(spark, tables_dir)
    )
    train, test = risk_model.holdout(rows)
    return risk_model.score(risk_model.train(train), test)


def breach_risk_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and found breach rates of inspected shipments that left from October 2025 on, by a
    model trained on earlier ones."""
    import datetime as dt

    from trialguard.operators import risk_model

    return risk_model.held_out_rates(_landed(spark, tables_dir, "assessed_shipments"), dt.datetime(2025, 10, 1))
