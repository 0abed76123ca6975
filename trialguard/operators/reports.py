"""Reports over gold rule rows and the gate's outcome.

Every report is an aggregate with map-side combining, keyed by a small dimension (carrier,
lane, site, trial, week, batch). Windows are only used over already-aggregated rows (one
row per batch, week or lane), never over raw rows of a group, so a hot site or carrier
cannot gather its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.keys import normalise_key, patient_site
from trialguard.functions.time import hours_between, utc_date, utc_midnight
from trialguard.operators import cold_chain, dosing
from trialguard.operators.quantiles import nearest_rank_quantiles
from trialguard.operators.streaks import longest_runs



def breached() -> Column:
    """A gold row's breach verdict, null counting as no breach."""
    return F.coalesce(F.col("is_breach"), F.lit(False))


def deviated() -> Column:
    """A gold row's deviation verdict, null counting as no deviation."""
    return F.coalesce(F.col("is_deviation"), F.lit(False))


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def to_hours(micros_column: str) -> Column:
    return F.col(micros_column) / F.lit(1_000_000.0) / F.lit(3600.0)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: largest landed_at, then largest batch_id (map-side ``max_by``)."""
    from trialguard.operators.history import latest_per_key as latest

    return latest(df, key)


def profile_text(temp_range: Column) -> Column:
    """'lo..hi' with one decimal; null unless the range has exactly two non-null bounds."""
    lo, hi = F.get(temp_range, 0), F.get(temp_range, 1)
    ok = (F.size(temp_range) == 2) & lo.isNotNull() & hi.isNotNull()
    return F.when(ok, F.format_string("%.1f..%.1f", lo, hi))


# -- cold chain ------------------------------------------------------------------------------

def carrier_breach_rates(gold_cc: DataFrame) -> DataFrame:
    return gold_cc.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        _count(breached()).alias("breaches"),
        _count(F.col("severity") == "critical").alias("critical"),
    ).withColumn("breach_rate", F.col("breaches") / F.col("shipments"))


def lane_breach_rates(gold_cc: DataFrame) -> DataFrame:
    """Breach rate per depot-to-site lane with a dense rank (1 = highest rate).

    The rank is computed over the distinct rates, not over the lanes, so the one global
    ordering step sees at most one row per distinct rate.
    """
    lanes = gold_cc.groupBy("origin_site", "destination_site").agg(
        F.count(F.lit(1)).alias("shipments"),
        _count(breached()).alias("breaches"),
        F.avg(F.when(breached(), F.col("breach_duration_minutes"))).alias("mean_breach_minutes"),
    ).withColumn("breach_rate", F.col("breaches") / F.col("shipments"))
    ranks = (
        lanes.select("breach_rate")
        .distinct()
        .withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("breach_rate").desc())))
    )
    return lanes.join(ranks, "breach_rate").select(
        "origin_site",
        "destination_site",
        "shipments",
        "breaches",
        "breach_rate",
        "mean_breach_minutes",
        F.col("rank").cast("int").alias("rank"),
    )


def breach_trend_weekly(gold_cc: DataFrame) -> DataFrame:
    day = utc_date(F.col("ship_timestamp"))
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    weekly = (
        gold_cc.select(
            monday.alias("week_start"),
            profile_text(F.col("required_temp_range")).alias("profile"),
            breached().alias("b"),
            (F.col("severity") == "critical").alias("c"),
        )
        .groupBy("week_start", "profile")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            _count(F.col("b")).alias("breaches"),
            _count(F.coalesce(F.col("c"), F.lit(False))).alias("critical"),
        )
    )
    running = Window.partitionBy("profile").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return weekly.withColumn("cumulative_breaches", F.sum("breaches").over(running))


def top_breach_sites(gold_cc: DataFrame, n: int = 10) -> DataFrame:
    per_site = gold_cc.groupBy("destination_site").agg(
        _count(breached()).alias("breaches"), F.count(F.lit(1)).alias("shipments")
    )
    top = per_site.where(F.col("breaches") > 0).orderBy(
        F.col("breaches").desc(), F.col("destination_site").asc()
    ).limit(n)
    order = Window.orderBy(F.col("breaches").desc(), F.col("destination_site").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "destination_site", "breaches", "shipments"
    )


def worst_excursions(gold_cc: DataFrame, n: int = 100) -> DataFrame:
    keys = [
        F.col("max_excursion_c").desc(),
        F.col("breach_duration_minutes").desc(),
        F.col("shipment_id").asc(),
        F.col("batch_id").asc(),
    ]
    top = gold_cc.where(breached()).orderBy(*keys).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"),
        "shipment_id",
        "batch_id",
        "carrier",
        "max_excursion_c",
        "breach_duration_minutes",
        "severity",
    )


def threshold_sweep(published: DataFrame, thresholds=(15, 30, 45, 60, 90, 120)) -> DataFrame:
    """Breaches and severities re-judged at several thresholds from one pass over the logs.

    The winning run does not depend on the threshold, so it is computed once per row and
    only its (duration, peak) pair is fanned out over the thresholds.
    """
    runs = cold_chain.with_runs(published)
    best = cold_chain.longest_run(F.col("_runs"))
    judged = runs.where(F.col("_usable")).select(
        F.coalesce(best["duration_minutes"], F.lit(0.0)).alias("d"),
        F.coalesce(best["peak_excursion"], F.lit(0.0)).alias("p"),
    )
    fanned = judged.select("d", "p", F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("t"))
    t = F.col("t").cast("double")
    is_breach = F.col("d") >= t
    critical = is_breach & ((F.col("d") >= t * 2) | (F.col("p") >= 5.0))
    high = is_breach & ~critical & ((F.col("d") >= t * 1.5) | (F.col("p") >= 3.0))
    medium = is_breach & ~critical & ~high
    return fanned.groupBy("t").agg(
        _count(is_breach).alias("breaches"),
        _count(medium).alias("medium"),
        _count(high).alias("high"),
        _count(critical).alias("critical"),
    ).select(F.col("t").cast("int").alias("threshold_minutes"), "breaches", "medium", "high", "critical")


def breach_review_sample(gold_cc: DataFrame, seed: int = 42, per_severity: int = 25) -> DataFrame:
    """A uniform random sample without replacement of min(25, n) breached rows per severity.

    Each row gets a seeded uniform key and the sample is the rows with the smallest keys.
    ``row_number() <= k`` lets Spark insert a map-side group limit before the shuffle, so
    each task forwards at most k rows per severity and no task sorts a whole severity.
    """
    key = F.xxhash64(F.lit(seed), F.col("shipment_id"), F.col("batch_id"))
    rows = gold_cc.where(breached()).select(
        "severity", "shipment_id", "batch_id", "max_excursion_c", "breach_duration_minutes",
        key.alias("_u"),
    )
    order = Window.partitionBy("severity").orderBy("_u", "shipment_id", "batch_id")
    return rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= per_severity).drop(
        "_r", "_u"
    )


def shipment_delay_stats(published: DataFrame) -> DataFrame:
    """Arrival delay per carrier; median and p95 are exact nearest-rank values."""
    rows = published.where(F.col("expected_arrival").isNotNull() & F.col("actual_arrival").isNotNull())
    delay_us = F.unix_micros("actual_arrival") - F.unix_micros("expected_arrival")
    rows = rows.select("carrier", delay_us.alias("_us"))
    hours = F.col("_us") / F.lit(1_000_000.0) / F.lit(3600.0)
    stats = rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(hours).alias("mean_delay_hours"),
        F.max(hours).alias("max_delay_hours"),
        (F.count_if(F.col("_us") > 0) / F.count(F.lit(1))).alias("late_share"),
    )
    q = nearest_rank_quantiles(rows, ["carrier"], "_us", {"p50": 0.5, "p95": 0.95})
    qh = q.groupBy("carrier").agg(
        F.max(F.when(F.col("quantile") == "p50", F.col("value"))).alias("p50"),
        F.max(F.when(F.col("quantile") == "p95", F.col("value"))).alias("p95"),
    )
    return stats.join(qh, "carrier").select(
        "carrier",
        "shipments",
        "mean_delay_hours",
        to_hours("p50").alias("median_delay_hours"),
        to_hours("p95").alias("p95_delay_hours"),
        "max_delay_hours",
        "late_share",
    )


def approx_delay_quantiles(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quantiles per carrier from mergeable sketches (rank error about
    rows / accuracy), over every landed row with both times."""
    rows = landed.where(
        F.col("carrier").isNotNull()
        & F.col("expected_arrival").isNotNull()
        & F.col("actual_arrival").isNotNull()
    ).select("carrier", hours_between(F.col("expected_arrival"), F.col("actual_arrival")).alias("h"))
    pct = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("carrier").agg(F.count(F.lit(1)).alias("rows"), pct.alias("p")).select(
        "carrier",
        "rows",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


def temperature_profile_stats(published: DataFrame) -> DataFrame:
    """Logger readings per temperature profile, exploded only to aggregate them."""
    rows = published.where(F.col("required_temp_range").isNotNull()).select(
        profile_text(F.col("required_temp_range")).alias("profile"),
        F.get(F.col("required_temp_range"), 0).alias("lo"),
        F.get(F.col("required_temp_range"), 1).alias("hi"),
        F.filter(
            F.transform("temperature_log", lambda r: r["temp_c"]),
            lambda t: t.isNotNull() & ~F.isnan(t),
        ).alias("temps"),
    )
    per_row = rows.select(
        "profile",
        F.size("temps").alias("n"),
        F.aggregate("temps", F.lit(0.0), lambda a, t: a + t).alias("s"),
        F.array_min("temps").alias("mn"),
        F.array_max("temps").alias("mx"),
        F.size(F.filter("temps", lambda t: (t < F.col("lo")) | (t > F.col("hi")))).alias("out"),
    )
    agg = per_row.groupBy("profile").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("readings"),
        F.sum("s").alias("_sum"),
        F.min("mn").alias("min_temp_c"),
        F.max("mx").alias("max_temp_c"),
        F.sum(F.coalesce("out", F.lit(0))).cast("long").alias("_out"),
    )
    return agg.select(
        "profile",
        "shipments",
        "readings",
        _ratio(F.col("_sum"), F.col("readings")).alias("mean_temp_c"),
        "min_temp_c",
        "max_temp_c",
        _ratio(F.col("_out"), F.col("readings")).alias("out_of_range_share"),
    )


# -- dosing ----------------------------------------------------------------------------------

def window_sweep(published: DataFrame, windows=(1, 2, 3, 5, 7, 14)) -> DataFrame:
    fanned = published.select(
        "scheduled_date",
        "actual_date",
        "protocol_deviation_flag",
        F.explode(F.array(*[F.lit(w) for w in windows])).alias("w"),
    )
    v = dosing.deviation_verdict(
        F.col("scheduled_date"), F.col("actual_date"), F.col("protocol_deviation_flag"), F.col("w")
    )
    judged = fanned.select("w", v.alias("v"))
    return judged.groupBy("w").agg(
        _count(F.coalesce(F.col("v.is_deviation"), F.lit(False))).alias("deviations"),
        _count(F.col("v.source") == "date_window").alias("date_window"),
        _count(F.col("v.source") == "flag").alias("flag_only"),
        _count(F.col("v.source") == "both").alias("both"),
        _count(F.col("v.severity") == "critical").alias("critical"),
    ).select(F.col("w").cast("int").alias("window_days"), "deviations", "date_window", "flag_only", "both", "critical")


def site_dosing_deviation_rates(gold_dose: DataFrame) -> DataFrame:
    return gold_dose.groupBy(patient_site(F.col("patient_id")).alias("site_id")).agg(
        F.count(F.lit(1)).alias("events"),
        _count(deviated()).alias("deviations"),
        _count(F.col("source") == "date_window").alias("date_window"),
        _count(F.col("source") == "flag").alias("flag_only"),
        _count(F.col("source") == "both").alias("both"),
    ).withColumn("deviation_rate", F.col("deviations") / F.col("events"))


def flag_reliability_by_site(published: DataFrame, window_days: int = 3) -> DataFrame:
    date_sig = F.abs(F.datediff("actual_date", "scheduled_date")) > window_days
    flag = F.col("protocol_deviation_flag")
    return published.groupBy(patient_site(F.col("patient_id")).alias("site_id")).agg(
        _count(flag & date_sig).alias("flag_and_date"),
        _count(flag & ~date_sig).alias("flag_only"),
        _count(~flag & date_sig).alias("date_only"),
        _count(~flag & ~date_sig).alias("neither"),
        F.count(F.lit(1)).alias("_all"),
    ).select(
        "site_id",
        "flag_and_date",
        "flag_only",
        "date_only",
        "neither",
        ((F.col("flag_and_date") + F.col("neither")) / F.col("_all")).alias("agreement"),
    )


def patient_deviation_streaks(gold_dose: DataFrame) -> DataFrame:
    """Longest run of consecutive deviating doses per patient, in schedule order.

    A patient key that holds a large share of the doses (a placeholder id, say) is spread over
    many tasks, whose run summaries are combined.
    """
    doses = latest_per_key(gold_dose, "event_id").select(
        normalise_key(F.col("patient_id")).alias("patient_key"),
        "event_id",
        "scheduled_date",
        deviated().alias("dev"),
    )
    runs = longest_runs(doses, "patient_key", ["scheduled_date", "event_id"], "dev", F.unix_date("scheduled_date"))
    return runs.select(
        "patient_key",
        F.col("rows").alias("doses"),
        F.col("trues").alias("deviations"),
        F.col("longest").cast("int").alias("longest_streak"),
        F.date_from_unix_date(F.col("longest_at").cast("int")).alias("streak_start"),
    )


def flag_accuracy_vs_labels(events: DataFrame, ground_truth: DataFrame) -> DataFrame:
    rows = events.where(
        F.col("event_id").isNotNull()
        & F.col("trial_id").isNotNull()
        & F.col("protocol_deviation_flag").isNotNull()
    ).dropDuplicates()
    labels = ground_truth.where(F.col("entity") == "dosing_event").select(
        F.col("record_id").alias("event_id"), "anomaly"
    )
    joined = rows.join(labels, "event_id")
    flag, anomaly = F.col("protocol_deviation_flag"), F.col("anomaly")
    agg = joined.groupBy("trial_id").agg(
        _count(anomaly).alias("labelled_deviations"),
        _count(anomaly & flag).alias("flagged_deviations"),
        _count(~anomaly).alias("labelled_normal"),
        _count(~anomaly & flag).alias("flagged_normal"),
    )
    return agg.withColumn("tpr", _ratio(F.col("flagged_deviations"), F.col("labelled_deviations"))).withColumn(
        "fpr", _ratio(F.col("flagged_normal"), F.col("labelled_normal"))
    )


def approx_distinct_patients(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per trial from HyperLogLog++ sketches merged map-side."""
    rows = events.where(F.col("trial_id").isNotNull() & F.col("patient_id").isNotNull())
    return rows.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(normalise_key(F.col("patient_id")), rsd).cast("double").alias(
            "approx_patients"
        ),
    )


def hot_destinations(shipments: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Destination sites holding at least ``min_share`` of all shipments rows.

    Per-site counts are combined map-side, so the shuffle carries at most one row per site
    per task; the counts are exact, which meets any allowed error.
    """
    rows = shipments.where(F.col("destination_site").isNotNull())
    per_site = rows.groupBy("destination_site").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return per_site.where(F.col("n") >= total * min_share).select(
        "destination_site", F.col("n").cast("double").alias("approx_rows")
    )


# -- enrollment ------------------------------------------------------------------------------

def enrollment_pace_rank(gold_sites: DataFrame) -> DataFrame:
    latest = latest_per_key(gold_sites, "site_id").where(
        F.col("status").isNotNull() & (F.col("status") != "COMPLETE")
    )
    per_trial = Window.partitionBy("trial_id")
    return latest.select(
        "trial_id",
        "site_id",
        "pace_per_day",
        "status",
        F.rank().over(per_trial.orderBy(F.col("pace_per_day").asc())).cast("int").alias("pace_rank"),
        F.count(F.lit(1)).over(per_trial).alias("trial_sites"),
    )


def trial_enrollment_rollup(gold_sites: DataFrame) -> DataFrame:
    latest = latest_per_key(gold_sites.where(F.col("status").isNotNull()), "site_id").withColumn(
        "country_key", normalise_key(F.col("country"))
    )
    s = F.col("status")
    agg = latest.rollup("trial_id", "country_key").agg(
        F.count(F.lit(1)).alias("sites"),
        _count(s == "COMPLETE").alias("complete"),
        _count(s == "ON_TRACK").alias("on_track"),
        _count(s == "AT_RISK").alias("at_risk"),
        _count(s == "MISSED").alias("missed"),
        F.sum("enrollment_target").cast("long").alias("target_total"),
        F.sum("enrollment_actual").cast("long").alias("actual_total"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 1, "trial").otherwise("all")
    return agg.select(
        level.alias("level"),
        "trial_id",
        "country_key",
        "sites",
        "complete",
        "on_track",
        "at_risk",
        "missed",
        "target_total",
        "actual_total",
        "mean_risk_score",
    )


# -- cross-table -----------------------------------------------------------------------------

def trial_supply_summary(gold_cc: DataFrame, gold_dose: DataFrame, gold_sites: DataFrame) -> DataFrame:
    ship = gold_cc.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("shipments"), _count(breached()).alias("breaches")
    )
    dose = gold_dose.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("doses"), _count(deviated()).alias("deviations")
    )
    site = latest_per_key(gold_sites, "site_id").groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("sites"),
        _count(F.col("status").isin("AT_RISK", "MISSED")).alias("sites_at_risk"),
    )
    joined = ship.join(dose, "trial_id", "full").join(site, "trial_id", "full")
    counts = ("shipments", "breaches", "doses", "deviations", "sites", "sites_at_risk")
    return joined.select("trial_id", *[_zero(c) for c in counts])


def site_risk_dashboard(gold_cc: DataFrame, gold_dose: DataFrame, gold_sites: DataFrame) -> DataFrame:
    sites = latest_per_key(gold_sites, "site_id").select("site_id", "status", "risk_score")
    inbound = gold_cc.groupBy(F.col("destination_site").alias("site_id")).agg(
        F.count(F.lit(1)).alias("inbound"), _count(breached()).alias("inbound_breaches")
    )
    doses = gold_dose.groupBy(patient_site(F.col("patient_id")).alias("site_id")).agg(
        F.count(F.lit(1)).alias("doses"), _count(deviated()).alias("deviations")
    )
    joined = sites.join(inbound, "site_id", "left").join(doses, "site_id", "left")
    counts = ("inbound", "inbound_breaches", "doses", "deviations")
    return joined.select("site_id", "status", "risk_score", *[_zero(c) for c in counts])


def referential_integrity(published_ship: DataFrame, published_dose: DataFrame, published_sites: DataFrame) -> DataFrame:
    """Published shipments and doses pointing to an unknown site or to a trial their site
    does not run. Known (site, trial) pairs are a distinct projection of the published site
    rows; the checks are equi-joins on it."""
    pairs = published_sites.select("site_id", "trial_id").distinct()
    known = pairs.select("site_id").distinct()

    def issues(df: DataFrame, table: str, id_col: str, site: Column, parse_issue: bool) -> DataFrame:
        rows = df.select(F.col(id_col).alias("record_id"), "batch_id", site.alias("site_id"), "trial_id")
        unparsed = rows.where(F.col("site_id").isNull()).select(
            "record_id", "batch_id", F.lit("unparsed_patient").alias("issue")
        )
        parsed = rows.where(F.col("site_id").isNotNull())
        unknown = parsed.join(known, "site_id", "left_anti").select(
            "record_id", "batch_id", F.lit("unknown_site").alias("issue")
        )
        mismatch = (
            parsed.join(known, "site_id", "left_semi")
            .join(pairs, ["site_id", "trial_id"], "left_anti")
            .select("record_id", "batch_id", F.lit("trial_mismatch").alias("issue"))
        )
        out = unknown.unionByName(mismatch)
        if parse_issue:
            out = out.unionByName(unparsed)
        return out.select(F.lit(table).alias("table_name"), "record_id", "batch_id", "issue").distinct()

    return issues(published_ship, "shipments", "shipment_id", F.col("destination_site"), False).unionByName(
        issues(published_dose, "dosing_events", "event_id", patient_site(F.col("patient_id")), True)
    )


# -- the gate's outcome ----------------------------------------------------------------------

def quarantine_reason_counts(invalid: DataFrame) -> DataFrame:
    """(table_name, reason): invalid rows carrying it and the batches they came from."""
    exploded = invalid.select(
        "table_name", "batch_id", F.explode(F.split("failure_reason", "; ")).alias("reason")
    )
    return exploded.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("batch_id").alias("batches")
    )


def batch_quality_trend(per_batch: DataFrame) -> DataFrame:
    """Invalid share per batch and running share in landing order, from per-batch counts."""
    order = Window.partitionBy("table_name").orderBy("batch_start", "batch_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_batch.select(
        "table_name",
        "batch_id",
        "batch_start",
        "rows",
        "invalid_rows",
        (F.col("invalid_rows") / F.col("rows")).alias("invalid_share"),
        (F.sum("invalid_rows").over(order) / F.sum("rows").over(order)).alias("running_invalid_share"),
    )


def late_landing_rows(rows: DataFrame, table: str, event_time: Column, limit_hours: float = 168.0) -> DataFrame:
    lateness = hours_between(event_time, F.col("landed_at"))
    return rows.select("batch_id", lateness.alias("h")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("h").alias("timed_rows"),
        _count(F.col("h") > limit_hours).alias("late_rows"),
        F.max("h").alias("max_lateness_hours"),
        _count(F.col("h") < 0).alias("early_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def dose_event_time(d: Column) -> Column:
    return utc_midnight(d)
