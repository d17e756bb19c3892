"""Jobs: one function per product, each taking ``(spark, root)`` where
``root`` is the folder holding the stored tables (``transit_master``,
``feed_records``, ``agency_prior``, ``org_type_catalog``, ``mode_catalog``,
``snapshot_files``, ``snapshot_contents``, each as ``<name>.parquet``). Each returns a DataFrame.
Jobs that publish or write files put them under the session's output
folder (``spark.farebox.outputDir``, or beside ``spark.checkpoint.dir``).
Optional keyword parameters carry each job's documented defaults."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import costs as cost_plans
from farebox.plans import dimensions as dims
from farebox.plans import archive, facts, feed, history, profiles, ridership
from farebox.plans.groups import agency_duplicate_groups as _duplicate_groups
from farebox.plans.master import HQ_STATE, MODE, NTD_ID, TOS, Master, clean_master, load_master, mode_id, spread
from farebox.plans.refresh import constraint_report, refresh_model
from farebox.session import output_dir
from farebox.sources.csv_text import csv_table
from farebox.sources.sinks import publish, replace_table_jdbc
from farebox.sources.snapshots import reusable_snapshot, write_csv_snapshot
from farebox.sources.tables import read_table


#: The time at which a refresh decides whether the archived snapshots are recent.
SNAPSHOT_CUTOFF = dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# --- inputs ------------------------------------------------------------------

def raw_master(spark: SparkSession, root: str, months: bool = True) -> Master:
    """The curated load of ``transit_master``, with or without its month columns."""
    return load_master(read_table(spark, root, "transit_master"), months=months)


def cleaned_master(spark: SparkSession, root: str, months: bool = True) -> Master:
    return clean_master(raw_master(spark, root, months))


class _Model:
    """The products of one master, built lazily and shared between the
    products of one job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw(self):
        """The master without month columns."""
        return self._get("raw", lambda: raw_master(self.spark, self.root, months=False))

    @property
    def clean(self):
        return self._get("clean", lambda: clean_master(self.raw))

    @property
    def org_types(self):
        return self._get("org_types", lambda: dims.org_types(self.clean))

    @property
    def agencies(self):
        return self._get("agencies", lambda: dims.agencies(self.raw, self.org_types))

    @property
    def staging(self):
        return self._get("staging", lambda: facts.ridership_staging(cleaned_master(self.spark, self.root)))

    @property
    def boardings(self):
        """The same rows dealt over all cores, for products that sum them."""
        def build():
            raw = raw_master(self.spark, self.root)
            return facts.ridership_staging(clean_master(raw.with_df(spread(raw.df))))

        return self._get("boardings", build)

    @property
    def costs(self):
        return self._get("costs", lambda: facts.costs_and_trips(self.clean, self.agencies))

    @property
    def costs_with_mode(self):
        return self._get("costs_mode", lambda: facts.costs_and_trips(
            self.clean, self.agencies, extra=[("mode_id", mode_id(self.clean)), ("tos", self.clean.text(TOS))]))

    @property
    def long(self):
        """Long ridership rows carrying mode group letter, state, mode and
        service type of their master row."""
        return self._get("long", lambda: facts.ridership_long(self.staging, extra=[
            ("mode_id", mode_id(self.staging)), ("state", self.staging.text(HQ_STATE)),
            ("mode", self.staging.text(MODE)), ("tos", self.staging.text(TOS))]))

    @property
    def monthly(self):
        return self._get("monthly", lambda: ridership.monthly_ridership_by_agency(self.boardings))

    @property
    def annual(self):
        return self._get("annual", lambda: ridership.annual_ridership_by_agency(self.monthly))


def _feed_reports(spark, root):
    return feed.keyed_reports(feed.feed_records_table(read_table(spark, root, "feed_records")))


# --- dimensions and facts ------------------------------------------------------

def org_types(spark: SparkSession, root: str) -> DataFrame:
    """Organization-type dimension: distinct labels numbered in binary order."""
    return _Model(spark, root).org_types


def agencies(spark: SparkSession, root: str) -> DataFrame:
    """Agency dimension: best master row per id and the most voted type."""
    return _Model(spark, root).agencies


def modes(spark: SparkSession, root: str) -> DataFrame:
    """Mode dimension keyed by the first letter of the mode group."""
    return dims.modes(cleaned_master(spark, root, months=False))


def types_of_service(spark: SparkSession, root: str) -> DataFrame:
    """Type-of-service dimension named by code suffix."""
    return dims.types_of_service(cleaned_master(spark, root, months=False))


def locations(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension: distinct place and service-area texts, numbered."""
    return dims.locations(cleaned_master(spark, root, months=False))


def ridership_unpivoted(spark: SparkSession, root: str) -> DataFrame:
    """Long monthly ridership fact: one row per master row and month column."""
    return facts.ridership_unpivoted(_Model(spark, root).staging)


def costs_and_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal-year cost fact for master rows of known agencies."""
    return _Model(spark, root).costs


def costs_and_trips_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cost fact with recovery and per-mile ratios and currency strings."""
    return facts.costs_and_trips_metrics(_Model(spark, root).costs)


# --- data quality --------------------------------------------------------------

def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text columns of the cleaned master with cells that are not plain numbers."""
    return profiles.numeric_profile(cleaned_master(spark, root))


def column_type_inference(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: values, integer and decimal values, inferred type."""
    return profiles.column_type_inference(read_table(spark, root, "transit_master"))


def null_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: true nulls, null-token spellings and blank cells."""
    return profiles.null_token_profile(read_table(spark, root, "transit_master"))


def duplicate_master_rows(spark: SparkSession, root: str) -> DataFrame:
    """Master rows exported more than once, identical in every column."""
    return profiles.duplicate_master_rows(read_table(spark, root, "transit_master"))


def unparseable_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells that would fail the strict cost or ridership casts, written to the output
    folder's ``quarantine/master_cells``."""
    m = _Model(spark, root)
    cells = profiles.unparseable_cells(cleaned_master(spark, root), m.agencies)
    path = output_dir(spark, "quarantine", "master_cells")
    cells.write.mode("overwrite").parquet(path)
    return spark.read.schema(cells.schema).parquet(path)


def agency_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Agencies whose rows disagree on name, place, type or status."""
    return profiles.agency_attribute_conflicts(raw_master(spark, root, months=False))


def org_type_vote_detail(spark: SparkSession, root: str) -> DataFrame:
    """How each agency's rows vote among organization types."""
    m = _Model(spark, root)
    return profiles.org_type_vote_detail(m.clean, m.org_types)


def location_collisions(spark: SparkSession, root: str) -> DataFrame:
    """City and state pairs split over several location rows."""
    return profiles.location_collisions(locations(spark, root))


def model_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every key, not-null, foreign-key and width rule."""
    return constraint_report(raw_master(spark, root, months=False))


def implied_trip_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Trips implied by fares versus by expenses, flagged beyond 5%."""
    return profiles.implied_trip_consistency(_Model(spark, root).costs)


def agency_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Agency ids linked by shared names, transitively."""
    return _duplicate_groups(raw_master(spark, root, months=False))


# --- cost analytics --------------------------------------------------------------

def exact_cost_per_trip_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank quartiles of cost per trip per mode group."""
    return cost_plans.exact_cost_per_trip_quantiles(_Model(spark, root).costs_with_mode)


def approx_cost_per_trip_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of cost per trip per mode group."""
    return cost_plans.approx_cost_per_trip_quantiles(_Model(spark, root).costs_with_mode)


def agency_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    """Money and mileage totals and cost recovery per agency."""
    return cost_plans.agency_cost_summary(_Model(spark, root).costs)


def cost_recovery_by_org_type(spark: SparkSession, root: str) -> DataFrame:
    """Cost recovery per organization type."""
    m = _Model(spark, root)
    return cost_plans.cost_recovery_by_org_type(m.costs, m.agencies, m.org_types)


def cost_recovery_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Cost recovery per mode group and type of service."""
    return cost_plans.cost_recovery_by_mode(_Model(spark, root).costs_with_mode)


def cost_per_trip_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Agencies ranked within their state by mean cost per trip."""
    m = _Model(spark, root)
    return cost_plans.cost_per_trip_rank_in_state(m.costs, m.agencies)


def service_cost_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Filed services against what their size, mode and type of service should cost."""
    return cost_plans.service_cost_benchmark(read_table(spark, root, "operator_filings"))


def agency_peers(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """The five most comparable agencies of each, with the cost recovery of both."""
    from farebox.plans.peers import agency_peers as peers

    m = _Model(spark, root)
    return peers(m.annual, ridership.agency_mode_mix(m.boardings), cost_plans.agency_cost_summary(m.costs), year)


# --- ridership analytics -------------------------------------------------------

def monthly_ridership_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly boardings per agency."""
    return _Model(spark, root).monthly


def monthly_ridership_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Monthly boardings per mode group."""
    return ridership.monthly_ridership_by_mode(_Model(spark, root).boardings)


def monthly_ridership_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly boardings per headquarters state."""
    return ridership.monthly_ridership_by_state(_Model(spark, root).boardings)


def annual_ridership_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Yearly boardings per agency and months reported."""
    return _Model(spark, root).annual


def yoy_ridership_change(spark: SparkSession, root: str) -> DataFrame:
    """Change against the same month a year earlier."""
    return ridership.yoy_ridership_change(_Model(spark, root).monthly)


def recovery_vs_2019(spark: SparkSession, root: str, compare_year: int = 2025) -> DataFrame:
    """Boardings of ``compare_year`` relative to 2019 per agency."""
    return ridership.recovery_vs_base(_Model(spark, root).annual, 2019, compare_year)


def rolling_12_month_ridership(spark: SparkSession, root: str) -> DataFrame:
    """Trailing twelve-month boardings per agency month."""
    return ridership.rolling_12_month_ridership(_Model(spark, root).monthly)


def top_agencies_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Five agencies with most yearly boardings per state and year."""
    m = _Model(spark, root)
    return ridership.top_agencies_by_state(m.annual, m.agencies)


def ridership_rank_change(spark: SparkSession, root: str) -> DataFrame:
    """National rank by yearly boardings and its move from last year."""
    return ridership.ridership_rank_change(_Model(spark, root).annual)


def agency_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month: long rows, null riders, reporting and silent agencies."""
    return ridership.agency_month_coverage(_Model(spark, root).boardings)


def ridership_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Yearly boardings per resident of the service area."""
    m = _Model(spark, root)
    return ridership.ridership_per_capita(m.annual, ridership.agency_population(m.clean))


def service_area_density(spark: SparkSession, root: str) -> DataFrame:
    """Population density of each location."""
    loc = locations(spark, root)
    density = F.when(F.col("sa_sq_miles") != 0,
                     F.col("sa_population").cast("double") / F.col("sa_sq_miles").cast("double"))
    return loc.select("location_id", "city", "state", density.alias("density"))


def state_summary(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Per state: agencies, money totals, recovery and boardings of ``year``."""
    m = _Model(spark, root)
    return ridership.state_summary(m.agencies, m.costs, m.annual, year)


def state_org_type_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Agencies by state and organization type."""
    m = _Model(spark, root)
    return ridership.state_org_type_matrix(m.agencies, m.org_types)


def agency_mode_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of an agency's yearly boardings per mode group."""
    return ridership.agency_mode_mix(_Model(spark, root).boardings)


def mode_tos_share(spark: SparkSession, root: str) -> DataFrame:
    """Yearly boardings by mode group and type of service with shares."""
    return ridership.mode_tos_share(_Model(spark, root).boardings)


def missing_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Agencies with unreported months inside their reporting span."""
    return ridership.missing_month_gaps(_Model(spark, root).monthly)


def ridership_gap_fill_linear(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly series with linear interpolation."""
    return ridership.ridership_gap_fill_linear(_Model(spark, root).monthly)


def ridership_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Agency months far from the agency's median month."""
    return ridership.ridership_outliers(_Model(spark, root).monthly)


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month profile of each mode group, 2014 to 2019."""
    return ridership.seasonality_index(ridership.monthly_ridership_by_mode(_Model(spark, root).boardings))


def approx_distinct_agencies_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct agencies per state (HyperLogLog++)."""
    from farebox.functions.numeric import int_key

    clean = cleaned_master(spark, root, months=False)
    rows = clean.df.filter(F.col(NTD_ID).isNotNull()).select(
        clean.text(HQ_STATE).alias("state"), int_key(F.col(NTD_ID), clean.dtype(NTD_ID)).alias("agency_id"))
    return rows.groupBy("state").agg(
        F.approx_count_distinct("agency_id", 0.01).cast("double").alias("agencies_approx"))


def approx_top_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Agencies carrying at least 1% of a year's national boardings."""
    return ridership.approx_top_agencies(_Model(spark, root).annual)


# --- feed ------------------------------------------------------------------------

def feed_records_table(spark: SparkSession, root: str) -> DataFrame:
    """Every landed feed line parsed into text columns. Lines that are no JSON objects are
    written to the output folder's ``quarantine/feed_lines``."""
    landed = read_table(spark, root, "feed_records")
    feed.quarantined_lines(landed).write.mode("overwrite").parquet(output_dir(spark, "quarantine", "feed_lines"))
    return feed.feed_records_table(landed)


def feed_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per download run: pages, records, failures, overlaps, completion."""
    return feed.feed_page_audit(read_table(spark, root, "feed_records"))


def feed_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Current value per series, the latest report winning. The values are kept in a table
    under the output folder; each call merges the download runs that came since the last."""
    folder = output_dir(spark, "feed_latest", hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16])
    return feed.merge_latest_values(read_table(spark, root, "feed_records"), folder)


def feed_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Reports that changed an already reported month's boardings."""
    return feed.feed_revisions(_feed_reports(spark, root))


def feed_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Monthly boardings of the feed as known at each past month end."""
    return feed.feed_vintages(_feed_reports(spark, root))


def feed_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Reports arriving more than six months after their month."""
    return feed.feed_late_records(_feed_reports(spark, root))


def feed_master_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Feed's current boardings against the master's month columns."""
    latest = feed_latest_values(spark, root)
    m = _Model(spark, root)
    # only master rows of series the feed reports can match: filter them
    # before the month columns are unpivoted
    keys = latest.select(F.col("ntd_id").try_cast("int").alias("agency_id"), "mode", "tos").distinct()
    staged = m.staging.df.join(keys, ["agency_id", MODE, TOS], "left_semi")
    narrowed = m.staging.with_df(staged)
    long = facts.ridership_long(narrowed, extra=[("mode", narrowed.text(MODE)), ("tos", narrowed.text(TOS))])
    return feed.feed_master_reconcile(latest, long)


def approx_distinct_series_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct series per month in the feed (HyperLogLog++)."""
    return feed.approx_distinct_series_per_month(_feed_reports(spark, root))


def raw_feed_extract(spark: SparkSession, root: str, run_id: int | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Flatten one download run (default: the latest run without a failed
    page) and write it as a timestamped CSV snapshot under the output
    folder's ``raw`` directory; nothing is written for zero records."""
    records = read_table(spark, root, "feed_records")
    if run_id is None:
        run_id = feed.latest_clean_run(records)
    if run_id is None:
        return spark.createDataFrame([], "ntd_id string")
    out = feed.raw_feed_extract(records, run_id)
    path, n = write_csv_snapshot(out, output_dir(spark, "raw"), now or _now())
    print(f"raw snapshot of run {run_id}: {n} rows at {path}")
    return out


def raw_snapshot_reuse(spark: SparkSession, root: str, now: dt.datetime | None = None,
                       days: int = 60) -> DataFrame:
    """The newest raw snapshot written within ``days`` of ``now``."""
    return reusable_snapshot(read_table(spark, root, "snapshot_files"), now or _now(), days)


def raw_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw table with the newest complete download, typed by
    inference; published under the output folder's ``raw_table``, apart
    from the curated master."""
    records = read_table(spark, root, "feed_records")
    run_id = feed.latest_complete_run(records)
    if run_id is None:
        return spark.createDataFrame([], "ntd_id bigint")
    typed = feed.typed_by_inference(feed.raw_feed_extract(records, run_id))
    manifest = publish(spark, output_dir(spark, "raw_table"), {"raw_table": typed})
    return spark.read.parquet(f"{manifest['folder']}/raw_table")


def raw_extract_and_load(spark: SparkSession, root: str, now: dt.datetime = SNAPSHOT_CUTOFF, days: int = 60) -> DataFrame:
    """Refresh the raw table in one run. The newest snapshot in the landing folder written
    within ``days`` of ``now`` is loaded again. Without one, the latest download without a
    failed page is flattened, saved as a new snapshot and loaded. A snapshot without a header
    line fails the run and leaves the raw table as it was."""
    contents = read_table(spark, root, "snapshot_contents")
    recent = reusable_snapshot(contents, now, days, folder="landing", columns=("snapshot_id",)).first()
    if recent is None:
        records = raw_feed_extract(spark, root, now=now)
    else:
        file = contents.filter(F.col("snapshot_id") == recent["snapshot_id"]).dropDuplicates(["snapshot_id"])
        records = csv_table(file)
        if not records.columns:
            raise ValueError(f"snapshot {recent['path']} has no header line")
    manifest = publish(spark, output_dir(spark, "raw_table"), {"raw_table": feed.typed_by_inference(records)})
    print(f"raw table: {manifest['row_counts']['raw_table']} rows from {recent['path'] if recent else 'a new download'}")
    return spark.read.parquet(f"{manifest['folder']}/raw_table")


def snapshot_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a monthly figure had in the archive of snapshots, and in which."""
    return archive.snapshot_change_history(read_table(spark, root, "snapshot_contents"))


def master_to_database(spark: SparkSession, root: str, url: str | None = None,
                       table: str = "transit_master") -> DataFrame:
    """Replace a database table with the curated master and report the rows
    written. Without a ``url`` an embedded Derby database in the output
    folder is used (in-process, no server)."""
    master = raw_master(spark, root).df
    if url is None:
        from farebox.session import local_path

        folder = local_path(output_dir(spark, "derby", "transit"))
        if folder is None:
            raise ValueError("an embedded database needs a local output folder; pass a JDBC url")
        url = f"jdbc:derby:{folder};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby:") else {}
    n = replace_table_jdbc(master, url, table, props)
    return spark.createDataFrame([(table, n)], "table_name string, row_count bigint")


# --- publication and history -------------------------------------------------------

def model_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Validate, rebuild, check and publish all eleven products at once,
    under the output folder's ``model``; returns each product's row count."""
    return refresh_model(spark, raw_master(spark, root), output_dir(spark, "model"))


def org_types_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The published type catalogue plus newly seen labels."""
    from farebox.operators.quality import ConstraintViolation, check_unique

    out = history.org_types_incremental(read_table(spark, root, "org_type_catalog"), cleaned_master(spark, root, months=False))
    if not check_unique(out, ["org_type"]).isEmpty() or not check_unique(out, ["org_type_id"]).isEmpty():
        raise ConstraintViolation("organization types are not unique")
    return out


def modes_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The published mode catalogue plus modes with unseen letters."""
    return history.modes_incremental(read_table(spark, root, "mode_catalog"),
                                     dims.modes(cleaned_master(spark, root, months=False), strict=False))


def agency_upsert(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Merge the new agency build into the previously published agencies."""
    m = _Model(spark, root)
    incremental = history.org_types_incremental(read_table(spark, root, "org_type_catalog"), m.clean)
    return history.agency_upsert(read_table(spark, root, "agency_prior"), m.agencies, m.org_types,
                                 incremental, run_time or _now())


def agency_changes_since_prior(spark: SparkSession, root: str) -> DataFrame:
    """Agencies new, gone or changed since the previous publication."""
    m = _Model(spark, root)
    return history.agency_changes(read_table(spark, root, "agency_prior"),
                                  read_table(spark, root, "org_type_catalog"), m.agencies, m.org_types)


def agency_scd2_history(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Type-2 history of agencies at ``run_time``."""
    m = _Model(spark, root)
    return history.agency_scd2_history(read_table(spark, root, "agency_prior"),
                                       read_table(spark, root, "org_type_catalog"), m.agencies, m.org_types,
                                       run_time or _now())


# --- streaming ---------------------------------------------------------------------

def _stream_job(spark: SparkSession, root: str, name: str, start, read, source: str = "feed_records") -> DataFrame:
    """Run a streaming product over a landing table until it has caught up
    (``availableNow``) into a fresh folder with its own checkpoint, and
    return the maintained table."""
    from farebox.session import fresh_dir
    from farebox.sources.tables import table_path

    source = table_path(root, source)
    schema = spark.read.parquet(source).schema
    folder = fresh_dir(spark, "streams", name)
    # a glob lets the file source watch a single landed file as well as a folder
    landing = source[:-1] + "[" + source[-1] + "]"
    query = start(spark, landing, schema, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return read(spark, f"{folder}/table")


def stream_feed_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current feed values maintained by a streaming query."""
    from farebox.streaming import feed as streaming

    return _stream_job(spark, root, "feed_latest", streaming.start_latest_values, streaming.read_latest_values)


def stream_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """National monthly feed totals maintained by a streaming query."""
    from farebox.streaming import feed as streaming

    return _stream_job(spark, root, "monthly_totals", streaming.start_monthly_totals, streaming.read_monthly_totals)


def stream_revision_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Revision alerts emitted by a streaming query."""
    from farebox.streaming import feed as streaming

    return _stream_job(spark, root, "revision_alerts", streaming.start_revision_alerts, streaming.read_revision_alerts)


# --- models ------------------------------------------------------------------------

def ridership_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month boardings forecast per agency with 95% intervals."""
    from farebox.plans.models import ridership_forecast as forecast

    return forecast(_Model(spark, root).monthly)


def org_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted organization type per agency from size, mix and costs."""
    from farebox.plans import models

    m = _Model(spark, root)
    feats = models.agency_features(m.annual, m.costs_with_mode, m.long)
    return models.org_type_classifier(feats, m.agencies, m.org_types)


def ridership_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal anomaly probability per agency, mode group and month."""
    from farebox.plans.models import ridership_anomaly_scores

    return ridership_anomaly_scores(_Model(spark, root).long)


def agency_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of agencies by seasonal profile and recovery."""
    from farebox.plans.models import agency_profile_clusters as clusters

    return clusters(_Model(spark, root).monthly)


def stream_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The records of all finished snapshots in the landing table, each snapshot loaded once
    by a streaming query."""
    from farebox.streaming import snapshots as streaming

    return _stream_job(spark, root, "snapshot_ingest", streaming.start_snapshot_ingest, streaming.read_ingested,
                       source="snapshot_contents")
