"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``drop_files``, the four
``*_feed`` tables and, where a job needs them, ``corrections``,
``quarantine_reviews`` and ``master_changes``).  Every job reads those
tables and runs the whole chain it depends on, from the delivered files to
its result.  Grouping by area:

* intake and checks: drop_manifest, qa_*, quality_metrics, run_log, ...
* warehouse loads and views: build_*, billing_view, activity_view, ...
* reports: billing_by_*, active_customers_by_*, avg_customer_basket, ...
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.timefmt import month_label, quarter_label
from dropwise.operators import quality, reports, views, warehouse
from dropwise.plans.state import WarehouseState
from dropwise.session import cut_lineage, ensure_checkpoint_dir, write_table
from dropwise.sources.feeds import FEEDS_BY_NAME


def _state(spark: SparkSession, data_dir: str, keep: bool = False) -> WarehouseState:
    return WarehouseState.from_folder(spark, data_dir, keep=keep)


# -- intake and checks ----------------------------------------------------

def drop_manifest(spark, data_dir) -> DataFrame:
    """Status of every delivered file: feed, header check, accepted."""
    return _state(spark, data_dir).manifest.select("file_name", "drop_folder", "feed", "status", "accepted")


def _qa(feed):
    def job(spark, data_dir) -> DataFrame:
        return quality.qa_result(_state(spark, data_dir).checked(feed))
    job.__name__ = f"qa_{feed}"
    job.__doc__ = (f"Quality decision per {feed} feed row: drop, first failed rule "
                   "(null when clean) and whether the row was loaded.")
    return job


qa_logins = _qa("logins")
qa_registrations = _qa("registrations")
qa_instant_games = _qa("instant_games")
qa_lottery = _qa("lottery")


def quality_metrics(spark, data_dir) -> DataFrame:
    """Rows per drop, feed and outcome (rule, loaded, already_loaded)."""
    return quality.quality_metrics(_state(spark, data_dir).checked_by_feed)


def run_log(spark, data_dir) -> DataFrame:
    """One marker per processed drop with the time that stamps its rows."""
    return _state(spark, data_dir).run_log


def changed_since(spark, data_dir, marker: str | None = None) -> DataFrame:
    """Clean rows loaded at or after a run marker (default: third-latest
    drop), the input of an incremental warehouse load."""
    st = _state(spark, data_dir)
    log = st.run_log
    if marker is None:
        recent = log.orderBy(F.col("drop_folder").desc()).limit(3).collect()
        marker = recent[-1]["drop_folder"] if recent else None
    marker_ts = log.where(F.col("drop_folder") == marker).select(F.max("run_ts").alias("m"))
    parts = []
    for feed in ("logins", "registrations", "instant_games", "lottery"):
        parts.append(st.loaded_stamped(feed).select(
            F.lit(feed).alias("feed"), "file_name", "line_no", "audittime"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # marker_ts is a single row: broadcast it.
    return (rows.join(F.broadcast(marker_ts), F.col("audittime") >= F.col("m"), "inner")
            .drop("m"))


def resent_file_report(spark, data_dir) -> DataFrame:
    """Per accepted file: new, already loaded and quarantined rows."""
    return quality.resent_file_report(_state(spark, data_dir).checked_by_feed)


# -- warehouse ------------------------------------------------------------

def build_customer(spark, data_dir) -> DataFrame:
    return warehouse.public(_state(spark, data_dir).customer, warehouse.CUSTOMER_COLUMNS)


def build_discount(spark, data_dir) -> DataFrame:
    return _state(spark, data_dir).discount.select("id", "discount", "category", "value", "type")


def build_login(spark, data_dir) -> DataFrame:
    return _state(spark, data_dir).login.select("id", "website", "timestamp")


def build_registration(spark, data_dir) -> DataFrame:
    return _state(spark, data_dir).registration.select("id", "website", "dateofregistration", "customer_id")


def build_product(spark, data_dir) -> DataFrame:
    return _state(spark, data_dir).product.select("id", "name", "type")


def build_ticket(spark, data_dir) -> DataFrame:
    return warehouse.public(_state(spark, data_dir).ticket, warehouse.TICKET_COLUMNS)


def build_booking(spark, data_dir) -> DataFrame:
    return warehouse.public(_state(spark, data_dir).booking, warehouse.BOOKING_COLUMNS)


def billing_view(spark, data_dir) -> DataFrame:
    st = _state(spark, data_dir)
    products = st.product.select(F.col("id").alias("product_id"), "name", "type")
    return st.billing_view.join(products, ["name", "type"]).select(*views.BILLING_COLUMNS)


def activity_view(spark, data_dir) -> DataFrame:
    return _state(spark, data_dir).activity_view.select(*views.ACTIVITY_COLUMNS)


def checkout_view(spark, data_dir) -> DataFrame:
    return _state(spark, data_dir).checkout_view.select(*views.CHECKOUT_COLUMNS)


# -- reports --------------------------------------------------------------

def _billing(dim):
    def job(spark, data_dir) -> DataFrame:
        return reports.billing_by(_state(spark, data_dir).billing_view, dim)
    job.__name__ = f"billing_by_{dim}"
    job.__doc__ = f"Revenue per {dim} and quarter over all bookings."
    return job


billing_by_type = _billing("type")
billing_by_name = _billing("name")
billing_by_website = _billing("website")
billing_by_booking_month = _billing("booking_month")


def _activity(dim):
    def job(spark, data_dir) -> DataFrame:
        return reports.active_customers_by(_state(spark, data_dir).daily_activity, dim)
    job.__name__ = f"active_customers_by_{dim}"
    job.__doc__ = f"Distinct active customers, logins and id sum per {dim} and quarter."
    return job


active_customers_by_login_month = _activity("login_month")
active_customers_by_login_day = _activity("login_day")
active_customers_by_login_week = _activity("login_week")
active_customers_by_website = _activity("website")


def avg_customer_basket(spark, data_dir) -> DataFrame:
    return reports.avg_customer_basket(_state(spark, data_dir).checkout_view)


def monthly_diff_customer(spark, data_dir) -> DataFrame:
    return reports.monthly_diff_customer(_state(spark, data_dir).checkout_view)


def global_lag_diff(spark, data_dir) -> DataFrame:
    return reports.global_lag_diff(_state(spark, data_dir).checkout_view)


def new_customers(spark, data_dir) -> DataFrame:
    return reports.new_customers(_state(spark, data_dir).registered)


def new_customers_by_period(spark, data_dir) -> DataFrame:
    """New registrations per month, week and day of the calendar."""
    return reports.new_customers_by_period(_state(spark, data_dir).registered)


def report_slice_equals(spark, data_dir, report: str = "billing_by_website", member="websiteD") -> DataFrame:
    """One member's quarterly series from a written billing report, found by its name."""
    dim = report.removeprefix("billing_by_")
    folder = _scratch_folder(spark, "reports")
    long_df = reports.billing_by(_state(spark, data_dir).billing_view, dim)
    reports.write_report_csv(reports.with_named_period(long_df, "quarter"), dim, "quarter", "total_price", folder,
                             f"billing_by_{dim}")
    return reports.member_series(spark, folder, report, member)


def report_unpivot(spark, data_dir) -> DataFrame:
    """The billing-by-type grid (types x quarter labels), zero cells included."""
    long_df = reports.billing_by(_state(spark, data_dir).billing_view, "type")
    grid = reports.zero_filled_grid(long_df, "type", "quarter", "total_price")
    return grid.withColumnRenamed("total_price", "value")


def _monthly_activity_grid(spark, data_dir):
    long_df = reports.active_customers_by(_state(spark, data_dir).daily_activity, "login_month")
    return reports.zero_filled_grid(long_df, "login_month", "quarter", "total_customers")


def report_slice_range(spark, data_dir, lo: int = 7, hi: int = 10) -> DataFrame:
    """Months [lo, hi) of the monthly active-customer report, all quarters."""
    return reports.slice_range(_monthly_activity_grid(spark, data_dir), "login_month", lo, hi)


def slice_first_row(spark, data_dir) -> DataFrame:
    """First month of the report slice, with all its quarter cells."""
    return reports.first_member(report_slice_range(spark, data_dir), "login_month")


def report_preview(spark, data_dir, n: int = 1000) -> DataFrame:
    """First ``n`` customers of the average-basket report grid."""
    long_df = reports.avg_customer_basket(_state(spark, data_dir).checkout_view)
    grid = reports.zero_filled_grid(long_df, "customer_id", "quarter", "total_price")
    return reports.preview_members(grid, "customer_id", n)


def month_name_labels(spark, data_dir) -> DataFrame:
    long_df = reports.active_customers_by(_state(spark, data_dir).daily_activity, "login_month")
    return reports.with_month_name(
        long_df.where(F.col("login_month").isNotNull())
        .select("login_month", "quarter", "total_customers"), "login_month")


def revenue_by_site_month(spark, data_dir) -> DataFrame:
    """Monthly bookings and revenue per website."""
    billing = _state(spark, data_dir).billing_view
    return (billing.groupBy("website", month_label("booking_year", "booking_month").alias("year_month"))
            .agg(F.count("*").alias("bookings"),
                 F.sum("total_price").cast("double").alias("revenue")))


def quarter_of(prefix: str):
    return quarter_label(f"{prefix}_year", f"{prefix}_quarter")


# -- analytics ------------------------------------------------------------

def top_customers_by_spend(spark, data_dir) -> DataFrame:
    """Hundred known customers with the highest spend per quarter."""
    from dropwise.operators import analytics
    return analytics.top_customers_by_spend(_state(spark, data_dir).checkout_view)


def top_games_by_quarter(spark, data_dir) -> DataFrame:
    """Five best-selling products per quarter by revenue."""
    from dropwise.operators import analytics
    return analytics.top_games_by_quarter(_state(spark, data_dir).billing_view)


def daily_active_customers(spark, data_dir) -> DataFrame:
    from dropwise.operators import analytics
    return analytics.daily_active_customers(_state(spark, data_dir).daily_activity)


def avg_order_value(spark, data_dir) -> DataFrame:
    """Average order value per known customer and quarter (orders counted once)."""
    from dropwise.operators import analytics
    return analytics.avg_order_value(_state(spark, data_dir).checkout_view)


def discount_usage_by_quarter(spark, data_dir) -> DataFrame:
    from dropwise.operators import analytics
    st = _state(spark, data_dir)
    return analytics.discount_usage_by_quarter(st.booking, st.ticket, st.product, st.discount)


def unknown_customer_activity(spark, data_dir) -> DataFrame:
    """Bookings and revenue of customer numbers without a customer row."""
    from dropwise.operators import analytics
    st = _state(spark, data_dir)
    return analytics.unknown_customer_activity(st.booking, st.ticket, st.product, st.customer)


def site_funnel_by_quarter(spark, data_dir) -> DataFrame:
    from dropwise.operators import analytics
    st = _state(spark, data_dir)
    return analytics.site_funnel_by_quarter(st.registered, st.daily_activity, st.checkout_view,
                                            st.billing_view)


def customer_rfm_scores(spark, data_dir) -> DataFrame:
    from dropwise.operators import analytics
    return analytics.customer_rfm_scores(_state(spark, data_dir).checkout_view)


def customer_360(spark, data_dir) -> DataFrame:
    from dropwise.operators import analytics
    st = _state(spark, data_dir)
    return analytics.customer_360(st.customer, st.registration, st.activity_view, st.checkout_view)


def registration_cohort_retention(spark, data_dir) -> DataFrame:
    from dropwise.operators import analytics
    st = _state(spark, data_dir)
    return analytics.registration_cohort_retention(st.customer, st.registered, st.daily_activity)


def late_row_profile(spark, data_dir) -> DataFrame:
    """Per drop and feed: loaded rows older than the drop's covered week."""
    from dropwise.operators import analytics
    st = _state(spark, data_dir)
    return analytics.late_row_profile({f: st.loaded(f) for f in ("logins", "registrations",
                                                                 "instant_games", "lottery")})


def late_arrival_restatement(spark, data_dir) -> DataFrame:
    """Billing-by-type cells that each drop changed (late rows restate quarters)."""
    from dropwise.operators import analytics
    st = _state(spark, data_dir)
    return analytics.late_arrival_restatement(st.created_lines.where(F.col("name").isNotNull()).select(
        "type", "drop_folder", F.date_format("timestamp", "yyyy").alias("booking_year"),
        F.quarter("timestamp").alias("booking_quarter"), (F.col("price") + F.col("fee")).alias("total_price")))


def instant_game_margin(spark, data_dir) -> DataFrame:
    """Stakes, winnings and margin of each instant game per quarter."""
    from dropwise.operators import purchases
    return purchases.instant_game_margin(_state(spark, data_dir).created_lines)


def purchase_login_attribution(spark, data_dir) -> DataFrame:
    """Bookings and revenue per website of the customer's last login before the purchase."""
    from dropwise.operators import purchases
    st = _state(spark, data_dir)
    return purchases.purchase_login_attribution(st.checkout_view, st.activity_view)


def game_affinity(spark, data_dir) -> DataFrame:
    """Pairs of games that the same customers buy, against what chance would give."""
    from dropwise.operators import purchases
    st = _state(spark, data_dir)
    return purchases.game_affinity(st.created_lines, st.product)


# -- sketches, identity ---------------------------------------------------

def approx_active_customers(spark, data_dir) -> DataFrame:
    from dropwise.operators import sketches
    active = _state(spark, data_dir).daily_activity
    # Counted twice where few customers are active, so computed once.
    return sketches.approx_active_customers(cut_lineage(
        active.select("website", "login_year", "login_quarter", "customer_id").distinct()))


def approx_spend_quantiles(spark, data_dir) -> DataFrame:
    from dropwise.operators import sketches
    return sketches.approx_spend_quantiles(_state(spark, data_dir).checkout_view)


def heavy_hitter_customers(spark, data_dir) -> DataFrame:
    from dropwise.operators import sketches
    return sketches.heavy_hitter_customers(_state(spark, data_dir).login)


def customer_identity_groups(spark, data_dir) -> DataFrame:
    from dropwise.operators import identity
    return identity.customer_identity_groups(_state(spark, data_dir).customer)


# -- integrity and master data ----------------------------------------------

def _public_tables(st) -> dict:
    return {
        "customer": st.customer.select(*warehouse.CUSTOMER_COLUMNS),
        "discount": st.discount.select("id", "discount", "category", "value", "type"),
        "login": st.login.select("id", "website", "timestamp"),
        "registration": st.registration.select("id", "website", "dateofregistration", "customer_id"),
        "product": st.product.select("id", "name", "type"),
        "ticket": st.ticket.select(*warehouse.TICKET_COLUMNS),
        "booking": st.booking.select(*warehouse.BOOKING_COLUMNS),
    }


def constraint_check(spark, data_dir, set_aside_dir: str | None = None) -> DataFrame:
    """Key and not-null violations of the load.

    The rows set aside are stored with their reason in ``set_aside_dir``, by default a new folder.
    """
    from dropwise.operators import integrity
    st = _state(spark, data_dir, keep=True)
    folder = set_aside_dir or _scratch_folder(spark, "set-aside")
    integrity.write_snapshot({"customer": st.customer_set_aside, "ticket": st.ticket_set_aside}, folder)
    return integrity.constraint_check(_public_tables(st), *(spark.read.parquet(f"{folder}/{t}")
                                                            for t in ("customer", "ticket")))


def orphan_check(spark, data_dir) -> DataFrame:
    from dropwise.operators import integrity
    return integrity.orphan_check(_public_tables(_state(spark, data_dir, keep=True)))


def _changed_master(spark, data_dir, change: str, snapshot_dir: str | None) -> DataFrame:
    """Apply one kind of master-data change, store the changed tables and report what changed.

    The snapshot goes to ``snapshot_dir``, by default a new folder beside the checkpoints.
    """
    from dropwise.operators import integrity
    st = _state(spark, data_dir, keep=True)
    tables = _public_tables(st)
    report, new = getattr(integrity, change)(tables, st.inputs.master_changes)
    folder = snapshot_dir or f"{ensure_checkpoint_dir(spark)}/{change}-{uuid.uuid4().hex}"
    integrity.write_snapshot({name: df for name, df in new.items() if df is not tables[name]}, folder)
    return report


def delete_cascade(spark, data_dir, snapshot_dir: str | None = None) -> DataFrame:
    return _changed_master(spark, data_dir, "delete_cascade", snapshot_dir)


def delete_set_null(spark, data_dir, snapshot_dir: str | None = None) -> DataFrame:
    return _changed_master(spark, data_dir, "delete_set_null", snapshot_dir)


def update_cascade(spark, data_dir, snapshot_dir: str | None = None) -> DataFrame:
    return _changed_master(spark, data_dir, "update_cascade", snapshot_dir)


def apply_master_changes(spark, data_dir, snapshot_dir: str | None = None) -> DataFrame:
    return _changed_master(spark, data_dir, "apply_master_changes", snapshot_dir)


def update_cascade_snapshot(spark, data_dir, snapshot_dir: str | None = None) -> DataFrame:
    """Store customers, logins, registrations and bookings after all renumberings; return their rows."""
    from dropwise.operators import integrity
    st = _state(spark, data_dir, keep=True)
    _, new = integrity.update_cascade(_public_tables(st), st.inputs.master_changes)
    folder = snapshot_dir or _scratch_folder(spark, "renumbered")
    integrity.write_snapshot({name: new[name] for name in integrity.CUSTOMER_TABLES}, folder)
    return integrity.read_customer_snapshot(spark, folder)


def restamp_on_update(spark, data_dir, snapshot_dir: str | None = None) -> DataFrame:
    """Corrected cells of loaded rows with old and final value and new stamp.

    The corrected clean tables are stored in ``snapshot_dir``, by default a new folder.
    """
    from dropwise.operators import corrections, integrity
    st = _state(spark, data_dir, keep=True)
    loaded = {f: st.loaded_stamped(f) for f in FEEDS_BY_NAME}
    integrity.write_snapshot({f: corrections.apply_corrections(rows, f, st.inputs.corrections)
                              for f, rows in loaded.items()}, snapshot_dir or _scratch_folder(spark, "corrected"))
    return corrections.corrected_cells(loaded, st.inputs.corrections).select("file_name", "line_no", "column_name", "old_value", "new_value", "audittime")


def quarantine_release(spark, data_dir, snapshot_dir: str | None = None,
                       released_at: dt.datetime | None = None) -> DataFrame:
    """Reviewer decisions applied to quarantined rows.

    The new quarantine and clean tables are stored in ``snapshot_dir``, by default a
    new folder.  Released rows are stamped ``released_at``, by default now.
    """
    from dropwise.operators import corrections, integrity
    st = _state(spark, data_dir, keep=True)
    decisions = write_table(corrections.quarantine_release(st.checked_by_feed, st.inputs.quarantine_reviews), "decisions")
    tables = {}
    for feed, spec in FEEDS_BY_NAME.items():
        clean = st.loaded_stamped(feed).select("drop_folder", "file_name", "line_no", *spec.columns, "audittime")
        tables[f"quarantine/{feed}"], tables[f"clean/{feed}"] = corrections.reviewed_tables(
            st.checked(feed), clean, decisions.where(F.col("feed") == feed), released_at or dt.datetime.now())
    integrity.write_snapshot(tables, snapshot_dir or _scratch_folder(spark, "reviewed"))
    return decisions


def reports_after_manual_changes(spark, data_dir, snapshot_dir: str | None = None,
                                 released_at: dt.datetime | None = None) -> DataFrame:
    """Every cell of the ten reports before and after reviews, corrections and master-data changes.

    The changed tables and reports are stored in ``snapshot_dir``, by default a new folder.
    """
    from dropwise.plans.restatement import restate_reports
    return restate_reports(_state(spark, data_dir), snapshot_dir or _scratch_folder(spark, "restated"),
                           released_at or dt.datetime.now())


# -- end-to-end -----------------------------------------------------------

def _scratch_folder(spark, name: str) -> str:
    """A fresh folder under the shared checkpoint location."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def etl_end_to_end(spark, data_dir) -> DataFrame:
    """Run the whole job into a fresh output folder; return the ten reports
    in long form (report, member, period, value)."""
    from dropwise.plans.etl import run_pipeline
    return run_pipeline(spark, data_dir, _scratch_folder(spark, "etl"))


def record_outcomes(spark, inbound_dir: str, output_dir: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """Run the whole job over a tree of delivered files; return what became of each record.

    Records count from 1 after the header.  Tables and reports go to ``output_dir``, by
    default a new folder; clean rows are stamped ``run_time``, by default now.
    """
    from dropwise.plans.etl import run_pipeline
    from dropwise.plans.store import BatchStore
    from dropwise.sources.delivered_files import stage_delivered_files
    out = output_dir or _scratch_folder(spark, "etl")
    run_pipeline(spark, stage_delivered_files(spark, inbound_dir), out, run_time=run_time or dt.datetime.now())
    store = BatchStore(spark, out)
    parts = [store.read(f"checked/{feed}").select(F.lit(feed).alias("feed"), "file_name", F.col("line_no").alias(
        "record_no"), "reject_rule", "loaded") for feed in FEEDS_BY_NAME]
    return reduce(DataFrame.unionByName, parts)


def etl_restart_recovery(spark, data_dir) -> DataFrame:
    """Run the job in batches of drops, stop it within the checks, the loads, the run log
    and the reports, restart each time, and return the final reports."""
    from dropwise.plans.etl import StopRequested, run_pipeline
    out = _scratch_folder(spark, "etl-restart")
    stops = ["clean/registrations", "warehouse/product", "run_log", "reports_long"]

    def stop(table):
        if stops and table == stops[0]:
            raise StopRequested(stops.pop(0))

    while True:
        try:
            return run_pipeline(spark, data_dir, out, drops_per_run=60, after_write=stop)
        except StopRequested:
            continue


def report_csv_roundtrip(spark, data_dir) -> DataFrame:
    """Write billing_by_booking_month.csv, read it back with inferred types
    (zero-padded months become numbers) and return its cells in long form."""
    long_df = reports.billing_by(_state(spark, data_dir).billing_view, "booking_month")
    folder = _scratch_folder(spark, "reports")
    path = reports.write_report_csv(long_df, "booking_month", "quarter", "total_price", folder,
                                    "billing_by_booking_month")
    wide = reports.read_report_csv(spark, path)
    first = wide.columns[0]
    cells = reports.unpivot_report(wide, first, "quarter", "total_price")
    return cells.select(F.col(first).cast("int").alias("booking_month"), "quarter",
                        F.col("total_price").cast("double").alias("total_price"))


# -- models ---------------------------------------------------------------

def _checkout_with_type(st) -> DataFrame:
    """Checkout rows with the product type of each line."""
    return st.checkout_view.select("customer_id", "order_id", "booking_datetime", "total_price", "type")


def churn_risk_model(spark, data_dir) -> DataFrame:
    """Risk that a customer buying in 2019-Q3 buys nothing in 2019-Q4."""
    from dropwise.operators import models
    st = _state(spark, data_dir, keep=True)
    return models.churn_risk_model(models.customer_quarters(_checkout_with_type(st), st.daily_activity, st.registered))


def customer_kmeans_segments(spark, data_dir) -> DataFrame:
    """Behaviour segments of buying customers (k-means on spend, frequency,
    recency and lottery share)."""
    from dropwise.operators import models
    return models.customer_segments(_checkout_with_type(_state(spark, data_dir)))


def spend_forecast_next_quarter(spark, data_dir) -> DataFrame:
    """Next-quarter revenue per website and product type from a linear trend."""
    from dropwise.operators import models
    return models.spend_forecast_next_quarter(_state(spark, data_dir).billing_view)
