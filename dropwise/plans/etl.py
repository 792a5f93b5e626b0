"""The end-to-end job: delivered files to checks, clean tables, the
warehouse and the ten period reports, restartable at any point.

Tables below ``output_dir``; all but the manifest have one folder per batch (see
:mod:`dropwise.plans.store`)::

    manifest/                      status of every delivered file
    checked/<feed>/                every row with its reject_rule and whether it was loaded
    quarantine/<feed>/             rejected rows with reject_rule
    clean/<feed>/                  loaded rows with audittime
    warehouse/<table>/             the seven tables, each row with its loading drop
    reports_long/                  the ten reports in long form
    reports/<report>.csv           the same as wide files
    run_log/                       one marker per completed drop

A run takes the drops that have no marker, in batches of ``drops_per_run``.  Each
batch is checked against the committed rows and loaded into the warehouse
incrementally: new members get ids after the stored maximum.  Its run-log markers come
last.  Reports follow once all drops are loaded.  Audit stamps are the drop's arrival
time, or the run time if one is given, so a restarted run stamps as an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.timefmt import DEFAULT_ZONE
from dropwise.operators import reports, views
from dropwise.operators import warehouse as wh
from dropwise.operators.quality import possible_repeats
from dropwise.operators.reports import ACTIVITY_DIMENSIONS
from dropwise.operators.warehouse import BOOKING_COLUMNS, CUSTOMER_COLUMNS, TICKET_COLUMNS
from dropwise.plans.state import WarehouseState
from dropwise.plans.store import BatchStore
from dropwise.session import write_table
from dropwise.sources.feeds import FEEDS
from dropwise.sources.tables import Inputs, load_inputs

REPORTS = (
    ("billing_by_type", "billing", "type"),
    ("billing_by_name", "billing", "name"),
    ("billing_by_website", "billing", "website"),
    ("billing_by_booking_month", "billing", "booking_month"),
    ("active_customers_by_login_month", "activity", "login_month"),
    ("active_customers_by_login_day", "activity", "login_day"),
    ("active_customers_by_login_week", "activity", "login_week"),
    ("active_customers_by_website", "activity", "website"),
    ("avg_customer_basket", "basket", "customer_id"),
    ("monthly_diff_customer", "monthly", "customer_id"),
)

TABLE_COLUMNS = {
    "customer": CUSTOMER_COLUMNS,
    "discount": ("id", "discount", "category", "value", "type"),
    "login": ("id", "website", "timestamp"),
    "registration": ("id", "website", "dateofregistration", "customer_id"),
    "product": ("id", "name", "type"),
    "ticket": TICKET_COLUMNS,
    "booking": BOOKING_COLUMNS,
}
WRONG_FIELD_COUNT = "wrong_field_count"


class StopRequested(RuntimeError):
    """Raised by a caller's hook to stop the job after a write."""


def long_reports(billing: DataFrame, activity: DataFrame, checkout: DataFrame) -> DataFrame:
    """The ten reports as (report, member, period, value) rows.

    Each view serves several reports.  It is reduced to what they need and stored once, so
    its joins do not run again for each report.
    """
    cell = ["type", "name", "website", "booking_year", "booking_month", "booking_quarter"]
    billing = write_table(billing.groupBy(*cell).agg(F.sum("total_price").alias("total_price")), "billing")
    activity = write_table(activity.select("customer_id", "n", "login_year", "login_quarter", *ACTIVITY_DIMENSIONS),
                           "activity")
    checkout = write_table(checkout.select("customer_id", "booking_datetime", "booking_year", "booking_month",
                                           "booking_quarter", "total_price"), "checkout")
    parts = []
    for name, source, dim in REPORTS:
        if source == "billing":
            df = reports.billing_by(billing, dim).select(
                F.col(dim).alias("member"), F.col("quarter").alias("period"), F.col("total_price").alias("value"))
        elif source == "activity":
            df = reports.active_customers_by(activity, dim).select(
                F.col(dim).alias("member"), F.col("quarter").alias("period"),
                F.col("total_customers").cast("double").alias("value"))
        elif source == "basket":
            df = reports.avg_customer_basket(checkout).select(
                F.col("customer_id").alias("member"), F.col("quarter").alias("period"),
                F.col("total_price").alias("value"))
        else:
            df = reports.monthly_diff_customer(checkout).select(
                F.col("customer_id").alias("member"), F.col("year_month").alias("period"),
                F.col("monthly_diff").alias("value"))
        parts.append(df.select(F.lit(name).alias("report"), "member", "period", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """The ten reports in long form over a set of warehouse tables."""
    return long_reports(views.billing_view(tables["booking"], tables["ticket"], tables["product"]),
                        views.daily_activity(tables["login"], tables["customer"]),
                        views.checkout_view(tables["booking"], tables["ticket"], tables["customer"]))


def write_report_files(cells: DataFrame, folder: str) -> None:
    """One wide CSV report per name, from stored cells."""
    for name, _, dim in REPORTS:
        own = cells.where(F.col("report") == name).select(
            F.col("member").alias(dim), "period", F.coalesce("value", F.lit(0.0)).alias("value"))
        reports.write_report_csv(own, dim, "period", "value", folder, name, one_file=dim != "customer_id")


def _files_by_drop(manifest: DataFrame) -> DataFrame:
    """A hash of the names of each drop's accepted files."""
    return manifest.where("accepted").groupBy("drop_folder").agg(F.bit_xor(F.xxhash64("file_name")).alias("files"))


def run_pipeline(spark: SparkSession, data: str | Inputs, output_dir: str, zone: str = DEFAULT_ZONE,
                 run_time: dt.datetime | None = None, drops_per_run: int | None = None,
                 after_write: Callable[[str], None] | None = None, write_csv: bool = True) -> DataFrame:
    """Process every pending drop; return the long-form reports.

    ``data`` is a folder of delivered tables or their :class:`Inputs`.  ``after_write``
    is called with the name of each table after its rows were stored.
    """
    inputs = load_inputs(spark, data) if isinstance(data, str) else data
    full = WarehouseState(inputs, zone)
    store = BatchStore(spark, output_dir, after_write)
    store.replace(full.manifest, "manifest")
    # One row per weekly drop: a short list on the driver.
    log = full.run_log.join(_files_by_drop(full.manifest), "drop_folder").orderBy("drop_folder").collect()
    # The first drop that has new files since it was processed, or got its first ones late.
    known = {drop: marker["files"] for drop, marker in store.markers.items()}
    store.forget_from(min((r["drop_folder"] for r in log if r["files"] != known.get(r["drop_folder"])), default=None))
    pending = [r for r in log if r["drop_folder"] not in store.markers]
    step = drops_per_run or max(len(pending), 1)
    for start in range(0, len(pending), step):
        _run_batch(store, inputs, full, zone, pending[start:start + step], store.last_batch + 1, run_time)
    return _current_reports(store, write_csv)


def _current_reports(store: BatchStore, write_csv: bool) -> DataFrame:
    """Reports over all loaded drops, written unless the last batch already has them."""
    batch = store.last_batch
    if not batch:
        return store.spark.createDataFrame([], "report string, member string, period string, value double")
    done = f"reports_done/batch={batch}/csv={write_csv}"
    if not store.exists(f"{done}/_SUCCESS"):
        # A stored line is a ticket with its booking, so the two tables need not be joined again.
        lines, customer = store.read("ticket_lines"), store.read("warehouse/customer")
        cells = store.write(long_reports(views.billing_lines(lines),
                                         views.daily_activity(store.read("warehouse/login"), customer),
                                         views.checkout_lines(lines, customer)), "reports_long", batch)
        if write_csv:
            write_report_files(cells, f"{store.folder}/reports")
        store.spark.range(1).write.mode("overwrite").parquet(f"{store.folder}/{done}")
    return store.spark.read.parquet(f"{store.folder}/reports_long/batch={batch}")


def _run_batch(store: BatchStore, inputs: Inputs, full: WarehouseState, zone: str, drops: list, batch: int,
               run_time: dt.datetime | None) -> None:
    names = [r["drop_folder"] for r in drops]
    files = full.manifest.where("accepted").where(F.col("drop_folder").isin(names)).select("file_name", "drop_folder")
    # Check only this batch's drops, against the committed rows that may equal one of theirs.
    in_batch = {f: rows.join(files.select("file_name"), "file_name", "left_semi") for f, rows in inputs.feeds.items()}
    history = {s.feed: possible_repeats(rows, in_batch[s.feed], s) for s in FEEDS
               if (rows := store.read(f"clean/{s.feed}")) is not None}
    state = WarehouseState(Inputs(drop_files=inputs.drop_files, feeds=in_batch), zone, history)
    markers = store.spark.createDataFrame([(r["drop_folder"], r["run_no"], run_time or r["run_ts"], r["files"])
                                           for r in drops], "drop_folder string, run_no long, run_ts timestamp_ntz, "
                                                            "files long")
    stamps = markers.select("drop_folder", F.col("run_ts").alias("audittime"))
    loaded = {}
    for spec in FEEDS:
        columns = ["drop_folder", "file_name", "line_no", *spec.columns]
        rows = state.checked(spec.feed).select(*columns, "reject_rule", "loaded")
        if inputs.malformed:
            rows = rows.unionByName(inputs.malformed[spec.feed].join(files, "file_name").select(
                *columns, F.lit(WRONG_FIELD_COUNT).alias("reject_rule"), F.lit(False).alias("loaded")))
        checked = store.write(rows, f"checked/{spec.feed}", batch)
        store.write(checked.where(F.col("reject_rule").isNotNull()).drop("loaded"), f"quarantine/{spec.feed}", batch)
        loaded[spec.feed] = store.write(checked.where("loaded").join(stamps, "drop_folder").select(
            *columns, "audittime"), f"clean/{spec.feed}", batch)
    load_warehouse_increment(store, loaded, batch, zone)
    store.commit(markers, batch)


def load_warehouse_increment(store: BatchStore, loaded: dict[str, DataFrame], batch: int,
                             zone: str = DEFAULT_ZONE) -> None:
    """Load one batch's clean rows into the warehouse tables.

    Stored tables contribute only their keys (anti-joins) and their maximum ids
    (one number each).
    """
    old = {t: store.read(f"warehouse/{t}") for t in ("customer", "registration", "product", "discount", "ticket")}

    def write(df: DataFrame, table: str) -> DataFrame:
        return store.write(df.select(*TABLE_COLUMNS[table], "drop_folder"), f"warehouse/{table}", batch)

    def unknown(df: DataFrame, table: str, **keys: str) -> DataFrame:
        """Rows whose keys the stored table lacks; ``keys`` maps columns to the table's."""
        if old[table] is None:
            return df
        return df.join(old[table].select(*(F.col(theirs).alias(own) for own, theirs in keys.items())), [*keys],
                       "left_anti")

    def max_id(table: str) -> int:
        return (old[table].agg(F.max("id")).first()[0] or 0) if old[table] is not None else 0

    write(unknown(wh.build_customer(loaded["registrations"])[0], "customer", id="id"), "customer")
    write(wh.build_login(loaded["logins"]), "login")
    write(wh.build_registration(loaded["registrations"], max_id("registration")), "registration")

    members = wh.dimension_members(loaded["lottery"], loaded["instant_games"])
    products = unknown(members.where(F.col("kind") == "product"), "product", name="name", type="type")
    texts = unknown(members.where(F.col("kind") == "discount"), "discount", name="discount")
    product = write(wh.build_product(products, max_id("product")), "product")
    discount = write(wh.build_discount(texts, max_id("discount")), "discount")
    if old["product"] is not None:
        product, discount = old["product"].unionByName(product), old["discount"].unionByName(discount)

    creating, _ = wh.split_ticket_lines(wh.purchase_lines(loaded["lottery"], loaded["instant_games"], zone))
    lines = store.write(unknown(creating, "ticket", key="id"), "ticket_lines", batch)
    write(wh.build_ticket(lines, product, discount), "ticket")
    write(wh.build_booking(lines), "booking")
