"""The warehouse state implied by a set of delivered tables.

``WarehouseState`` wires the operators together: manifest, run log, the four
checks, the seven tables and the three views.  Every property is built once
per state object and is an ordinary lazy DataFrame, except the dimension
numbering, which checkpoints (see :mod:`dropwise.operators.keys`).  Queries
take what they need from a state; nothing is computed that they do not use.

Jobs that write or join several tables read the checked rows many times.  For them
``keep`` stores the checked rows of a feed, and the purchase lines that created a
ticket, when they are first needed, so no feed is checked twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions.timefmt import DEFAULT_ZONE
from dropwise.operators import quality, views, warehouse
from dropwise.session import cut_lineage, write_table
from dropwise.sources.feeds import FEEDS_BY_NAME
from dropwise.sources.manifest import drop_manifest, run_log
from dropwise.sources.tables import Inputs, load_inputs


class WarehouseState:
    def __init__(self, inputs: Inputs, zone: str = DEFAULT_ZONE, history: dict | None = None,
                 loaded_rows: dict | None = None, keep: bool = False):
        self.inputs = inputs
        self.zone = zone
        self.history = history or {}
        # Loaded rows read from a clean store instead of being checked here.
        self.loaded_rows = loaded_rows
        self.keep = keep
        self._parts: dict = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE, keep: bool = False):
        return cls(load_inputs(spark, data_dir), zone, keep=keep)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    # -- intake ---------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        # One row per delivered file, joined by every feed check.  Storing it
        # keeps the optimizer from copying the file-name routing expression
        # into a per-row filter on each feed scan.
        return cut_lineage(drop_manifest(self.inputs.drop_files))

    @cached_property
    def run_log(self) -> DataFrame:
        return run_log(self.manifest)

    # -- checks ---------------------------------------------------------
    def _checked_parts(self, feed: str) -> tuple:
        if feed not in self._parts:
            spec = FEEDS_BY_NAME[feed]
            batch = quality.feed_batches(self.inputs.feeds[feed], self.manifest, spec)
            if self.keep:
                self._parts[feed] = None, write_table(quality.check_feed(batch, spec, self.history.get(feed)),
                                                      f"checked-{feed}")
            else:
                self._parts[feed] = quality.check_feed_parts(batch, spec, self.history.get(feed))
        return self._parts[feed]

    def checked(self, feed: str) -> DataFrame:
        early, decided = self._checked_parts(feed)
        return decided if early is None else early.unionByName(decided)

    @cached_property
    def checked_by_feed(self) -> dict:
        return {feed: self.checked(feed) for feed in FEEDS_BY_NAME}

    def loaded(self, feed: str) -> DataFrame:
        """Rows loaded into the clean table of ``feed``, with their drop."""
        if self.loaded_rows is not None:
            return self.loaded_rows[feed]
        _, decided = self._checked_parts(feed)
        return decided.where(F.col("loaded"))

    def loaded_stamped(self, feed: str) -> DataFrame:
        """Loaded rows with ``audittime`` = run time of the loading drop."""
        stamps = self.run_log.select("drop_folder", F.col("run_ts").alias("audittime"))
        # One row per drop: bounded by the number of weekly drops.
        return self.loaded(feed).join(F.broadcast(stamps), "drop_folder", "left")

    # -- warehouse ------------------------------------------------------
    @cached_property
    def _customer(self):
        return warehouse.build_customer(self.loaded("registrations"))

    @property
    def customer(self) -> DataFrame:
        return self._customer[0]

    @property
    def customer_set_aside(self) -> DataFrame:
        return self._customer[1]

    @cached_property
    def login(self) -> DataFrame:
        return warehouse.build_login(self.loaded("logins"))

    @cached_property
    def registered(self) -> DataFrame:
        """Registrations without their ids, which need an order of all rows."""
        return warehouse.registration_rows(self.loaded("registrations")).withColumnRenamed(
            "customernumber", "customer_id")

    @cached_property
    def registration(self) -> DataFrame:
        return warehouse.build_registration(self.loaded("registrations"))

    @cached_property
    def dimension_members(self) -> DataFrame:
        return warehouse.dimension_members(self.loaded("lottery"), self.loaded("instant_games"))

    @cached_property
    def product(self) -> DataFrame:
        # Stored, so that Spark knows its size and need not shuffle the facts to join it.
        return write_table(warehouse.build_product(self.dimension_members), "product")

    @cached_property
    def discount(self) -> DataFrame:
        return write_table(warehouse.build_discount(self.dimension_members), "discount")

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return warehouse.purchase_lines(self.loaded("lottery"), self.loaded("instant_games"), self.zone)

    @cached_property
    def _tickets(self):
        creating, set_aside = warehouse.split_ticket_lines(self.purchase_lines)
        return write_table(creating, "ticket-lines") if self.keep else creating, set_aside

    @property
    def created_lines(self) -> DataFrame:
        """Purchase lines that created their ticket, each with its booking."""
        return self._tickets[0]

    @property
    def ticket_set_aside(self) -> DataFrame:
        return self._tickets[1]

    @cached_property
    def ticket(self) -> DataFrame:
        return warehouse.build_ticket(self._tickets[0], self.product, self.discount)

    @cached_property
    def booking(self) -> DataFrame:
        return warehouse.build_booking(self._tickets[0])

    def tables(self) -> dict:
        return {"customer": self.customer, "discount": self.discount, "login": self.login,
                "registration": self.registration, "product": self.product,
                "ticket": self.ticket, "booking": self.booking}

    # -- views ----------------------------------------------------------
    @cached_property
    def billing_view(self) -> DataFrame:
        """Billing rows without product ids, which only few readers look up."""
        return views.billing_lines(self.created_lines)

    @cached_property
    def activity_view(self) -> DataFrame:
        return views.activity_view(self.login, self.customer)

    @cached_property
    def daily_activity(self) -> DataFrame:
        return views.daily_activity(self.login, self.customer)

    @cached_property
    def checkout_view(self) -> DataFrame:
        return views.checkout_lines(self.created_lines, self.customer)
