"""Declarations of the four delivered feeds.

Each feed has a file-name token, a fixed header (its columns in file order),
the ordered quality rules that decide quarantine, and the column that
identifies a record for manual corrections.  Everything downstream is driven
by these declarations, so the four feeds share one check and one load path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LOGIN_COLUMNS = ("timestamp", "site", "customernumber")
REGISTRATION_COLUMNS = (
    "timestamp", "site", "customeremail", "dateofbirth", "familyname", "givennames",
    "primaryaddress_addressline", "primaryaddress_city", "primaryaddress_federalstate",
    "primaryaddress_postalcode", "primaryaddress_sovereignstate", "primaryaddress_street",
    "registrationdate", "customernumber",
)
INSTANT_COLUMNS = (
    "timestamp", "sitetid", "customernumber", "currency", "aggregationkey", "gamename",
    "highfrequencygame", "priceineur", "feeineur", "ticketexternalid", "winningsineur",
)
LOTTERY_COLUMNS = (
    "timestampunix", "site", "customernumber", "currency", "amountincents",
    "feeamountincents", "game", "orderidentifier", "paymentamountincents", "ticketid",
    "betindex", "discount",
)


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    kind ``missing``: fails when any of ``columns`` is missing.
    kind ``letters`` / ``digits`` / ``email`` / ``negative``: a value test on
    ``columns[0]``.  kind ``unique``: fails for every surviving row whose
    ``columns`` values occur on two or more surviving rows of the same drop;
    an empty ``columns`` means all feed columns (exact duplicates).
    """

    name: str
    kind: str
    columns: tuple = ()


@dataclass(frozen=True)
class FeedSpec:
    feed: str            # name used in outputs: logins, registrations, ...
    table: str           # input table holding the feed's rows
    token: str           # file-name token that routes a file to the feed
    columns: tuple       # header columns in file order
    rules: tuple         # ordered quality rules
    record_key: str      # column matched by manual corrections
    partition_columns: tuple = field(default=())  # shuffle key for the checks

    @property
    def header(self) -> str:
        return ";".join(self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def shuffle_columns(self) -> tuple:
        return self.partition_columns or self.columns


def _missing_each(cols):
    return tuple(Rule(f"missing_{c}", "missing", (c,)) for c in cols)


def _negative_each(cols):
    return tuple(Rule(f"negative_{c}", "negative", (c,)) for c in cols)


EXACT_DUPLICATE = Rule("exact_duplicate", "unique", ())

LOGINS = FeedSpec(
    feed="logins", table="login_feed", token="customerlogins", columns=LOGIN_COLUMNS,
    rules=(
        Rule("missing_value", "missing", LOGIN_COLUMNS),
        Rule("site_not_alphabetic", "letters", ("site",)),
        Rule("customernumber_not_digits", "digits", ("customernumber",)),
        EXACT_DUPLICATE,
    ),
    record_key="customernumber",
)

REGISTRATIONS = FeedSpec(
    feed="registrations", table="registration_feed", token="customerregistration",
    columns=REGISTRATION_COLUMNS,
    rules=_missing_each(("timestamp", "site", "customeremail", "familyname", "givennames",
                         "customernumber", "dateofbirth")) + (
        Rule("invalid_email", "email", ("customeremail",)),
        Rule("duplicate_customernumber", "unique", ("customernumber",)),
        Rule("duplicate_email_customernumber", "unique", ("customeremail", "customernumber")),
        EXACT_DUPLICATE,
    ),
    record_key="customernumber",
    # Every uniqueness test includes the customer number, so one shuffle on it
    # serves all of them (registrations hold one row per customer plus repeats).
    partition_columns=("customernumber",),
)

INSTANT_GAMES = FeedSpec(
    feed="instant_games", table="instant_feed", token="instantgamespurchase",
    columns=INSTANT_COLUMNS,
    rules=_missing_each(("timestamp", "sitetid", "customernumber", "gamename", "priceineur",
                         "feeineur", "ticketexternalid"))
    + _negative_each(("priceineur", "feeineur", "winningsineur")) + (EXACT_DUPLICATE,),
    record_key="ticketexternalid",
)

LOTTERY = FeedSpec(
    feed="lottery", table="lottery_feed", token="lotterygamespurchase",
    columns=LOTTERY_COLUMNS,
    rules=_missing_each(("timestampunix", "site", "customernumber", "amountincents",
                         "feeamountincents", "game", "orderidentifier", "ticketid"))
    + _negative_each(("amountincents", "feeamountincents", "paymentamountincents"))
    + (EXACT_DUPLICATE,),
    record_key="ticketid",
)

# Routing order: a file name is tested against the tokens in this order.
FEEDS = (LOGINS, REGISTRATIONS, INSTANT_GAMES, LOTTERY)
FEEDS_BY_NAME = {spec.feed: spec for spec in FEEDS}
