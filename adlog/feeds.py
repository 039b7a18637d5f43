"""Definitions of the three event feeds: their columns, storage types and keys.

Feeds are declarative: all three share the same reader, validator and loader. To widen or add a column, edit
its feed definition here.
"""

from dataclasses import dataclass

from adlog.functions.numbers import INT, MEDIUMINT, MONEY, TINYINT, Number

# Lineage columns that trace a loaded row to its source record. They are null for rows migrated into the warehouse.
SOURCE_SCHEMA = "source_file STRING, source_line BIGINT"
SOURCE_COLUMNS = ("source_file", "source_line")


@dataclass(frozen=True)
class Text:
    """A string of at most ``width`` code points. Fixed-width ids also have trailing spaces trimmed."""

    width: int
    fixed: bool = False
    sql_type = "STRING"


@dataclass(frozen=True)
class Time:
    """The event timestamp, with second precision and no time zone."""

    sql_type = "TIMESTAMP_NTZ"


@dataclass(frozen=True)
class Field:
    """A required column: its name in file headers, its stored name and its storage type."""

    header: str
    name: str
    kind: Text | Time | Number


@dataclass(frozen=True)
class Feed:
    """An event feed.

    ``key`` lists the SQL expressions that uniquely identify a stored row. ``per_advertiser`` marks the feed that is
    split into advertiser tables; apostrophes are stripped from its fields and its advertiser id must be an integer.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    per_advertiser: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return self.columns + (["adv_table"] if self.per_advertiser else [])

    @property
    def key_inputs(self) -> list[str]:
        """The columns that the key is computed from."""
        return [
            name
            for name in self.stored_columns
            if name in self.key or f"lower({name})" in self.key
        ]

    @property
    def time_column(self) -> str:
        return self.fields_of(Time)[0].name

    @property
    def schema(self) -> str:
        columns = ", ".join(
            f"{field.name} {field.kind.sql_type}" for field in self.fields
        )
        return columns + (", adv_table STRING" if self.per_advertiser else "")

    @property
    def sourced_schema(self) -> str:
        return f"{self.schema}, {SOURCE_SCHEMA}"

    @property
    def id_column(self) -> str:
        return "event_id" if "event_id" in self.columns else "conversion_id"

    @property
    def lines_table(self) -> str:
        return f"{self.name.lower()}_lines"

    @property
    def store_table(self) -> str:
        return f"{self.name.lower()}_store"

    @property
    def view_name(self) -> str:
        return f"MM_{self.name}"

    @property
    def table_name(self) -> str:
        """A SQL expression for the user-facing name of the table that holds a row."""
        return "adv_table" if self.per_advertiser else f"'{self.view_name}'"

    def fields_of(self, kind: type) -> list[Field]:
        return [field for field in self.fields if isinstance(field.kind, kind)]


GUID = Text(36, fixed=True)

STANDARD = Feed(
    name="Standard",
    fields=(
        Field("UserID", "user_id", GUID),
        Field("EventID", "event_id", GUID),
        Field("EventTypeID", "event_type_id", TINYINT),
        Field("EventDate", "event_date", Time()),
        Field("CampaignID", "campaign_id", MEDIUMINT),
        Field("SiteID", "site_id", INT),
        Field("EntityID", "entity_id", INT),
        Field("PlacementID", "placement_id", INT),
        Field("IP", "ip", Text(16)),
        Field("AdvertiserID", "advertiser_id", MEDIUMINT),
        Field("Referrer", "referrer", Text(255)),
    ),
    key=("lower(event_id)", "event_date", "adv_table"),
    per_advertiser=True,
)

CONVERSION = Feed(
    name="Conversion",
    fields=(
        Field("UserID", "user_id", GUID),
        Field("ConversionID", "conversion_id", GUID),
        Field("ConversionDate", "conversion_date", Time()),
        Field("ConversionTagID", "conversion_tag_id", Text(9)),
        Field("AdvertiserID", "advertiser_id", INT),
        Field("Revenue", "revenue", MONEY),
        Field("Quantity", "quantity", INT),
        Field("OrderID", "order_id", Text(5)),
        Field("Referrer", "referrer", Text(255)),
        Field("IP", "ip", Text(15)),
        Field("PlacementID", "placement_id", Text(255)),
        Field("SiteID", "site_id", Text(255)),
        Field("CampaignID", "campaign_id", Text(255)),
        Field("AdGroupID", "ad_group_id", Text(255)),
        Field("String1", "string1", Text(255)),
        Field("String2", "string2", Text(255)),
        Field("String3", "string3", Text(255)),
        Field("String4", "string4", Text(255)),
        Field("String5", "string5", Text(255)),
        Field("WinnerEntityID", "winner_entity_id", Text(255)),
        Field("EventTypeID", "event_type_id", TINYINT),
    ),
    key=("lower(conversion_id)",),
)

RICH = Feed(
    name="Rich",
    fields=(
        Field("EventID", "event_id", GUID),
        Field("UserID", "user_id", GUID),
        Field("EventTypeID", "event_type_id", TINYINT),
        Field("InteractionID", "interaction_id", GUID),
        Field("InteractionDuration", "interaction_duration", Text(4)),
        Field("VideoAssetID", "video_asset_id", Text(55)),
        Field("InteractionDate", "interaction_date", Time()),
        Field("EntityID", "entity_id", INT),
        Field("PlacementID", "placement_id", Text(11)),
        Field("SiteID", "site_id", Text(11)),
        Field("CampaignID", "campaign_id", Text(11)),
        Field("BrandID", "brand_id", Text(11)),
        Field("AdvertiserID", "advertiser_id", INT),
        Field("AccountID", "account_id", INT),
        Field("PCP", "pcp", Text(55)),
    ),
    key=("lower(event_id)", "lower(user_id)", "interaction_date"),
)

EVENT_FEEDS = (STANDARD, CONVERSION, RICH)

# The fourth feed contains lookup tables, whose columns are read from their files.
MATCH = "Match"

# All feeds, in load order.
FEED_NAMES = (MATCH, *(feed.name for feed in EVENT_FEEDS))

# Values of event_type_id in the Standard feed.
IMPRESSION = 1
CLICK = 2
