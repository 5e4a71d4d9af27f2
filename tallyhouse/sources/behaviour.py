"""The app behaviour log: launches and page views, with their errors, displays and actions."""

from tallyhouse.functions.json_fields import (
    StructArrayField,
    PresenceField,
    epoch_millis,
    integer,
    text,
)
from tallyhouse.sources.records import RecordSpec

FIELDS = {
    "ts": epoch_millis("ts"),
    **{
        name: text(f"common.{name}")
        for name in ("mid", "uid", "sid", "vc", "ch", "ar", "md", "is_new")
    },
    **{
        name: text(f"page.{name}")
        for name in ("page_id", "last_page_id", "item_type", "item")
    },
    "during_time": integer("page.during_time"),
    "entry": text("start.entry"),
    "error_code": text("err.error_code"),
    "msg": text("err.msg"),
    **{f"has_{name}": PresenceField(name) for name in ("page", "start", "err")},
    "display_items": StructArrayField(
        "displays", names=("item_type", "item", "pos_id")
    ),
    "action_items": StructArrayField(
        "actions", names=("action_id", "item_type", "item", "ts")
    ),
}

LOG_RECORDS = RecordSpec("topic_log", FIELDS, ts_unit_ms=1)

VALID_LOGS = (
    LOG_RECORDS.rejecting("no_page_or_start", "not (has_page or has_start)")
    .rejecting("no_mid", "mid is null")
    .rejecting("no_ts", "ts is null")
)

# App launch events do not count as page views, even if they include a page.
PAGE_VIEWS = VALID_LOGS.where("not has_start")
SESSION_VIEWS = PAGE_VIEWS.having("sid")

IS_SEARCH = "last_page_id = 'search' and item_type = 'keyword' and item is not null"
SEARCHES = PAGE_VIEWS.where(IS_SEARCH, mentions=["keyword"])

PRODUCT_VIEWS = PAGE_VIEWS.where(
    "page_id = 'good_detail' and item_type = 'sku_id' and item is not null",
    mentions=["good_detail"],
)

SESSION_KEY = ("mid", "sid")
EVENT_ORDER = ("ts", "seq")
