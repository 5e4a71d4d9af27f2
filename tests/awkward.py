"""Synthetic edge-case inputs with low-cardinality keys, frequent ties, schema violations and malformed payloads."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

from tests.support import InputFolder, change, dimension_rule, millis, rule_event

IDS = ["1", 1, "1", "2", 3, "4", "10", "", "null", "01", " 1", "é"]
AMOUNTS = [
    10,
    "10.00",
    12.5,
    "0.005",
    "-3.10",
    0,
    "n/a",
    " 5",
    "99999999999999.99",
    "100000000000000.00",
]
INTEGERS = [1, 2, "3", 9, 10, -4, "+5", "many", 2.5, "9223372036854775808"]
PAGES = [
    "home",
    "home",
    "good_detail",
    "good_detail",
    "good_detail",
    "good_list",
    "payment",
    "HOME",
    "",
]
PHRASES = [
    "小米手机",
    "小米手机壳 64G",
    "Red red",
    "!!!",
    "",
    " 手机 ",
    "甲乙小米丙丁戊",
    "甲乙a甲乙",
    "ＡＢ_ćd🎁",
    "米手" * 300,
]
WORDS = ["小米", "小米", "手机", "手机壳", "米手", "丙", "", "甲乙 ", "red"]
DATES = [
    "2024-03-01 23:59:59",
    "2024-03-02 00:00:00",
    "2024-02-30 10:00:00",
    "2024-3-1 10:00:00",
    "1969-12-31 23:59:55",
]
MALFORMED_PAYLOADS = [None, "", "null", "[]", "17", '{"ts":', '{"ts":1} x', "timed out"]

# Timestamps near midnight, near the simulated stops and loads, and exactly on time range boundaries.
BASE_TIMESTAMPS = [
    "2024-03-02 00:00:00",
    "2024-03-02 20:00:25",
    "2024-03-04 20:00:20",
    "2024-03-09 00:00:00",
    "2024-03-11 00:00:00",
]
OFFSETS = [0, 0, 0, 0, 0, -1, 1, 5, 6, -5, -6, 10, 900, 901, -900, 1800, 3601, 86400]


class _MessageGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def seconds(self) -> int:
        return millis(
            self.pick(BASE_TIMESTAMPS + BASE_TIMESTAMPS[:1] * 3)
        ) // 1000 + self.pick(OFFSETS)

    def spoil(self, value):
        """Randomly drop fields or replace values with ones of the wrong type."""
        if isinstance(value, list):
            return [
                (
                    self.spoil(element)
                    if self.random.random() > 0.1
                    else self.pick([7, None, []])
                )
                for element in value
            ]
        if not isinstance(value, dict):
            return value
        return {
            name: (
                self.spoil(field)
                if self.random.random() > 0.04
                else self.pick([None, None, {}, [1], "{x", -1])
            )
            for name, field in value.items()
            if self.random.random() > 0.02
        }

    def element(self) -> dict:
        return {
            "item_type": "sku_id",
            "item": self.pick(IDS),
            "pos_id": self.pick(INTEGERS),
        }

    def log(self) -> dict:
        pick = self.pick
        page = {
            "page_id": pick(PAGES),
            "last_page_id": pick([None, "", "login", "home"]),
            "during_time": pick(INTEGERS),
        }
        search_fields = {
            "last_page_id": "search",
            "item_type": "keyword",
            "item": pick(PHRASES),
        }
        page |= (
            search_fields
            if self.random.random() < 0.25
            else {"item_type": "sku_id", "item": pick(IDS)}
        )
        common = {
            "mid": pick(IDS),
            "uid": pick([*IDS, None]),
            "sid": pick(range(12)),
            "is_new": pick(["1", 1, "0", "yes"]),
        }
        common |= {
            name: pick(["a", "b", "", "null"]) for name in ("vc", "ch", "ar", "md")
        }
        optional_sections = {
            "start": {"entry": "icon"},
            "err": {"error_code": pick(IDS), "msg": "first line\n{second}"},
            "displays": [self.element() for _ in range(pick(range(4)))],
            "actions": [
                self.element() | {"action_id": "cart_add", "ts": self.seconds() * 1000}
                for _ in range(pick(range(3)))
            ],
            "net": {"rtt": 1.5},
        }
        sampled_sections = {
            name: section
            for name, section in optional_sections.items()
            if self.random.random() < 0.2
        }
        return {
            "common": common,
            "page": page,
            "ts": self.seconds() * 1000 + pick([0, 0, 1, 999]),
            **sampled_sections,
        }

    def row(self) -> dict:
        pick = self.pick
        id_columns = "sku_id spu_id user_id province_id tm_id category3_id activity_id activity_rule_id coupon_id"
        amount_columns = "price cart_price order_price total_amount"
        amount_columns += (
            " split_total_amount split_activity_amount split_coupon_amount"
        )
        return {
            **{
                name: pick([pick(IDS), pick(range(30))])
                for name in ("id", "order_id", "order_detail_id")
            },
            **{name: pick(IDS) for name in id_columns.split()},
            **{name: pick(AMOUNTS) for name in amount_columns.split()},
            **{
                name: pick(["a", "a", "a", "b", None])
                for name in ("sku_name", "nick_name", "email", "source_type")
            },
            "sku_num": pick(INTEGERS),
            "create_time": pick(DATES),
            "is_ordered": pick([0, "0", 1]),
            "appraise": pick(["1201", 1202, "1203", "1204", "1201 "]),
            "comment_txt": pick(PHRASES),
            "order_status": pick(range(1001, 1006)),
            "payment_status": pick(["1602", 1602, "1601"]),
            "payment_type": pick(["1101", "1103"]),
        }

    def change(self) -> dict:
        order_tables = [
            "order_info",
            "order_detail",
            "order_detail_activity",
            "order_detail_coupon",
        ]
        table = self.pick(
            [
                *order_tables,
                *order_tables[:2],
                "payment_info",
                "cart_info",
                "user_info",
                "sku_info",
                "comment_info",
            ]
        )
        default_type = "update" if table == "payment_info" else "insert"
        op_type = self.pick(
            [default_type] * 5
            + ["update", "update", "delete", "bootstrap-insert", "bootstrap-start"]
        )
        old = {"sku_num": self.pick(INTEGERS), "payment_status": "1601"}
        return change(
            table,
            op_type,
            self.seconds(),
            old,
            self.pick(["shop"] * 9 + ["shop_test"]),
            **self.row(),
        )

    def reversal(self) -> dict:
        refund = {
            "refund_num": self.pick(INTEGERS),
            "refund_amount": self.pick(AMOUNTS),
        }
        row = self.row() | refund | {"order_status": 1003}
        table, op_type = self.pick(
            [("order_info", "update"), ("order_refund_info", "insert")]
        )
        return change(table, op_type, self.seconds(), {"order_status": "1001"}, **row)

    def line(self) -> dict | None:
        return (
            self.row() | {"ts": self.seconds()} if self.random.random() > 0.15 else None
        )

    def messages(self, count: int, record_factory) -> list[dict]:
        messages = []
        for seq in range(0, 2 * count, 2):
            rand = self.random.random()
            if rand < 0.1 and messages:
                message = self.pick(messages)
            elif rand < 0.13:
                message = {"msg_key": "1", "payload": self.pick(MALFORMED_PAYLOADS)}
            else:
                record = record_factory()
                text = record and json.dumps(
                    self.spoil(record),
                    ensure_ascii=rand < 0.5,
                    indent=self.pick([None, 1]),
                )
                should_escape = text and rand > 0.95
                message = {
                    "msg_key": str(self.pick(range(count // 3))),
                    "payload": text.replace("o", "\\u006f") if should_escape else text,
                }
            messages.append(
                message
                | {
                    "seq": seq,
                    "arrived_at": datetime.fromtimestamp(
                        self.seconds() + self.pick([0, 30]), UTC
                    ),
                }
            )
        self.random.shuffle(messages)
        return messages


def populate_inputs(folder: InputFolder, seed: int = 0) -> InputFolder:
    generator = _MessageGenerator(seed)
    folder.add("topic_log", generator.messages(1200, generator.log))
    folder.add("topic_db", generator.messages(2500, generator.change))
    folder.add("order_line_log", generator.messages(600, generator.line))
    _add_rules(folder)
    reversals = _MessageGenerator(seed + 1)
    folder.add(
        "topic_db",
        [
            row | {"seq": 13 * row["seq"] + 1}
            for row in reversals.messages(200, reversals.reversal)
        ],
    )

    known_ids = ["1", "2", "3", "10", ""]

    def pick_foreign_key() -> str | None:
        return generator.pick([*known_ids, "missing", None])

    folder.add(
        "dim_sku_info",
        [
            {
                "id": key,
                "sku_name": "s",
                "spu_id": pick_foreign_key(),
                "tm_id": pick_foreign_key(),
                "category3_id": pick_foreign_key(),
                "price": Decimal(9),
            }
            for key in known_ids
        ],
    )
    folder.add(
        "dim_base_category",
        [
            {
                "id": key,
                "category_level": level,
                "category_name": generator.pick(["c", None]),
                "parent_id": pick_foreign_key(),
            }
            for key in known_ids
            for level in (1, 2, 3)
        ],
    )
    for table, column in (
        ("spu_info", "spu_name"),
        ("base_trademark", "tm_name"),
        ("base_province", "province_name"),
    ):
        folder.add(
            f"dim_{table}",
            [{"id": key, column: generator.pick(["same", None])} for key in known_ids],
        )
    folder.add(
        "dim_base_dic",
        [
            {"dic_code": "1201", "dic_name": "good"},
            {"dic_code": "1202"},
            {"dic_code": "1101", "dic_name": "card"},
        ],
    )
    folder.add("keyword_dict", [{"word": word, "word_list": "main"} for word in WORDS])
    return folder


def _add_rules(folder: InputFolder) -> None:
    """Add rule feed events, keyed by ``seq``. Snapshots arrive late, and even ``seq`` values tie with a CDC event."""

    def fact_rule(op, table, source_type, sink, columns):
        return rule_event(
            op,
            source_table=table,
            source_type=source_type,
            sink_table=sink,
            sink_columns=columns,
        )

    feeds = {
        "dim_rule_feed": {
            100: dimension_rule("u", "user_info", "id,nick_name, email"),
            501: dimension_rule("r", "user_info", "id,email"),
            503: dimension_rule("r", "sku_info", "id,sku_name"),
            505: dimension_rule("r", "sku_info", "id,price,sku_name"),
            900: dimension_rule("c", "cart_info", "id,sku_num"),
            1000: dimension_rule(None, "comment_info", "appraise"),
            1500: rule_event(
                "c",
                source_table="order_info",
                sink_table="../a b/é",
                sink_columns="id",
                sink_row_key="id",
            ),
            1800: rule_event(
                "c",
                source_table="order_detail",
                sink_table="dim_cart_info",
                sink_columns="id",
                sink_row_key="id",
            ),
            2000: dimension_rule("d", "cart_info", "id,sku_num"),
            2500: dimension_rule("c", "payment_info", "id"),
            3000: dimension_rule("c", "cart_info", "id,cart_price"),
            3501: rule_event("d", source_table="sku_info"),
            3600: dimension_rule(
                "u", "sku_info", "id,sku_name,spu_id,tm_id,category3_id"
            ),
            4000: dimension_rule("c", "cart_info", "id,user_id"),
            4500: dimension_rule("d", "payment_info", "id"),
        },
        "dwd_rule_feed": {
            701: fact_rule(
                "r", "user_info", "insert", "dwd_user_register", "id,create_time"
            ),
            800: fact_rule("c", "cart_info", "delete", "", "id, sku_id,cart_price"),
            1200: fact_rule(
                "c", "sku_info", "update", "dwd_user_register", "id,create_time"
            ),
            2200: fact_rule("u", "cart_info", "delete", "removals", "unknown"),
            3200: fact_rule("d", "sku_info", "update", "dwd_user_register", "id"),
        },
    }
    arrived_at = datetime(2024, 3, 1, tzinfo=UTC)
    for feed, events in feeds.items():
        folder.add(
            feed,
            [
                {"seq": seq, "arrived_at": arrived_at, "payload": json.dumps(event)}
                for seq, event in events.items()
            ],
        )
