"""Small input tables covering edge cases. All data, including the corrupted payloads, is synthetic.

Each value is sampled from a pool of edge cases. Only keys are always valid: they are never null, and rows with the
same key are exact duplicates.
"""

from __future__ import annotations

import base64
import json
import math
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

ValuePool = Sequence[Any] | Callable[[int], Any]
"""A sequence of values to sample from, or a function that maps a row index to a value."""

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "\tTab\xa0",
    "é",
    "É",
    "z",
    "Z",
    "🎉",
    "￮",
    'a "b", c\\',
    "a\nb",
    "a\r\nb",
    "null",
]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.5,
    0.1,
    7.0,
    9.0,
    10.0,
    11.0,
    40.0,
    66.0,
    12_000.5,
]
PRICES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -1.0,
    0.25,
    50.0,
    50.01,
    60.0,
    80.0,
    100.0,
    199.0,
    201.0,
    500.0,
    1234.5,
]
COUNTS = [None, 0, 1, 2, 3, -1, 2**40]
EMAILS = [
    None,
    "",
    "a@example.org",
    "A@example.org",
    " a@example.org",
    "b@c@example.org",
    "no-at",
    "é" * 251,
]
VISITORS = ["", "kiosk", "kiosk", "kiosk", "Kiosk", "v1", "v2", "é", "🎉", "￮"]
EVENT_NAMES = [
    None,
    "",
    "basket_add",
    "basket_add",
    "purchase",
    "purchase",
    "Purchase",
    "payment",
    "help",
    "search",
]
ITEM_IDS = [None, "T_DOME_4", "T_DOME_4", "t_dome_4", "L_CAMP", "GONE"]
BOARD_DATES = [
    None,
    "",
    "30/06/2026",
    "1/7/2026",
    "29/2/2026",
    "29/02/2028",
    "2026-06-30",
    " 1/7/2026",
    "1/7/26",
]
NAMES = [
    *TEXTS,
    "o'neil-SMITH,  ann m",
    "\xa0LAST ,\tÉmile, jr ",
    "nocomma",
    ",",
    "a,",
    "b2b MGMNT mgmnt  lead",
]
TITLES = [*NAMES, "Senior PRESS Officer IV", " senior media\n", "SENIOR"]
ONBOARD_DATES = [
    *[
        None,
        "",
        "1/2/68",
        "12/31/69",
        "2/29/2023",
        "02/29/2024",
        "4/1/2020",
        "13/1/2020",
        "1/2/020",
        "1/2/2020\n",
    ],
    *[
        "2020-01-31",
        "2020-1-31",
        "1969-12-31 23:59:59",
        "2020-10-01 25:00:00",
        "2020-07-01T10:00:00",
        "١/٢/٢٠٢٠",
    ],
]
CLOCK_TIMES = [
    None,
    "",
    "12:00 AM",
    "12:00 PM",
    "12:01 PM",
    "8:29 AM",
    "08:30 AM",
    "13:00 PM",
    "0:30 AM",
    "9:05AM",
]
AMOUNTS = [
    None,
    "",
    "£",
    "£1.50",
    " £ 1.5 ",
    "£-3",
    "1£2",
    "£1,000",
    "1e3",
    ".5",
    "5.",
    "\t5",
    "NaN",
    "99\n",
    "£99",
]
HTML_FRAGMENTS = [
    *[
        "<p>",
        "</P>",
        "<li class='sql'>",
        "<!-- r > sql -->",
        "<SCRIPT>if (a<b) sql</script>",
        "<style>r{}</style>",
    ],
    *[
        " ",
        "\n",
        "\xa0",
        "&nbsp;",
        "&amp;",
        "&amp;lt;",
        "&lt;b&gt;",
        "&#233;",
        "&#x1F389;",
        " < ",
        "&",
        "_",
        "1",
    ],
    *[
        "SQL",
        "t-sql",
        "r",
        "R",
        "Power",
        "BI",
        "power\t bi",
        "C++",
        "c++11",
        ".NET",
        "asp.net",
        "CAFÉ",
        "caf&eacute;",
    ],
]
SKILL_TERMS = [
    *[
        ("SQL", "sql"),
        ("SQL", "t-sql"),
        ("Server", "t-sql"),
        ("R", "r"),
        ("Power BI", "power bi"),
        ("C++", "c++"),
    ],
    *[(".NET", ".net"), ("Café", "café"), ("Unused", "never mentioned")],
]
WORDS = [
    "",
    *"the The THE, a #Tag #tag #tag! # #É soccer #Soccer soccerish éa_1 🎉".split(),
]
SPACES = [" ", " ", " ", "  ", "\t", "\n", "\xa0", "\r\n"]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{}",
    "<html>",
    '{"text": "soccer", ',
    "{'text': 'soccer'}",
]
TIMESTAMPS_MICROS = [
    int(datetime(*parts, tzinfo=UTC).timestamp()) * 10**6 + offset
    for parts in [
        (1970, 1, 1),
        (2024, 2, 29),
        (2025, 1, 26),
        (2025, 12, 31),
        (2026, 2, 1),
        (2026, 2, 8),
        (2027, 2, 7),
    ]
    for offset in (-1, 0, 3600 * 10**6)
]


def generate_edge_case_tables(
    num_rows: int = 150, seed: int = 0
) -> dict[str, list[dict[str, Any]]]:
    """Generate roughly ``num_rows`` records for each input table."""
    rng = random.Random(seed)

    def make_record(index: int, pools: Mapping[str, ValuePool]) -> dict[str, Any]:
        return {
            name: pool(index) if callable(pool) else rng.choice(pool)
            for name, pool in pools.items()
        }

    def make_table(**pools: ValuePool) -> list[dict[str, Any]]:
        return [make_record(index, pools) for index in range(num_rows)]

    def add_duplicates(records: list[dict]) -> list[dict]:
        return rng.sample(records + records[:20] + records[:1] * 50, len(records) + 70)

    def struct_of(**pools: ValuePool) -> ValuePool:
        return lambda index: make_record(index, pools) if rng.random() < 0.85 else None

    def list_of(make_element: Callable[[int], Any]) -> ValuePool:
        return lambda index: (
            [make_element(index) for _ in range(rng.randrange(4))]
            if rng.random() < 0.9
            else None
        )

    def text_of(tokens: Sequence[str], separators: Sequence[str]) -> ValuePool:
        return lambda _: "".join(
            rng.choice(separators) + rng.choice(tokens)
            for _ in range(rng.randrange(12))
        )[1:]

    def add_edge_cases(
        make_value: Callable[[int], Any], edge_cases: Sequence[Any]
    ) -> ValuePool:
        return lambda index: (
            make_value(index) if rng.random() < 0.8 else rng.choice(edge_cases)
        )

    def json_of(**pools: ValuePool) -> ValuePool:
        def make_json(index: int) -> str:
            fields = {
                name: value
                for name, value in make_record(index, pools).items()
                if value is not None or index % 2
            }
            return json.dumps(fields, ensure_ascii=index % 3 == 0) + rng.choice(
                ["", "", "", "", " \n", " x", "{}"]
            )

        return add_edge_cases(make_json, MALFORMED_JSON)

    def base64_of(make_text: Callable[[int], str | None]) -> ValuePool:
        edge_cases = [
            None,
            "",
            "QQ",
            "QQ==\n",
            "Q Q=",
            "=QQQ",
            "-_-_",
            "/w==",
            "7aCAQe+/vfCfjg==",
            "fjB+Mf8=",
        ]
        return add_edge_cases(
            lambda index: base64.b64encode((make_text(index) or "").encode()).decode(),
            edge_cases,
        )

    def make_bigint_id(index: int) -> int:
        return index - 5 if index < num_rows // 2 else 2**53 + index

    item_pool = struct_of(
        coupon=[None, "", "SAVE"],
        item_id=ITEM_IDS,
        item_revenue_in_usd=NUMBERS,
        quantity=COUNTS,
    )
    event_pools = {
        "user_id": VISITORS,
        "event_timestamp": TIMESTAMPS_MICROS,
        "event_name": EVENT_NAMES,
        "user_first_touch_timestamp": [None, *TIMESTAMPS_MICROS],
        "device": [None, "phone", "desktop", "tablet", "Phone", "tv"],
        "traffic_source": [None, "", "mail", "Mail"],
        "geo": struct_of(city=TEXTS, state=[None, "AA", "BB"]),
    }
    event_payload_pools = event_pools | {
        "user_id": [*VISITORS, "new", "new", None, 7, ["v1"]],
        "event_timestamp": [*TIMESTAMPS_MICROS, None, "1700000000", 1.5, True],
        "ecommerce": struct_of(purchase_revenue_in_usd=[None, 3, 2.5]),
        "items": list_of(struct_of(item_id=ITEM_IDS, quantity=COUNTS)),
        "extra": [None, {"user_id": "inner"}],
    }
    search_result_pool = struct_of(
        jobId=lambda _: rng.choice(
            [None, make_bigint_id(rng.randrange(num_rows + 20)), make_bigint_id(0)]
        ),
        jobTitle=[
            *TEXTS,
            "REMOTE",
            "remotely",
            "éremote",
            "work from",
            "Home\xa0based",
        ],
        locationName=[None, "home", "WFH", "Leeds"],
        date=BOARD_DATES,
    )
    trade_dates = [
        date(2024, 4, 1) + timedelta(days=offset) for offset in range(40)
    ] + [date(1991, 4, 12), date(2023, 12, 31)]
    price_keys = rng.sample(
        [
            (ticker, day)
            for ticker in ["", "A", "a\n", "🎉", "￮"]
            for day in trade_dates
        ],
        num_rows - 1,
    )
    price_keys.append(("ONE DAY", date(1990, 4, 12)))
    timestamps = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)
        for micros in TIMESTAMPS_MICROS
    ]
    order_dates = [
        None,
        datetime(1968, 12, 31),
        datetime(1969, 1, 1, 5),
        datetime(1999, 2, 3),
        datetime(2068, 12, 31),
    ]

    return {
        "web_events": add_duplicates(
            make_table(
                **event_pools,
                ecommerce=struct_of(
                    purchase_revenue_in_usd=NUMBERS, unique_items=COUNTS
                ),
                items=list_of(item_pool),
            )
        ),
        "event_messages": add_duplicates(
            make_table(
                topic=["shop", "Shop"],
                msg_partition=[0, 1],
                msg_offset=make_bigint_id,
                msg_timestamp=[-1, 0, 1_800_000_000_000],
                msg_key=base64_of(str),
                msg_value=base64_of(json_of(**event_payload_pools)),
            )
        ),
        "shop_users": add_duplicates(
            make_table(
                user_id=add_edge_cases(lambda index: f"v{index // 3}", VISITORS[:5]),
                user_first_touch_timestamp=COUNTS,
                email=[None, "", "a@example.org", "no-at"],
                updated=timestamps[:3],
                feed=["history", "History", "update"],
            )
        ),
        "shop_orders": add_duplicates(
            make_table(
                order_id=make_bigint_id,
                email=EMAILS,
                transaction_timestamp=TIMESTAMPS_MICROS,
                total_item_quantity=COUNTS,
                purchase_revenue_in_usd=NUMBERS,
                unique_items=[None],
                items=list_of(item_pool),
                batch_date=[
                    date(1969, 12, 31),
                    date(2026, 5, 24),
                    date(2026, 5, 25),
                    date(2026, 6, 1),
                ],
            )
        ),
        "shop_products": [
            {
                "item_id": "T_DOME_4",
                "product_name": ' Dome, "4"\n\\',
                "price": math.nan,
            },
            {"item_id": "L_CAMP", "product_name": "", "price": 1e-7},
        ],
        "job_search_pages": make_table(
            request_id=make_bigint_id,
            search_id=range(num_rows // 3),
            run_date=[date(2026, 6, 29), date(2026, 6, 30)],
            keywords=[""],
            results_to_skip=[0, 0, 100, 2**31 - 1],
            results_to_take=[100],
            http_status=[200, 200, 200, 200, 201, 500],
            body=json_of(
                results=add_edge_cases(
                    list_of(search_result_pool), [{}, "none", [5, {"jobId": 1}, ["x"]]]
                )
            ),
        ),
        "job_details": make_table(
            job_id=make_bigint_id,
            employer_id=COUNTS,
            employer_name=[*TEXTS, "New", "new", "Ñew"],
            job_title=TEXTS,
            location_name=[None, "", "Leeds"],
            yearly_minimum_salary=NUMBERS,
            yearly_maximum_salary=NUMBERS,
            salary_type=TEXTS,
            expiration_date=BOARD_DATES,
            full_time=[None, True, False],
            contract_type=[None, "", "Permanent", "permanent", "Contract", "Contract "],
            job_description=add_edge_cases(text_of(HTML_FRAGMENTS, ["", " "]), TEXTS),
            application_count=COUNTS,
        ),
        "skill_terms": [{"skill": skill, "term": term} for skill, term in SKILL_TERMS],
        "feed_posts": make_table(
            post_id=make_bigint_id,
            posted_at=timestamps[:5],
            payload=json_of(
                text=add_edge_cases(text_of(WORDS, SPACES), [None, 5, ["soccer"]]),
                quoted=[None, {"text": "#q"}],
            ),
            verdict=[None, "ham", "ham", "spam", "Spam"],
        ),
        "daily_prices": add_duplicates(
            make_table(
                ticker=lambda index: price_keys[index][0],
                trade_date=lambda index: price_keys[index][1],
                **dict.fromkeys(
                    ["open_price", "high_price", "low_price", "close_price"], PRICES
                ),
                volume=[None, 0, 0, 5, 2**40],
                adj_close=[None, math.nan],
            )
        ),
        "agency_accounts": make_table(
            account_id=make_bigint_id,
            contact_name=NAMES,
            contact_title=TITLES,
            email=EMAILS,
            company=[*TEXTS, "F", "M", "a  banana"],
            address=TEXTS,
            industry=[
                None,
                "",
                "retail",
                "Retail",
                "finance",
                "legal",
                "media",
                "🎉",
                "￮",
            ],
            plan_tier=[None, "basic", "plus", "premium", "Premium", "n/a"],
            **dict.fromkeys(
                [
                    "age",
                    "total_purchase",
                    "years_active",
                    "num_sites",
                    "yearly_amount_spent",
                ],
                NUMBERS,
            ),
            **dict.fromkeys(
                ["avg_session_length", "time_on_app", "length_of_membership"], NUMBERS
            ),
            time_on_website=[0.1],
            account_manager=[None, 0, 0, 1, 1, 2],
            onboard_date=ONBOARD_DATES,
            last_login_time=CLOCK_TIMES,
            ltv=AMOUNTS,
            churn=[None, 0, 0, 1, 1, 2],
            rowguid=[""],
            modified_date=timestamps,
        ),
        "meal_ratings": make_table(
            rating_id=make_bigint_id,
            diner_id=[-1, 0, 1, 2, 3, 2**53 + 1, 2**53 + 2],
            meal_id=[None, *range(-1, 12), 2**53 + 1, 2**53 + 2],
            rating=[None, math.nan, math.inf, 1.0, 2.5, 4.0, 5.0],
            meal_name=TEXTS,
        ),
        "documents": make_table(
            doc_id=make_bigint_id,
            text=add_edge_cases(text_of(WORDS, [*SPACES, "\v", "\f"]), TEXTS),
        ),
        "customer": make_table(
            c_custkey=make_bigint_id,
            c_nationkey=[None, 0, 1, 2, 3, 9],
            c_acctbal=NUMBERS,
            c_mktsegment=TEXTS,
        ),
        "nation": [
            {"n_nationkey": key, "n_regionkey": region}
            for key, region in enumerate([0, 1, None, 7])
        ],
        "region": [
            {"r_regionkey": key, "r_name": name}
            for key, name in enumerate(["ASIA", "MIDDLE EAST"])
        ],
        "orders": make_table(
            o_orderkey=make_bigint_id,
            o_custkey=COUNTS,
            o_totalprice=NUMBERS,
            o_orderdate=order_dates,
        ),
        "lineitem": make_table(l_orderkey=range(num_rows // 2), l_shipdate=order_dates),
    }
