"""Small synthetic test feeds, sampled from low-cardinality value sets to force duplicates and key collisions."""

import json
import random
from collections.abc import Callable, Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import night

CUSTOMER_NAMES = [
    None,
    "",
    "Al",
    "Mira Holt",
    "MIRA HOLT ",
    "Mira Hold",
    "Mira Hol",
    'Jo "Q", Jr\\',
    "A||",
    "Ζωή\nΛ",
    "😀é😀😀😀",
]
CITIES = [
    None,
    "",
    " ",
    "Elmby",
    "Elmby",
    " elmby",
    "Oakport",
    "Oakport\t",
    "||Oakport",
    "Åhus ",
]
PRODUCT_IDS = [
    None,
    "",
    "TV-1",
    "TV-1",
    "tv-1",
    " TV-1 ",
    "PC-2",
    "PC-2",
    "HP-3",
    "CAM-4",
    "KB-5",
]
ORDER_DATES = [
    None,
    "pending",
    "2025-02-30T10:00:00Z",
    "1970-01-01T00:00:00.000Z",
    "2025-01-31T23:30:00.000Z",
    "2025-02-01T01:30:00+02:00",
    "2025-03-09T02:30:00Z",
    "2025-03-12T08:00:00.250Z",
    "2025-06-30T02:00:00Z",
    "2025-11-02T08:30:00Z",
    "2035-05-05T05:05:05.000Z",
]
DELETION_REASONS = [None, "", "closed", "erasure", " ERASURE ", "erasure\t"]
INITIAL_LOAD_DAY_OFFSETS = [-3, -2, -1]
INCREMENTAL_LOAD_DAY_OFFSETS = [-1, 1, 2, 31, 60, 180, 181, 340, 370, 380]

_TIMESTAMP_TYPE = pa.timestamp("us")
_COLUMN_TYPES = {
    **dict.fromkeys(["order_id", "customer_id", "arrival_no", "line_no"], pa.int64()),
    **dict.fromkeys(
        ["loaded_at", "changed_at", "deleted_at", "start_date", "end_date"],
        _TIMESTAMP_TYPE,
    ),
    "price": pa.float64(),
    "is_current": pa.bool_(),
    "enrolled_on": pa.date32(),
    "items": pa.list_(
        pa.struct([("product_id", pa.string()), ("quantity", pa.int64())])
    ),
}


def generate_edge_case_feeds(seed: int = 1) -> dict[str, pa.Table]:
    """Return all feeds keyed by name. The data is skewed: customer 1 accounts for about a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_customer_id(max_id: int) -> int | None:
        return 1 if rng.random() < 1 / 3 else choice([None, *range(2, max_id + 1)])

    def random_customer(max_id: int) -> dict:
        return {
            "customer_id": random_customer_id(max_id),
            "customer_name": choice(CUSTOMER_NAMES),
            "city": choice(CITIES),
        }

    def random_product(*new_ids: str) -> dict:
        return {
            "product_id": choice([*PRODUCT_IDS, *new_ids]),
            "product_name": choice([None, "Vexo Screen", "Vexo Laptop", "Lumo Laptop"]),
            "category": choice([None, "Video", "video ", "Computers"]),
            "price": choice([None, 0.0, 10.25, 10.25, 499.5]),
        }

    def random_item() -> dict | None:
        item = {
            "product_id": choice([*PRODUCT_IDS, "NEW-6", "NONE-7"]),
            "quantity": choice([None, -1, 0, 1, 1, 2, 40]),
        }
        return None if rng.random() < 0.05 else item

    order_headers = [
        {
            "order_id": choice([None, *range(1, 50)]),
            "customer_id": random_customer_id(20),
            "order_date": choice(ORDER_DATES),
        }
        for _ in range(90)
    ]

    def random_order() -> dict:
        return {
            **choice(order_headers),
            "items": (
                None
                if rng.random() < 0.08
                else [random_item() for _ in range(rng.randrange(6))]
            ),
        }

    def random_timestamp():
        return choice(
            [
                None,
                *(
                    night(day) - timedelta(hours=hours)
                    for day in INCREMENTAL_LOAD_DAY_OFFSETS
                    for hours in (0, 2)
                ),
            ]
        )

    def generate_feed_rows(
        num_rows: int, day_offsets: list[int], make_record: Callable[[], dict]
    ) -> list[dict]:
        load_days = sorted(rng.choices(day_offsets, k=num_rows))
        rows = [
            {**make_record(), "arrival_no": 3 * i, "loaded_at": night(day)}
            for i, day in enumerate(load_days)
        ]
        rows += rng.choices(rows, k=num_rows // 10)
        return rng.sample(rows, len(rows))

    json_lines = [
        *(json.dumps(random_order()) for _ in range(20)),
        "",
        "[1]",
        '{"cut": ',
        '{"gift": {"tags": [[1.0], true]}}',
    ]
    feeds = {
        "crm_customers": generate_feed_rows(
            45, INITIAL_LOAD_DAY_OFFSETS, lambda: random_customer(12)
        ),
        "crm_customer_updates": generate_feed_rows(
            120,
            INCREMENTAL_LOAD_DAY_OFFSETS,
            lambda: {**random_customer(17), "changed_at": random_timestamp()},
        ),
        "crm_customers_v2": generate_feed_rows(
            15,
            [385],
            lambda: {
                **random_customer(15),
                "email": choice([None, "no-address"]),
                "enrolled_on": night(3).date(),
            },
        ),
        "erp_products": generate_feed_rows(
            30, INITIAL_LOAD_DAY_OFFSETS, random_product
        ),
        "erp_product_updates": generate_feed_rows(
            60, INCREMENTAL_LOAD_DAY_OFFSETS, lambda: random_product("NEW-6")
        ),
        "shop_orders": generate_feed_rows(
            220, INCREMENTAL_LOAD_DAY_OFFSETS, random_order
        ),
        "legacy_customer_history": [
            {
                **random_customer(14),
                "is_current": choice([None, True, False]),
                "start_date": random_timestamp(),
                "end_date": random_timestamp(),
            }
            for _ in range(80)
        ],
        "shop_json_lines": [
            {
                "file_name": f"orders_{line_no % 2}.json",
                "line_no": line_no,
                "line_text": line,
            }
            for line_no, line in enumerate(json_lines, start=1)
        ],
        "crm_customer_deletions": generate_feed_rows(
            25,
            INCREMENTAL_LOAD_DAY_OFFSETS,
            lambda: {
                "customer_id": random_customer_id(19),
                "reason": choice(DELETION_REASONS),
                "deleted_at": random_timestamp(),
            },
        ),
    }
    return {name: _to_arrow_table(rows) for name, rows in feeds.items()}


def write_feeds(output_dir: Path, feeds: Mapping[str, pa.Table], part: int = 0) -> str:
    """Add one Parquet file per feed under `output_dir`, renaming it into place so streams never read a partial file."""
    for name, table in feeds.items():
        temp_path = output_dir / f"{name}.parquet" / "_arriving"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{part}.parquet"))
    return str(output_dir)


def _to_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _COLUMN_TYPES.get(name, pa.string())) for name in rows[0]]),
    )
