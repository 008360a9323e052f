"""Generate a small marketplace dataset consisting mostly of edge cases.

All data, including the corrupt values, is synthetic. Values are sampled from short lists so that
ties, boundary values, nulls and duplicate keys all occur frequently.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from cartlake import entities
from cartlake.entities import ENTITIES, Entity
from tests.support import make_landing_file, make_bronze_row, write_extract

RUN_DATES = ["2017-11-01", "2017-12-01", "2018-01-01", "2018-06-01", "2018-07-01"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "02/10/2017 10:56",
    "0000-00-00 00:00:00",
    "2017-02-30 10:00:00",
]
BOUNDARY_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "2015-12-31 23:59:59",
    "2016-01-01",
    "2016-12-31 23:59:59",
    "2017-01-01",
]
BOUNDARY_TIMESTAMPS += [
    "2018-06-30 23:59:59",
    "2018-07-01",
    "2025-12-31T23:59:59",
    "2026-01-01",
    "2018-04-02",
]
AMOUNTS = [
    "10.00",
    "10.01",
    "0.10",
    "0.20",
    "500.00",
    "500.01",
    "1234.50",
    " 19.90 ",
    "0.00",
    "-10.00",
] * 3
AMOUNTS += [None, "", "n/a", "12,90", "$ 12.90"]
INVALID_INTEGERS = [None, "", "n/a", "3.7", "99999999999"]
PRODUCT_DIMENSIONS = ["0", "1", " 30 ", "2000", "2147483647", *INVALID_INTEGERS]
STATUSES = ["delivered"] * 6 + [
    "canceled",
    "shipped",
    "created",
    "Delivered",
    "delivered ",
    None,
]
STATES = ["XL", "XL", "VK", "xl", "XL ", None]
CITIES = [
    "são luz",
    "sa\u0303o luz",
    " SÃO  LUZ",
    "sao luz",
    "sao-luz",
    "d'or",
    "",
    " ",
    None,
]
CATEGORIES = (
    [f"kind_{letter}" for letter in "abcdefghijk"]
    + ["kind_a"] * 8
    + ["Kind_a", "unknown", None, None]
)
ZIPS = ["01037", "1037", "01038", "20000", "20001", "99999"]
MESSAGES = [
    None,
    "",
    "a",
    "\U0001f4e6",
    "  ",
    "Bom, bom!",
    'disse "ruim"\nmesmo',
    "ótimo 10",
    "o\u0301timo\r\nBOM",
]
MESSAGES += ["ruim\\", "atraso,ruim"]


def _make_ids(prefix: str, count: int) -> list[str | None]:
    return [f"{prefix}{i}" for i in range(count)] + [None] * (1 + count // 25)


def _random_timestamp(rng: random.Random, offset_days: int = 0) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS)
    timestamp = datetime(2017, 12, 24) + timedelta(
        days=offset_days + rng.randrange(12), hours=rng.choice([0, 0, 9, 23])
    )
    return rng.choice([str(timestamp), timestamp.isoformat(), f" {timestamp} "])


def _build_row_generators(
    rng: random.Random,
) -> dict[Entity, tuple[int, Callable[[], list]]]:
    """Map each entity to its row count and a function that generates the values for one row."""
    choice = rng.choice
    order_ids = _make_ids("o", 130)
    customer_ids = _make_ids("c", 70)
    product_ids = _make_ids("p", 45)
    seller_ids = _make_ids("s", 9)
    zips = [*ZIPS, "77777", None]
    return {
        entities.ORDERS: (
            330,
            lambda: [
                choice(order_ids),
                choice(customer_ids),
                choice(STATUSES),
                *(_random_timestamp(rng, days) for days in (0, 2, 4, 7, 7)),
            ],
        ),
        entities.ORDER_ITEMS: (
            700,
            lambda: [
                choice(order_ids),
                choice(["1", "2", "3", "10", "01", None]),
                choice(product_ids),
                choice(seller_ids),
            ]
            + [_random_timestamp(rng, 4), choice(AMOUNTS), choice(AMOUNTS)],
        ),
        entities.ORDER_PAYMENTS: (
            300,
            lambda: [
                choice(order_ids),
                choice(["1", "2", "10", None]),
                choice(["wallet", "voucher", "Wallet", None]),
            ]
            + [
                choice(["0", "1", "2", " 12 ", *INVALID_INTEGERS]),
                choice([*AMOUNTS, "0.30", "20.01"]),
            ],
        ),
        entities.ORDER_REVIEWS: (
            260,
            lambda: [
                choice(_make_ids("r", 110)),
                choice(order_ids),
                choice([*"0123451234512345", "10", *INVALID_INTEGERS]),
            ]
            + [
                choice(MESSAGES),
                choice(MESSAGES),
                _random_timestamp(rng),
                _random_timestamp(rng),
            ],
        ),
        entities.CUSTOMERS: (
            150,
            lambda: [
                choice(customer_ids),
                choice(_make_ids("b", 30)),
                choice(zips),
                choice(CITIES),
                choice(STATES),
            ],
        ),
        entities.SELLERS: (
            25,
            lambda: [
                choice([*seller_ids, "idle"]),
                choice(zips),
                choice(CITIES),
                choice(STATES),
            ],
        ),
        entities.PRODUCTS: (
            110,
            lambda: [
                choice(product_ids),
                choice(CATEGORIES),
                choice(PRODUCT_DIMENSIONS),
                choice(PRODUCT_DIMENSIONS),
                choice(PRODUCT_DIMENSIONS),
            ]
            + [
                choice(["0", "1999", "2000", "9999", "10000", "-5", *INVALID_INTEGERS]),
                choice(PRODUCT_DIMENSIONS),
                choice(PRODUCT_DIMENSIONS),
                choice(PRODUCT_DIMENSIONS),
            ],
        ),
        entities.GEOLOCATION: (
            90,
            lambda: [
                choice([*ZIPS, None]),
                choice(
                    [
                        "-23.5",
                        "-23.50",
                        " -23.6 ",
                        "-23.9",
                        "-24.3",
                        "95.0",
                        "-23,5",
                        None,
                    ]
                ),
            ]
            + [
                choice(["-46.6", "-46.7", "-46.2", "-47.5", "181", "n/a", ""]),
                choice(CITIES),
                choice(STATES),
            ],
        ),
        entities.CATEGORY_TRANSLATION: (
            20,
            lambda: [choice(CATEGORIES), choice(["lamps", "rugs", "kind_b", None])],
        ),
    }


def _generate_bronze_rows(
    rng: random.Random, entity: Entity, count: int, generate_row: Callable[[], list]
) -> list[dict]:
    rows, row_by_key_and_load = [], {}
    for i in range(count):
        run_date = rng.choice(RUN_DATES)
        # Simulate late reloads of some runs, including a future timestamp caused by clock skew.
        ingested_at = rng.choice(
            [
                f"{run_date} 03:00",
                f"{run_date} 05:00",
                "2018-09-09 09:00",
                "2099-01-01 00:00",
            ]
        )
        row = make_bronze_row(
            run_date,
            ingested_at,
            **dict(zip(entity.columns, generate_row())),
            source_file=f"landing/{run_date}/{entity.name}.csv",
        )
        key = (
            i
            if entity is entities.GEOLOCATION
            else [row[name] for name in entity.keys + entity.tie_breakers]
        )
        rows += [
            row_by_key_and_load.setdefault(str((key, run_date, ingested_at)), row)
        ] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_csv(
    rng: random.Random, entity: Entity, generate_row: Callable[[], list], count: int
) -> str:
    header = rng.sample(
        [*entity.columns, "note"], len(entity.columns) + rng.choice([0, 1, 1])
    )
    rows = (dict(zip(entity.columns, generate_row()), note="x") for _ in range(count))
    records = {
        tuple(row[key] for key in entity.keys): [row[name] for name in header]
        for row in rows
    }
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow([rng.choice([name, f" {name.upper()} "]) for name in header])
    for record in records.values():
        writer.writerow(rng.choice([record] * 5 + [record[:-1], [*record, "surplus"]]))
        writer.writerows([[]] * rng.choice([0, 0, 1]))
    return rng.choice(["", "\ufeff"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def write(folder: Path, seed: int = 1) -> str:
    """Write the extract into `folder`."""
    rng = random.Random(seed)
    generators = _build_row_generators(rng)
    bronze = {
        entity: _generate_bronze_rows(rng, entity, *spec)
        for entity, spec in generators.items()
    }
    landing = [
        make_landing_file(
            entity.name,
            _generate_csv(
                rng, entity, generators[entity][1], rng.choice([0, 20, 20, 40])
            ),
            run_date,
        )
        for run_date in ("2018-07-01", "2018-08-01", "2018-09-01")
        for entity in ENTITIES
        if (run_date, entity) != ("2018-09-01", entities.SELLERS)
    ]
    landing += [
        make_landing_file("coupons", "code,value\nA,1\n", run_date)
        for run_date in ("2018-08-01", "2018-10-01")
    ]

    manifest = []
    for file in landing[:12]:
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            modified_at = datetime(1970, 1, 1) + timedelta(
                milliseconds=file["file_mod_time_ms"] + rng.choice([0, 0, 1])
            )
            entry = {
                "file_size": file["file_size"] + rng.choice([0, 0, 1]),
                "file_mod_time": modified_at,
            }
            manifest.append({**file, **entry, "ingested_at": modified_at})
    return write_extract(folder, bronze, landing, manifest)
