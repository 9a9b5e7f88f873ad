"""Small edge-case tables with many nulls, ties, duplicates, boundary values and hot keys.

All names, addresses, messages and malformed JSON strings are synthetic test data.
"""

import json
import random

from tests.support import at, write_tables

DATES = (
    [
        "2025-06-30",
        "2025-06-23",
        "2025-06-22",
        "2025-06-03",
        "2025-06-02",
        "2025-05-31",
        "2025-05-30",
        "2025-04-01",
    ]
    * 3
    + [
        "2025-03-31",
        "2025-03-01",
        "2025-02-28",
        "2024-12-31",
        "2024-02-29",
        "2025-07-01",
        "1970-01-01",
        "1500-01-01",
    ]
    + [
        "2025-02-29",
        "2025-6-3",
        " 2025-06-03",
        "2025-06-03\n",
        "2025-06-03T00:00:00",
        "0000-00-00",
        "",
        None,
    ]
)
LATE_MARKS = [
    None,
    "null",
    "false",
    "0",
    "-0.0",
    "0e0",
    '""',
    "[ ]",
    "{\n}",
    " false ",
    "true",
    "2",
    '"false"',
    "[0]",
]
LABELS = [
    "Élan Post",
    "élan post",
    " Élan  Post ",
    "Swift",
    "SWIFT",
    "Swift\t",
    "",
    " ",
    None,
]
STATUSES = ["delivered", "delivered", "Delivered", "delivered ", "lost", None]
PRICES = ["10.00", "10.00", "20.00", "0.10", "0.00", "-5.00", "999999999999.99", None]
QUANTITIES = [1, 1, 1, 2, 2, 0, -1, 10**9, None]
FUNCTIONS = ["build_shop_report", "build_shop_report", "tidy", "Tidy", ""]


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    return write_tables(
        folder,
        **_generate_shop_tables(rng),
        feed_files=_generate_feed_files(rng),
        job_runs=_generate_runs(rng),
        run_readings=_generate_readings(rng),
        run_log_lines=_assign_seq_and_shuffle(rng, _generate_log_lines(rng)),
    )


def _random_skewed_key(rng, count, prefix=None):
    """Return one of ``count`` keys, or occasionally None. About a third of calls return the first key."""
    key_index = 0 if rng.random() < 0.34 else rng.randrange(count)
    return (
        None
        if rng.random() < 0.03
        else key_index if prefix is None else f"{prefix}{key_index}"
    )


def _assign_seq_and_shuffle(rng, rows):
    """Assign increasing sequence numbers, which have gaps and may be negative, then shuffle the rows."""
    rows_with_seq = [
        (seq, *row)
        for seq, row in zip(sorted(rng.sample(range(-500, 90_000), len(rows))), rows)
    ]
    return rng.sample(rows_with_seq, len(rows_with_seq))


def _with_duplicates(rng, rows):
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 2]))]


def _generate_shop_tables(rng):
    choice = rng.choice
    addresses = [
        "1 Way, Town, XB 01234",
        "2 Way, QA 99999",
        "2 Way, QA 99999\n",
        "3 way, xb 01234",
        "XB 01234",
        None,
    ]
    customers = [
        (
            _random_skewed_key(rng, 150, choice("ccccé")),
            choice(["Ana", 'Bo "B"', "", None]),
            choice(
                [
                    f"{rng.randrange(70)}@Mail.test",
                    f" {rng.randrange(70)}@mail.test ",
                    "n/a",
                    None,
                ]
            ),
            choice(addresses),
            choice(
                [
                    f"+1 555-01{rng.randrange(70):02}",
                    f"155501{rng.randrange(70):02}",
                    "123456",
                    None,
                ]
            ),
        )
        for _ in range(300)
    ]
    products = [
        (
            _random_skewed_key(rng, 30),
            choice(["Lamp", "Boot", None]),
            choice(LABELS),
            choice(PRICES),
            choice([-3, 0, 7, None]),
        )
        for _ in range(400)
    ]
    orders = [
        (
            _random_skewed_key(rng, 2500, "o"),
            _random_skewed_key(rng, 150, "c"),
            _random_skewed_key(rng, 45),
            choice(QUANTITIES),
            choice(DATES),
        )
        for _ in range(4500)
    ]
    shipments = [
        (
            _random_skewed_key(rng, 1500, "s"),
            _random_skewed_key(rng, 2500, "o"),
            choice(LABELS),
            _random_skewed_key(rng, 900, "t"),
            choice(STATUSES),
            choice([*LATE_MARKS, "not json", ""]),
        )
        for _ in range(2000)
    ]
    returns = [
        (
            _random_skewed_key(rng, 2000, "r"),
            _random_skewed_key(rng, 2500, "o"),
            _random_skewed_key(rng, 45),
            choice(LABELS),
            choice(PRICES),
        )
        for _ in range(3500)
    ]
    tables = dict(
        customers=customers,
        products=products,
        orders=orders,
        shipments=shipments,
        returns=returns,
    )
    return {
        f"shop_{kind}": _assign_seq_and_shuffle(rng, _with_duplicates(rng, rows))
        for kind, rows in tables.items()
    }


def _generate_feed_files(rng):
    choice = rng.choice

    def maybe_corrupt(record):
        field = choice(list(record))
        edge_case_values = [None, "1", 1, 2.5, True, [], {"a": 1}]
        corrupt_records = [
            {**record, field: choice(edge_case_values)},
            {**record, field.title(): choice(edge_case_values)},
            {},
        ]
        return choice(corrupt_records) if rng.random() < 0.02 else record

    def generate_records(kind):
        customer_ids = ["a", "A", "é", 7, "7", "x", "y"]
        product_ids = [1, 2, 3, 4, 5, 6, "1"]
        prices = [0.1, 0.3, 2.345, 1]
        record_indices = range(choice([0, 3, 14]))
        return {
            "customers": [
                {"id": key, "name": choice(["Ana", "Bo", None])}
                for key in customer_ids + ["a"]
            ],
            "products": [
                {"id": key, "name": choice("PQ"), "price": choice(prices)}
                for key in product_ids * 2
            ],
            "orders": [
                {
                    "id": "o",
                    "customer_id": choice(customer_ids),
                    "product_id": choice(product_ids),
                    "quantity": choice([1, 3, 0, -1, 0.5]),
                    "date": choice(DATES),
                }
                for _ in record_indices
            ],
            "shipments": [
                {
                    "carrier": choice([*LABELS, 5, "5"]),
                    "status": choice(STATUSES),
                    "late": json.loads(choice(LATE_MARKS[1:])),
                }
                for _ in record_indices
            ],
        }.get(
            kind,
            [
                {"reason": choice(LABELS), "refund": choice([0.1, 0.2, -4, 0])}
                for _ in record_indices
            ],
        )

    def generate_body(kind):
        text = json.dumps(
            [maybe_corrupt(record) for record in generate_records(kind)],
            indent=choice([None, 2]),
            ensure_ascii=choice([True, False]),
        )
        malformed_bodies = [
            None,
            "",
            text[:-2],
            text + text,
            text + "]",
            f"{text},[]",
            "{}",
            "[1]",
            "[{}, null]",
            "[[]]",
            "null",
        ]
        return (
            choice(malformed_bodies)
            if rng.random() < 0.04
            else choice([text, f" {text}\n"])
        )

    kinds = ["customers", "products", "orders", "shipments", "returns", "Orders"]
    files = [
        (drop_id, kind, at(rng.randrange(6)), generate_body(kind))
        for drop_id in range(80)
        for kind in kinds
        for _ in range(choice([0] + [1] * 25 + [2] * 4))
    ]
    files += [
        (99, "notes", at(0), '[{"twice": 1, "twice": "x", "deep": {"a": 1, "a": 2}}]')
    ]
    return _assign_seq_and_shuffle(rng, rng.sample(files, len(files)))


def _generate_runs(rng):
    errors = [None] * 6 + [
        "",
        "out of memory at 512 MiB",
        "out of memory at 64 MiB\nline 2",
        "\n",
    ]
    runs = []
    for run_id in range(3, 3000):
        start = rng.choice([0, 3600, 600_000]) + rng.choice([0, 0, rng.randrange(7200)])
        duration = rng.choice(
            [
                None,
                0,
                -1.00005,
                0.00025,
                10,
                10,
                20,
                21,
                5000,
                rng.randrange(10**8) / 10**6,
            ]
        )
        end = None if duration is None else at(start + duration)
        runs.append((run_id, rng.choice(FUNCTIONS), at(start), end, rng.choice(errors)))
    return runs


def _generate_readings(rng):
    intervals_micros = [
        0,
        0,
        50_000,
        50_000,
        99_999,
        100_000,
        500_000,
        1_000_000,
    ] * 6 + [5_000_000, 5_000_001, 10_000_000]
    rss_values = [
        0,
        1_000_000,
        1_100_000,
        1_100_001,
        900_000,
        899_999,
        131_072,
        None,
    ] + [1_000_000] * 12
    cpu_values = [0.1, 0.2, 2.675, 0.125, 250.0, None, float("nan"), float("inf")]
    elapsed_by_run, readings = {}, []
    for seq in range(-10, 15_000, 3):
        run_id = 5 + (_random_skewed_key(rng, 60) or 0) if rng.random() < 0.99 else 1
        elapsed_by_run[run_id] = elapsed_by_run.get(run_id, 0) + rng.choice(
            intervals_micros
        )
        delay = rng.choice([0] * 30 + [200_000, 7_000_000])
        readings.append(
            (
                seq,
                run_id,
                at((elapsed_by_run[run_id] - delay) / 10**6),
                rng.choice(cpu_values),
                rng.choice(rss_values),
            )
        )
    readings += rng.sample(readings, 200) + readings[50:51] * 300
    return rng.sample(readings, len(readings))


def _generate_log_lines(rng):
    choice = rng.choice
    lines = []
    for _ in range(4000):
        record = {
            "timestamp": f"2025-03-{choice([1, 2, 8, 9, 10, 20]):02}T{choice(['00:00:00', '02:30:00.000001', '23:59:59'])}",
            "function": choice(FUNCTIONS),
            "duration_sec": choice([0, 1.5, 2, rng.randrange(9999) / 100]),
            **{
                field: choice([1, 2.5])
                for field in ("cpu_avg", "cpu_max", "memory_avg", "memory_max")
            },
            "sample_count": 3,
            "status": choice(
                [
                    "success",
                    "success",
                    "success",
                    "failed: ",
                    "failed: no 7",
                    "failed",
                    "Success",
                ]
            ),
        }
        if rng.random() < 0.1:
            edge_case_values = [
                None,
                "1",
                1.5,
                True,
                "2025-02-29T00:00:00",
                "2025-03-01T24:00:00",
                "2025-03-01T00:00:00.5",
            ]
            record[choice(list(record))] = choice(edge_case_values)
        text = json.dumps(record)
        edge_case_lines = [
            "",
            text[:-1],
            text + text,
            f"[{text}]",
            f"{text},{text}",
            text.replace('"', "'"),
            f" {text} ",
        ]
        lines.append(
            choice(edge_case_lines + lines[-900:-893]) if rng.random() < 0.1 else text
        )
    return [(line,) for line in lines]
