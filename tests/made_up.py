"""Source tables for tests. All names, phone numbers and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from orderloom.plans.tables import (
    CATEGORIES,
    CHANGE_LOGS,
    CUSTOMERS,
    EMPLOYEES,
    LINES,
    ORDERS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)

DEFAULT_RECORDED_AT = datetime(2016, 6, 1)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "   ",
        "Peru",
        "Peru",
        "Peru ",
        " Peru",
        "PERU",
        "Per\u00fa",
        "Peru\u0301",
    ),
    *(
        'O\'Neil "Jr"',
        "two\nlines",
        "\U0001f33f" * 10,
        "\uffee",
        "ten  chars" + " " * 40,
    ),
]
OVERLENGTH_TEXTS = ["x" * 41, "fifteen letters\t", "note " * 400]

# Timestamps at, and one microsecond before, the cutoff and batch boundaries.
BOUNDARY_TIMESTAMPS = [
    datetime(year, month, 1) - timedelta(microseconds=offset)
    for year, month in (
        (2016, 5),
        (2017, 1),
        (2017, 5),
        (2017, 7),
        (2017, 10),
        (2017, 12),
    )
    for offset in (0, 1)
]


def make_order(
    orderid,
    orderdate,
    custid=10,
    empid=100,
    shipperid=1,
    country="UK",
    recorded=DEFAULT_RECORDED_AT,
):
    return (
        orderid,
        custid,
        empid,
        orderdate and datetime.fromisoformat(orderdate),
        shipperid,
        country,
        recorded,
    )


def make_line(
    orderid, productid, price, qty=1, discount="0", recorded=DEFAULT_RECORDED_AT
):
    return (
        orderid,
        productid,
        price and Decimal(price),
        qty,
        Decimal(discount),
        recorded,
    )


def make_shop_tables() -> dict[str, list[tuple]]:
    """Build shop tables small enough to verify every result by hand."""
    return {
        ORDERS: [
            make_order(1, "2016-04-30 23:59:59.999999"),  # just before the cutoff
            make_order(
                2, "2016-05-01"
            ),  # at the cutoff; two products tie; the total ends in .5
            make_order(
                3, "2016-05-02 13:30", custid=11, country="Peru"
            ),  # a duplicate line breaks the tie
            make_order(4, "2016-05-03"),  # no lines
            make_order(
                5, "2016-05-04", custid=99, empid=999, shipperid=9, country="Japan"
            ),  # unmatched foreign keys
            make_order(
                6, "2016-05-05", custid=11, country="Peru"
            ),  # no price, category or supplier
            make_order(7, "2016-05-06", custid=None),
            make_order(8, None),
        ],
        LINES: [
            *(
                make_line(1, 3, "10"),
                make_line(2, 9, "10", 2, "0.1"),
                make_line(2, 3, "4.5"),
            ),
            *(
                make_line(3, 9, "1"),
                make_line(3, 9, "1"),
                make_line(3, 3, "2", 50, "0.25"),
            ),
            *(
                make_line(5, 77, "3.2"),
                make_line(6, 5, None),
                make_line(7, 3, "-8.5"),
                make_line(8, 3, "1"),
            ),
            *(make_line(None, 3, "1"), make_line(404, 12, "1")),
        ],
        CUSTOMERS: [
            (10, "Company X", "Contact C", "Leeds"),
            (11, "Company Y", "Contact D", "Lima" + " " * 20),
            (12, "Company Z", "Contact E", "Oslo"),
        ],
        EMPLOYEES: [
            (100, "Sam\U0001f33f", date(1980, 2, 29), date(2010, 6, 1), 101),
            (101, "Kim", date(1900, 1, 1), date(2015, 1, 1), None),
        ],
        SHIPPERS: [(1, "555-0101"), (2, "555-0102")],
        PRODUCTS: [(3, 1, 1), (5, 8, 8), (9, 2, 2), (12, 1, 1)],
        CATEGORIES: [(1, "Spices"), (2, "Grains")],
        SUPPLIERS: [(1, "Contact A"), (2, "Contact B")],
    }


def make_change(changeid, row, recorded, deleted=False):
    """Build a change log entry from a row, dropping a trailing ``DEFAULT_RECORDED_AT`` if present."""
    values = row[:-1] if row[-1] is DEFAULT_RECORDED_AT else row
    return changeid, *values, deleted, datetime.fromisoformat(recorded)


def make_dirty_shop_tables() -> dict[str, list[tuple]]:
    """Build the shop tables with late-arriving rows, constraint violations and change logs."""
    tables = make_shop_tables()
    late_ts = datetime(2017, 12, 24)
    tables[ORDERS].append(
        make_order(9, "2016-05-12", 12, 101, 2, "uk ", recorded=late_ts)
    )
    tables[LINES] += [
        make_line(9, 12, "5", recorded=late_ts),
        make_line(2, 9, "1", recorded=late_ts),
    ]
    tables[SHIPPERS].append((2, "555-0199"))
    tables[CUSTOMERS].append((99, "", "", "x" * 16))
    change_logs = {
        ORDERS: [
            make_change(1, make_order(3, None), "2017-10-05", deleted=True),
            make_change(
                2, make_order(7, "2016-04-01", custid=None), "2017-10-05"
            ),  # date moves before the cutoff
            make_change(
                3, make_order(7, "2016-06-01", custid=None), "2017-12-01"
            ),  # date moves back after it
        ],
        LINES: [
            make_change(
                1, make_line(4, None, "6"), "2017-11-01"
            ),  # inserts the order's first line
            make_change(
                2, make_line(6, 5, None), "2017-11-30", deleted=True
            ),  # deletes the order's only line
            make_change(
                3, make_line(2, 9, "0.5"), "2017-01-01"
            ),  # replaces both lines of the product
        ],
        CUSTOMERS: [
            make_change(2, (10, "Company X", "Contact C", "York"), "2016-05-01"),
            make_change(
                1, (10, "Company X", "Contact C", "Hull"), "2016-05-01"
            ),  # loses the changeid tiebreak
            make_change(3, (10, None, None, None), "2017-01-01", deleted=True),
            make_change(4, (10, "Company X", "Contact C", "York"), "2017-02-01"),
            make_change(
                5, (12, "Company Z", "Contact E", "Oslo"), "2016-01-01"
            ),  # no-op update
            make_change(6, (12, "Company Z", "Contact E", "Bergen"), "2017-10-01"),
        ],
        PRODUCTS: [make_change(1, (9, 1, 2), "2016-05-02 13:30:00.000001")],
        SUPPLIERS: [make_change(1, (2, "Contact F"), "2017-11-15")],
    }
    return tables | {CHANGE_LOGS[table]: rows for table, rows in change_logs.items()}


_X = ("Company X", "Contact C", "Leeds")
_Y = ("Company Y", "Contact D", "Lima".ljust(15))
_EMPLOYEE_SAM = ("Sam\U0001f33f".ljust(10), date(1980, 2, 29), date(2010, 6, 1))
_PHONE = "555-0101".ljust(24)

# Expected destination rows after a refresh of the shop tables.
EXPECTED_SHOP_ROWS = [
    (2, date(2016, 5, 1), "UK", 23, "Spices", "Contact A", _PHONE, *_X, *_EMPLOYEE_SAM),
    (
        3,
        date(2016, 5, 2),
        "Peru",
        77,
        "Grains",
        "Contact B",
        _PHONE,
        *_Y,
        *_EMPLOYEE_SAM,
    ),
    (5, date(2016, 5, 4), "Japan", 3, *[None] * 9),
    (6, date(2016, 5, 5), "Peru", 0, None, None, _PHONE, *_Y, *_EMPLOYEE_SAM),
    (
        7,
        date(2016, 5, 6),
        "UK",
        -9,
        "Spices",
        "Contact A",
        _PHONE,
        None,
        None,
        None,
        *_EMPLOYEE_SAM,
    ),
]


def make_edge_case_tables(seed: int, hot_share: float = 0.0) -> dict[str, list[tuple]]:
    """Generate random tables with many nulls, ties, duplicates, extreme values and unmatched keys.

    A nonzero ``hot_share`` adds skew: that fraction of the rows uses the same hot key in each
    foreign key column, and one customer row has many duplicates.
    """
    rng = random.Random(seed)
    boundary_ids = [-(2**63), 2**63 - 1, -1, 0, 2**31]
    ids = [*range(1, 13), *boundary_ids]
    order_ids = [*range(1, 200), *boundary_ids]

    def pick_key(keys):
        return keys[0] if rng.random() < hot_share else rng.choice([*keys, None, 9999])

    def pick_text():
        return rng.choice(OVERLENGTH_TEXTS if rng.random() < 0.04 else EDGE_CASE_TEXTS)

    def pick_timestamp():
        timestamp = datetime(2016, 1, 1) + timedelta(
            days=15 * rng.randrange(50), hours=seed
        )
        return rng.choice(BOUNDARY_TIMESTAMPS) if rng.random() < 0.3 else timestamp

    def pick_date():
        return rng.choice(
            [None, date(1900, 1, 1), date(1980, 2, 29), date(2001, 12, 31)]
        )

    def pick_decimal(*choices):
        return rng.choice([None, *map(Decimal, choices)])

    def make_lookup_rows(*generators, copies=1):
        rows = [(key, *(generate() for generate in generators)) for key in [*ids, 2, 3]]
        return rows + [rows[3]] * copies

    def pick_fk():
        return pick_key(ids)

    def pick_order_date(orderid):
        return (
            datetime(2017, 6, 5)
            if orderid == 1
            else None if orderid % 19 == 0 else pick_timestamp()
        )

    lines = [
        (
            pick_key(order_ids),
            pick_fk(),
            pick_decimal(
                "0", "0.5", "1.25", "-3.5", "19.9999", "7", "999999999999999.9999"
            ),
            rng.choice([None, 0, 1, 1, 1, 3, -2, 32767, -32768]),
            pick_decimal("0", "0", "0", "0.125", "1", "9.999", "-0.1"),
            pick_timestamp(),
        )
        for _ in range(700)
    ]
    tables = {
        ORDERS: [
            (
                n,
                pick_fk(),
                pick_fk(),
                pick_order_date(n),
                pick_fk(),
                pick_text(),
                pick_timestamp(),
            )
            for n in order_ids
        ],
        LINES: lines + lines[:60],
        CUSTOMERS: make_lookup_rows(
            pick_text, pick_text, pick_text, copies=25 if hot_share else 1
        ),
        EMPLOYEES: make_lookup_rows(
            pick_text,
            pick_date,
            pick_date,
            lambda: rng.choice([None, 50, 51, 9999, *ids]),
        )
        + [
            (key, "Boss", None, None, manager_id)
            for key, manager_id in ((50, 51), (51, 52), (52, 50))
        ],
        SHIPPERS: make_lookup_rows(pick_text),
        PRODUCTS: make_lookup_rows(pick_fk, pick_fk),
        CATEGORIES: make_lookup_rows(lambda: rng.choice(["Spices", pick_text()])),
        SUPPLIERS: make_lookup_rows(pick_text),
    }

    def generate_changes(rows):
        keys = list(dict.fromkeys(row[0] for row in rows if row[0] is not None))
        for changeid in rng.sample(range(1000), min(len(rows), 90)):
            _, *values = rng.choice(rows[:4] if rng.random() < 0.5 else rows)
            values = values[:-1] if isinstance(values[-1], datetime) else values
            yield changeid, pick_key(
                keys
            ) or 0, *values, rng.random() < 0.25, pick_timestamp()

    return tables | {
        CHANGE_LOGS[table]: list(generate_changes(rows))
        for table, rows in tables.items()
    }


def make_loadable(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Null out overlength strings and deduplicate lookup keys so the tables pass load validation."""
    cleaned = {
        table: [
            tuple(None if value in OVERLENGTH_TEXTS else value for value in row)
            for row in rows
        ]
        for table, rows in tables.items()
    }
    lookup_tables = (table for table in CHANGE_LOGS if table != LINES)
    return cleaned | {
        t: list({row[0]: row for row in cleaned[t]}.values()) for t in lookup_tables
    }
