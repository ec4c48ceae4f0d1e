"""Small synthetic tables covering the edge cases that the jobs must handle."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import august

LARGE_ID = 2**62
_CLOSED_DAYS = {date(2017, 6, 30), date(2017, 7, 19), august(3), august(4), august(15)}
_PAIRS = [
    (1, 10),
    (1, 20),
    (2, 10),
    (2, LARGE_ID),
    (LARGE_ID, 20),
    (LARGE_ID, 30),
    (-4, -7),
    (99, 10),
    (1, 999),
]

_PRODUCTS = [
    (10, "Bread", 810, 1, 1.25),
    (20, "bread", 1011, 0, 1.0),
    (30, "Bread ", None, 0, 0.5),
    (40, None, 810, 1, 2.0),
    (50, "", -3, 0, 1.0),
    (60, ' "Fish",\r\nchips\\ `x`.y', 9, 1, 1e-7),
    (70, "\U0001f35e", 9, 1, 3.0),
    (80, "ｂ", 9, 1, 1.0),
    (90, "date", 9, 1, 1.0),
    (-7, "null", 0, 0, 1.0),
    (LARGE_ID, "007", 32767, 0, 0.1 + 0.2),
]
_STORES = [
    (1, "Alder", "Alder", "01", 10),
    (2, "alder", "Brook\rside", "1", 2),
    (3, None, None, None, None),
    (-4, "#Cove, Old", "Brook\rside", "1e3", 2),
    (LARGE_ID, "", "Alder", "1.0", None),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    sales = _generate_sales(rng)
    horizon = _generate_horizon(rng)
    # Simulate skew: duplicates of one (date, store, item) key make up a third of all rows.
    skewed_sales = sales + rng.sample(sales, 60)
    skewed_sales += [next(row for row in sales if row[1] == august(2) and row[4])] * (
        len(skewed_sales) // 2
    )
    rng.shuffle(skewed_sales)
    return {
        "daily_sales": skewed_sales,
        "sales_feed": _generate_feed(),
        "horizon": horizon,
        "products": _PRODUCTS,
        "stores": _STORES,
        "store_transactions": _generate_transactions(rng),
        "holidays": _generate_holidays(rng),
        "oil_prices": [
            (august(1), 0.0),
            (august(2), -0.0),
            (august(3), None),
            (august(4), 47.5),
        ],
        "forecast_template": [(row[0], None) for row in horizon[5:]] + [(-1, 9.0)],
        "stored_forecasts": _generate_forecasts(
            rng, [row[0] for row in horizon], [row[0] for row in sales[-150:]]
        ),
    }


def _date_range(first: date, last: date, step: int = 1) -> list[date]:
    return [
        first + timedelta(days=offset)
        for offset in range(0, (last - first).days + 1, step)
    ]


def _generate_sales(rng: random.Random) -> list[tuple]:
    keys = [
        (date(2012, 12, 30), 5, 60),
        (date(2016, 2, 29), 1, 70),
        (date(2017, 5, 3), 3, 40),
        (august(9), 1, 50),
    ]
    days = [
        day
        for day in _date_range(date(2017, 3, 28), august(18))
        if day not in _CLOSED_DAYS
    ]
    keys += [(day, *pair) for day in days for pair in _PAIRS if rng.random() < 0.6]
    units = [None, -2.0, 0.0, 0.375, 1.0, 1.0, 2.0, 2.0, 3.0, 5.0, 12.0, 40000.5]
    # IDs start negative, and two keys occasionally share the same ID.
    return [
        (
            (index - index % 50 // 49 - 20) * 2**50 + 1,
            *key,
            rng.choice(units),
            rng.choice([None, False, True]),
        )
        for index, key in enumerate(keys)
    ]


def _generate_horizon(rng: random.Random) -> list[tuple]:
    days = [
        date(2012, 6, 1),
        august(2),
        august(10),
        *_date_range(august(16), august(31)),
        date(2018, 2, 28),
    ]
    pairs = [*_PAIRS[1:], (2, 20), (3, 40), (3, 80), (77, 10), (1, 70)]
    keys = [(day, *pair) for day in days for pair in pairs if rng.random() < 0.9]
    rng.shuffle(keys)
    ids = [-(2**63), 2**63 - 1, *range(LARGE_ID, LARGE_ID + len(keys))]
    return [(row_id, *key, rng.random() < 0.3) for row_id, key in zip(ids, keys)]


def _generate_forecasts(
    rng: random.Random, horizon_ids: list[int], sales_ids: list[int]
) -> list[tuple]:
    def generate_run(name: str, ids: list[int]) -> list[tuple]:
        sampled_ids = [row_id for row_id in dict.fromkeys(ids) if rng.random() < 0.9]
        return [
            (row_id, name, None if rng.random() < 0.1 else rng.uniform(-1, 9))
            for row_id in sampled_ids
        ]

    run_names = (
        "alpha",
        "Alpha",
        "beta",
        "gamma",
        "delta_log",
        "",
        "007",
        "a/b=c%2F: é",
        "long " * 80,
    )
    rows = [row for name in run_names for row in generate_run(name, horizon_ids)]
    rows += generate_run("trial_1", sales_ids) + generate_run("trial_2", sales_ids)
    rows += [(row_id, "constant", 0.1) for row_id in horizon_ids] + [
        (-5, "constant", 1e15)
    ]
    rows += [(horizon_ids[0], "single", 1e-7), (horizon_ids[0], "all null", None)]
    return rows + rows[:1] * (len(rows) // 2) + rng.sample(rows, 100)


def _generate_transactions(rng: random.Random) -> list[tuple]:
    days = {
        *_date_range(date(2016, 1, 29), date(2017, 2, 5), 3),
        date(2016, 8, 31),
        date(2016, 9, 1),
        date(2016, 12, 1),
    }
    counts = [None, -5, 0, *range(100, 900, 37)]
    rows = [
        (day, store, rng.choice(counts))
        for day in sorted(days)
        for store in (1, 2, 3, 99, LARGE_ID)
    ]
    return rows + rng.sample(rows, 50)


def _generate_holidays(rng: random.Random) -> list[tuple]:
    locales = ["Local", "Regional", "National", "national", "National ", None]
    locale_names = ["Alder", "alder", "Alder ", "Brook\rside", "", None]
    days = rng.choices(_date_range(date(2016, 1, 29), august(15), 3), k=150)
    rows = [
        (
            day,
            rng.choice(locales),
            rng.choice(locale_names),
            rng.choice([None, 'a "fair"\n']),
        )
        for day in days
    ]
    return rows + rows[:20]


def _generate_feed() -> list[tuple]:
    header = "id,date,store_nbr,item_nbr,unit_sales,onpromotion"
    # These lines are intentionally invalid.
    invalid_lines = [
        None,
        "",
        " ",
        ",,,,,",
        header + " ",
        "1,2017-08-02,1,10,2.0",
        "1,2017-08-02,1,10,2.0,False,",
        "1,2017-08-02,1,10,2.0,False\n",
        "1\n,2017-08-02,1,10,2.0,False",
        '"1",2017-08-02,1,10,2.0,False',
        "1234567890123456789,2017-02-30,1,10,2.0,False",
        "1,2017-02-29,1,10,2.0,False",
        "1,2017-8-2,1,10,2.0,False",
        "1,0000-00-00,1,10,2.0,False",
        "1,2012-12-31,1,10,2.0,False",
        "1,2017-08-16,1,10,2.0,False",
        "1,2017-08-02,-1,10,2.0,False",
        "1,2017-08-02,1,１0,2.0,False",
        *(
            f"1,2017-08-02,1,10,{units},False"
            for units in ("NaN", "1e3", ".5", "5.", "+5", "-", "1" * 19)
        ),
        "1,2017-08-02,1,10,2.0,true",
        "9" * 100_000,
    ]
    early_lines = [
        header,
        "1,2017-08-02,1,10,2.0,False",
        "2,2017-08-02,1,10,3,True",
        "3,2013-01-01,007,10,-0,",
        *invalid_lines,
    ]
    late_lines = [
        "4,2017-08-02,1,10,,",
        "5,2016-02-29,1,70,1.5,True",
        header,
        "5,2016-02-29,1,70,2.5,True",
        f"{'9' * 18},2017-08-15,1,{'9' * 18},-{'9' * 18}.{'3' * 400},False",
        *invalid_lines[:4],
    ]
    files = [
        ("late.csv", datetime(2017, 8, 17, 2), late_lines),
        ("early.csv", datetime(2017, 8, 16, 2), early_lines),
    ]
    lines = [
        (name, received_at, line)
        for name, received_at, file_lines in files
        for line in file_lines
    ]
    return [(LARGE_ID + index, *line) for index, line in enumerate(lines)]
