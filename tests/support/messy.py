"""Random test data with ties, duplicates, hot keys, extreme values and invalid requests.

All names, addresses and deliberately corrupted lines are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from showbill.model import MIGRATED_TABLES, STORED_TABLES

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
ACT_NAMES = [
    "Echo",
    "Echo",
    "echo",
    " Echo",
    "ÉCHO",
    "Écho",
    "O'Hara",
    "",
    "[None]",
    "～",
    "\U0001f3b8",
]
BOX_OFFICE_CUSTOMER = ("Box Office", "door@office.example")
CHURNED_CUSTOMER = ("Moved Away", "gone@mail.example")
EDGE_CASE_CUSTOMERS = [
    ("Ann", "ann@one.example"),
    ("ANN ", "ann@two.example"),
    ("Annie", " Ann@Two.example"),
    ("annie", "ann@three.example"),
    ("Ann", "other@one.example"),
    ("Ann", "no-at-sign"),
    ("Bea", "no-at-sign"),
    ("Ann", "@one.example"),
    ("Bea", "@one.example"),
    ("Émile", "É@one.example"),
    ("émile", "é@one.example"),
    ("[None]", ""),
]
EDGE_CASE_FIELDS = [
    *(
        r"\N",
        "",
        " 7",
        "7 ",
        "+7",
        "007",
        "-0",
        "-1",
        "1.0",
        "1e3",
        "٧",
        "7\n",
        "x" * 101,
        "abc",
    ),
    *(str(INT_MAX + 1), str(LONG_MAX + 1)),
    *(
        "2023-02-29 20:00:00",
        "2024-02-29 20:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 20:00:60",
    ),
    *(
        "2024-01-01T20:00:00",
        "2024-1-1 20:00:00",
        "0000-01-01 00:00:00",
        "2024-03-31 01:30:00",
    ),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    return _MessyDataGenerator(Random(seed)).tables


class _MessyDataGenerator:
    def __init__(self, rng: Random):
        self.random, self.pick = rng, rng.choice
        self.actids = [*range(1, 30), 5_000_000_000]
        self.gigids = rng.sample(range(1, 90), 60)
        self.hot_gig, self.long_gig = self.gigids[:2]
        self.future_gigids = [max(self.gigids) + offset for offset in range(1, 9)]
        self.customers = EDGE_CASE_CUSTOMERS + [
            (f"Fan {n}", f"fan{n}@mail.example") for n in range(25)
        ]
        self.tables = {
            "venue": self._venues(),
            "act": self._acts(),
            "gig": self._gigs(),
        }
        self.tables |= {
            "act_gig": self._performances(),
            "gig_ticket": self._prices(),
            "ticket": self._tickets(),
        }
        self.tables |= {
            "gig_request": self._gig_requests(),
            "booking_request": self._booking_requests(),
            "cancel_request": self._cancel_requests(),
            "import_line": self._import_lines(),
        }
        for rows in self.tables.values():
            rng.shuffle(rows)
        self.tables |= {
            migrated_table: self._migrated(table)
            for table, migrated_table in MIGRATED_TABLES.items()
        }

    def _migrated(self, table):
        sampled_rows = self._with_copies(
            [row for row in self.tables[table] if self._mostly(True, False)]
        )
        corrupted_rows = [
            [self._mostly(value, None, chance=0.03) for value in row]
            for row in sampled_rows
        ]
        return [(rowno, *row) for rowno, row in enumerate(corrupted_rows)]

    def _mostly(self, default, *alternatives, chance=0.1):
        return self.pick(alternatives) if self.random.random() < chance else default

    def _with_copies(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 20)

    def _seqs(self, count):
        """Sample sequence numbers from a narrow range so that some collide across request logs."""
        return self.random.sample(range(-50, 550), count)

    def _sent_at(self):
        minutes = self.pick([0, 0, 0, 24 * 60, 48 * 60]) + self.pick(
            [0, 5, 9, 10, 40, 70, 101, 200]
        )
        delay = timedelta(minutes=minutes, microseconds=self._mostly(0, 1))
        return self._mostly(datetime(2025, 3, 30, 1) + delay, None)

    def _venues(self):
        sizes = [
            (100, 12),
            (0, 0),
            (40, 6),
            (0, 30),
            (INT_MAX, 9),
            (300, 2_000_000_000),
            (100, 12),
            (50, 24),
        ]
        names = ["Hall", "Nook", "Hall", "hall ", "Palace", "Online", "Twin", "Зал"]
        return [
            (index + 1, name, *size)
            for index, (name, size) in enumerate(zip(names, sizes, strict=True))
        ]

    def _acts(self):
        names = ACT_NAMES + [f"Act {actid}" for actid in self.actids[len(ACT_NAMES) :]]
        fees = [0, 50, 50, 100, 100, 170, 400, INT_MAX]
        return [
            (
                actid,
                name,
                self.pick(["rock", "rock", "rock", "Rock ", "pop", ""]),
                2,
                self.pick(fees),
            )
            for actid, name in zip(self.actids, names, strict=True)
        ]

    def _start(self):
        days = [
            "1969-12-31",
            "2019-03-31",
            "2021-12-31",
            "2022-06-01",
            "2023-06-01",
            "2024-03-31",
            "2025-03-30",
        ]
        return datetime.fromisoformat(self.pick(days)) + timedelta(
            hours=self.pick([1, 18, 19, 19, 20, 22])
        )

    def _gigs(self):
        def pick_status(gigid):
            default = "GoingAhead"
            return (
                default
                if gigid == self.long_gig
                else self._mostly(default, "Cancelled", "cancelled", chance=0.2)
            )

        venueids = [1, 1, 1, 2, 3, 4, 5, 6, 8, 99]
        return [
            (gigid, self.pick(venueids), "Gig", self._start(), pick_status(gigid))
            for gigid in self.gigids
        ]

    def _lineup(self, start, performance_count):
        for _ in range(performance_count):
            duration = self._mostly(self.pick([5, 5, 10, 30, 60]), 0, 120, 121)
            yield self._mostly(self.pick(self.actids), 1, 2, chance=0.4), self.pick(
                [0, 10, 40]
            ), start, duration
            gap = self._mostly(
                self.pick([0, 0, 300]),
                1200,
                1200.000001,
                3600,
                -1,
                -60 * duration,
                chance=0.15,
            )
            start += timedelta(minutes=duration, seconds=gap)

    def _performances(self):
        rows = []
        for gigid, _, _, gigdate, _ in self.tables["gig"]:
            start = gigdate + timedelta(minutes=self._mostly(0, -5, 20, 25))
            performance_count = (
                150 if gigid == self.long_gig else self.pick([0, 1, 2, 3, 4, 5, 6, 9])
            )
            for actid, fee, ontime, duration in self._lineup(start, performance_count):
                rows.append(
                    (
                        actid,
                        gigid,
                        self._mostly(fee, INT_MAX, chance=0.02),
                        ontime,
                        duration,
                    )
                )
        return self._with_copies(rows) + [rows[-1]] * 40

    def _prices(self):
        pricetypes = {
            gigid: self._mostly(["A", "C"], [], ["a"], ["A", "A"], chance=0.3)
            for gigid in self.gigids
        }
        price_keys = [
            (gigid, pricetype)
            for gigid, types in pricetypes.items()
            for pricetype in types
        ]
        return self._with_copies(
            [(*key, self.pick([0, 10, 10, 25, 25, 30])) for key in price_keys]
        )

    def _any_gigid(self):
        return self._mostly(
            self.pick(self.gigids + self.future_gigids), self.hot_gig, chance=0.33
        )

    def _any_customer(self):
        return self._mostly(self.pick(self.customers), BOX_OFFICE_CUSTOMER, chance=0.33)

    def _tickets(self):
        sales = [(self._any_gigid(), self._any_customer()) for _ in range(550)]
        sales += [
            (gigid, CHURNED_CUSTOMER)
            for gigid, _, _, gigdate, _ in self.tables["gig"]
            if gigdate.year < 2025
        ]
        ticketids = self.random.sample(range(3_000_000_000, 3_000_002_000), len(sales))
        return [
            (ticketid, gigid, self.pick("AACZ"), self.pick([0, 10, 25]), *customer)
            for ticketid, (gigid, customer) in zip(ticketids, sales, strict=True)
        ]

    def _gig_requests(self):
        def maybe_corrupt(entry):
            index, bad_value = self.pick(
                [
                    (0, None),
                    (0, 999),
                    (1, None),
                    (1, -1),
                    (2, None),
                    (3, -1),
                    (3, INT_MAX),
                ]
            )
            return self._mostly(
                entry,
                None,
                (*entry[:index], bad_value, *entry[index + 1 :]),
                chance=0.08,
            )

        requests = []
        for seq in self._seqs(70):
            lineup = [
                maybe_corrupt(entry)
                for entry in self._lineup(self._start(), self.pick([1, 2, 3, 4]))
            ]
            requests.append(
                (
                    seq,
                    self._mostly(self.pick(["Hall", "Nook", "Online"]), "HALL", None),
                    self._mostly("New", None, "", "t" * 100, "t" * 101),
                    self._mostly(lineup, None, [], lineup[::-1], chance=0.15),
                    self._mostly(20, None, -1, 0),
                    self._sent_at(),
                )
            )
        return requests

    def _booking_requests(self):
        requests = []
        for seq in [*self._seqs(400), LONG_MAX, -LONG_MAX - 1]:
            name, email = self._any_customer()
            name = self._mostly(name, None, "", "\U0001f3b8" * 100, "n" * 101)
            email = self._mostly(email, None, " ")
            gigid = self._mostly(self._any_gigid(), None)
            pricetype = self._mostly("A", "C", "a", "ABC", None)
            requests.append((seq, gigid, name, email, pricetype, self._sent_at()))
        return self._with_copies(requests) + [requests[0]] * 30

    def _cancel_requests(self):
        names = {actid: name for actid, name, *_ in self.tables["act"]}
        requests = []
        for seq in [*self._seqs(220), LONG_MAX, -LONG_MAX - 1]:
            actid, gigid, *_ = self.pick(self.tables["act_gig"])
            gigid = self._mostly(gigid, None, *self.future_gigids, chance=0.25)
            requests.append(
                (
                    seq,
                    gigid,
                    self._mostly(names[actid], None, "Nobody", "Act 20"),
                    self._sent_at(),
                )
            )
        return requests

    def _import_lines(self):
        def make_fields(table):
            row = self.pick(self.tables[table])
            fields = [
                str(
                    value.replace(microsecond=0)
                    if isinstance(value, datetime)
                    else value
                )
                for value in row
            ]
            fields[0] = self._mostly(fields[0], *map(str, range(200, 212)), chance=0.6)
            fields = [self._mostly(field, *EDGE_CASE_FIELDS, "15") for field in fields]
            return self._mostly(fields, fields[:-1], [*fields, ""], chance=0.05)

        target_tables = [self.pick(list(STORED_TABLES)) for _ in range(900)]
        return [
            (
                3 * index,
                self._mostly(table, None, "Ticket", chance=0.03),
                self._mostly("\t".join(make_fields(table)), None, chance=0.02),
            )
            for index, table in enumerate(target_tables)
        ]
