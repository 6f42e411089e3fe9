"""Generate small random tables full of edge cases, within the source data's guarantees.

All data is synthetic, including the malformed strings. Values are drawn from small pools that
include boundary values, producing duplicate keys and tied timestamps. Foreign keys are skewed so
that a third of them reference one parent row, and every nullable column contains some nulls.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from skyledger.model import bookings
from skyledger.model.feeds import AFTER_IMAGE_COLUMNS, FEEDS

SIZES = {
    "airport": 14,
    "aircraft": 25,
    "passenger": 60,
    "crew": 60,
    "reservation": 120,
    "flight": 150,
    "ticket": 700,
    "baggage": 300,
}

DOCUMENTS = (
    '{"languages": ["Zanto", "Armenian"]}',
    '{"l\\u0061nguages": [1, null, {"a": []}, "Armeni\\u0061n"]}',
    '{"languages": ["Armenian"], "languages": []}',
    '{"languages": [], "languages": ["Armenian"]}',
    '{"languages": "Armenian"}',
    '{"languages": [["Armenian"], "armenian"]}',
    '{"Languages": ["Armenian"]}',
    '{"languages": ["Armenian"]} trailing',
    '{"languages": ["Armenian"',
    '[{"languages": ["Armenian"]}]',
    '{"ratings": [{"level": 1}, {"level": 2.0}], "medical": {"grade": 1e0, "limits": null}}',
    '{"ratings": [{"level": "2"}], "medical": {"grade": 1, "limits": null}}',
    '{"ratings": [{"level": 2}], "medical": {"grade": true, "limits": null}}',
    '{"ratings": [{"level": 2}], "medical": {"grade": 1}}',
    '{"ratings": {"level": 2}, "medical": {"grade": 1, "limits": null}}',
    "",
)

# Valid and invalid input strings near the parsing limits of each type.
EDGE_CASE_STRINGS = {
    "int": (
        " +7 ",
        "2147483648",
        "7.0",
        "",
        "\t7",
        "7\n",
        "٧",
        "-0",
        "0" * 30 + "1950",
    ),
    "bigint": (" 1", "+2", "9223372036854775807", "9223372036854775808", "1e0", "0x1"),
    "decimal": (
        "0.004",
        "0.005",
        "-0.004",
        "999.995",
        "99999999.995",
        ".5",
        "5.",
        "1e2",
        " 12 ",
    ),
    "boolean": ("T", " FALSE ", "f", "yes", "1", "tru"),
    "date": (
        "2025-02-29",
        "2024-02-29",
        "2025-7-1",
        "2025-07-03T23:30:00-05",
        "2025-07-03 24:00:00",
    ),
    "timestamp": (
        "2025-07-02",
        "2025-07-02T08:00:00Z",
        " 2025-07-02 08:00:00+15:59 ",
        "2025-07-02 08:00:00+16",
        "2025-07-02 08:00:00-03:30",
        "2025-07-02 08:00:60",
        "2025-07-02 08:00:00.5",
        "2025-06-31 08:00:00",
    ),
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _TableGenerator(seed).tables()


def make_interleaved_tables(seed: int) -> dict[str, list[dict]]:
    """Generate cleaner tables with interleaved feeds that often reference each other's rows."""
    return _InterleavedTableGenerator(seed).tables()


class _TableGenerator(Random):
    def tables(self):
        self.ids = {
            name: [-7, 0, *range(1, size), 250_000] for name, size in SIZES.items()
        }
        self.ids["airport"].remove(6)
        self.ids["reservation"] += [5000, 5001, 5010, 5025, 5050]
        tables = {
            name: [{f"{name}_id": row_id, **getattr(self, name)()} for row_id in ids]
            for name, ids in self.ids.items()
        }
        tables["flight_crew"] = [
            {"flight_id": self.link("flight"), "crew_id": self.link("crew")}
            for _ in range(600)
        ]
        tables["ticket_requests"] = self.feed("request_id", self.request, 500)
        tables["ticket_changes"] = self.feed("change_id", self.change, 500)
        tables["statement_log"] = self.feed("log_id", self.statement, 1200)
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def mostly(self, value, *edge_cases, rate=0.06):
        return self.choice([None, *edge_cases]) if self.random() < rate else value

    def link(self, parent):
        existing_id = 3 if self.random() < 1 / 3 else self.choice(self.ids[parent])
        future_id = 250_001 + self.randrange(30)
        return self.mostly(existing_id, 999_999, future_id, future_id, rate=0.12)

    def text(self, prefix, cardinality, max_length):
        value = f"{prefix}{self.randrange(cardinality)}"
        edge_cases = (
            "",
            " ",
            value + " " * max_length,
            f" {value.upper()}",
            "😀" * max_length,
            "é" * max_length + "\n",
        )
        return self.mostly(value, *edge_cases)

    def status(self, allowed):
        value = self.choice(allowed)
        return self.mostly(value, value.lower(), value + " ", "", rate=0.1)

    def money(self, *boundaries):
        amount = Decimal(self.randrange(1, 60000)) / 100
        return self.mostly(amount, *map(Decimal, boundaries), rate=0.1)

    def day(self, max_offset):
        return self.mostly(
            date(2025, 7, 1) + timedelta(days=self.randint(-max_offset, max_offset))
        )

    def instant(self, first_day, last_day):
        steps = self.randint(first_day * 32, last_day * 32)
        return bookings.AS_OF + timedelta(
            minutes=45 * steps, microseconds=self.random() < 0.05
        )

    def period(self):
        departure = self.instant(-2, 4) + timedelta(
            days=self.choice([0, 0, 0, 0, 28, -200])
        )
        arrival = departure + timedelta(
            minutes=45 * self.choice([-1, 0, 1, 2, 2, 3, 4, 6, 9, 40])
        )
        return {
            "departure_time": self.mostly(departure, rate=0.02),
            "arrival_time": self.mostly(arrival, rate=0.02),
        }

    def airport(self):
        return {
            "iata_code": self.mostly(
                f"A{self.randrange(60)}", "B ", "B", "LONG", rate=0.15
            ),
            "airport_name": self.text("Field ", 6, 100),
            "latitude": self.mostly(Decimal(90), Decimal("-90.000001")),
            "longitude": self.mostly(Decimal(-180), Decimal("180.000001")),
            "city": self.text("City ", 5, 100),
            "country": self.text("Land ", 3, 100),
        }

    def aircraft(self):
        return {
            "registration_no": self.text("reg", 80, 20),
            "model": self.text("Model ", 3, 50),
            "seat_capacity": self.mostly(self.randint(1, 9), 0, -1),
            "manufacture_year": self.mostly(1900, 1899),
            "aircraft_status": self.status(bookings.AIRCRAFT_STATUSES),
            "last_maintenance_date": self.mostly(date(2025, 6, 26)),
            "next_maintenance_date": self.day(6),
        }

    def passenger(self):
        return {
            "fname": self.text('"Ann"\n', 4, 100),
            "lname": self.text("Li, ", 4, 100),
            "email": self.mostly(
                self.text("é@example.k", 200, 100), "a@b", "a@.c", "\n@@ .\n"
            ),
            "phone_number": self.text("+999 ", 9, 30),
            "passport_no": self.text("k", 200, 30),
            "passport_expiry": self.day(3),
            "date_of_birth": self.mostly(date(1582, 10, 10), date(1, 1, 1)),
            "nationality": self.text("People ", 3, 100),
        }

    def crew(self):
        return {
            "full_name": self.text('Crew \\ "', 9, 100),
            "crew_role": self.status(bookings.CREW_ROLES),
            "license_no": self.mostly(self.text("lic", 200, 50), rate=0.2),
            "airport_id": self.link("airport"),
            "phone_number": self.text("+999 ", 9, 30),
            "email": self.text("crew@example.", 200, 100),
            "crew_data": self.mostly(self.choice(DOCUMENTS)),
        }

    def reservation(self):
        booked_at = self.choice(
            [bookings.RETENTION_CUTOFF, datetime(2025, 1, 1, tzinfo=UTC)]
        )
        return {
            "passenger_id": self.link("passenger"),
            "reference_code": self.text("code", 400, 10),
            "reservation_timestamp": self.mostly(
                booked_at + timedelta(seconds=self.randint(-2, 1))
            ),
            "total_price": self.money("0", "-0.01", "300", "299.99"),
            "channel": self.text("channel ", 3, 20),
            "reservation_status": self.status(bookings.RESERVATION_STATUSES),
        }

    def flight(self):
        period = self.period()
        delay = timedelta(
            minutes=self.choice([-5, 0, 15, 15, 40]), seconds=self.randint(0, 1)
        )
        return {
            "flight_number": self.text("ZZ", 20, 10),
            "aircraft_id": self.link("aircraft"),
            "departure_airport_id": self.link("airport"),
            "arrival_airport_id": self.link("airport"),
            **period,
            "actual_departure": self.mostly(
                (period["departure_time"] or bookings.AS_OF) + delay
            ),
            "actual_arrival": self.mostly(self.instant(0, 1)),
            "flight_status": self.status(bookings.FLIGHT_STATUSES),
        }

    def ticket(self):
        return {
            "reservation_id": self.link("reservation"),
            "passenger_id": self.link("passenger"),
            "flight_id": self.link("flight"),
            "seat_number": self.text("seat", 9, 10),
            "cabin_class": self.status(bookings.CABINS),
            "fare": self.money("0", "-0.01", "99999999.99"),
            "ticket_status": self.status(bookings.TICKET_STATUSES),
            "checked_in": self.mostly(self.random() < 0.5),
            **self.period(),
        }

    def baggage(self):
        return {
            "ticket_id": self.link("ticket"),
            "tag_number": self.text("tag", 500, 20),
            "weight_kg": self.money("0", "-0.01", "999.99"),
            "is_oversized": self.mostly(self.random() < 0.5),
            "baggage_status": self.status(bookings.BAGGAGE_STATUSES),
            "checked_in_time": self.mostly(self.instant(-3, 0)),
        }

    def feed(self, id_column, make_event, size):
        rows = [{**make_event(), id_column: 3 * i - 10} for i in range(size)]
        return (
            rows + self.choices(rows, k=size // 5) + [self.choice(rows)] * (size // 2)
        )

    def request(self):
        ticket = self.ticket()
        omitted = self.sample(["ticket_status", "checked_in", None], self.randrange(3))
        return {
            **ticket,
            "requested_at": self.mostly(self.instant(0, 9)),
            "fare_text": self.mostly(
                str(ticket["fare"]), *EDGE_CASE_STRINGS["decimal"], rate=0.15
            ),
            "omitted": self.mostly(omitted, rate=0.2),
        }

    def change(self):
        op = self.choice(
            ["insert", "update", "update", "update", "update", "delete", "DELETE"]
        )
        after, before = self.ticket(), self.ticket()
        if self.random() < 0.5:
            after |= {"fare": Decimal(10), "ticket_status": "Valid"}
        before_columns = (
            ("reservation_id", "flight_id", "fare", "checked_in")
            if op != "insert"
            else ()
        )
        has_after_image = op != "delete" or self.random() < 0.2
        return {
            "changed_at": self.instant(0, 9),
            "op": op,
            "ticket_id": self.choice([3, self.randint(1, 60), self.randint(680, 720)]),
            **{name: after[name] for name in AFTER_IMAGE_COLUMNS if has_after_image},
            **{
                f"old_{name}": self.choice([after, after, before])[name]
                for name in before_columns
            },
        }

    def statement(self):
        table = self.choice(
            ["aircraft", "passenger", "flight", "reservation", "baggage", "crew"]
        )
        roles = ["agent", "operations", "administrator", "Agent", None]
        return {
            "logged_at": self.instant(0, 9),
            "login_name": self.text("login", 2, 5),
            "role_names": self.mostly(self.sample(roles, self.randint(0, 3))),
            "verb": self.mostly(
                "insert", "INSERT", "\u0130nsert", "Select", "delete", rate=0.15
            ),
            "target_table": self.mostly(
                table, "airport", "Ticket", "tic\u212aet", "x", rate=0.1
            ),
            "payload": self.payload(table),
        }

    def payload(self, table_name):
        pairs = [(f"{table_name}_id", "junk"), ("unknown", [1, {"a": None}])][
            : self.randrange(3)
        ]
        for column, value in getattr(self, table_name)().items():
            field = bookings.BOOKINGS[table_name].field(column)
            edge_cases = EDGE_CASE_STRINGS.get(field.type.partition("(")[0], (True, 12))
            json_value = (
                value if value is None or isinstance(value, int) else str(value)
            )
            if self.random() < 0.03:
                pairs.append((column, self.choice(edge_cases)))
            if self.random() > (0.02 if field.default is None else 0.4):
                pairs.append((column, self.mostly(json_value, *edge_cases)))
        text = (
            "{"
            + ", ".join(f'"{key}": {json.dumps(value)}' for key, value in pairs)
            + "}"
        )
        return self.mostly(
            text, text[:-1], text + "}", f"[{text}]", "null", text.replace('"', "'")
        )


class _InterleavedTableGenerator(_TableGenerator):
    is_feeding = False

    def mostly(self, value, *edge_cases, rate=0.06):
        return super().mostly(value, *edge_cases, rate=rate / 5)

    def link(self, parent):
        draw = self.random()
        if self.is_feeding and parent != "airport" and draw < 0.2:
            return 250_001 + self.randrange(25)
        if parent == "ticket" and draw < 0.7:
            return self.choice([self.randint(1, 60), self.randint(680, 720)])
        return super().link(parent)

    def feed(self, id_column, make_event, size):
        self.is_feeding = True
        rows = super().feed(id_column, make_event, size)
        events = {row[id_column]: row for row in rows}
        time_column = next(feed.time for feed in FEEDS.values() if feed.id == id_column)
        for event_id, event in events.items():
            if event[time_column]:
                hours = event_id * 200 // max(events) - self.randrange(3)
                event[time_column] = bookings.AS_OF + timedelta(hours=hours)
        return rows
