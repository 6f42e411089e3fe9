"""The write path in plain Python, one row at a time, as a database would run it.

The jobs must give the same results with their set-based methods. Only column names, types and
limits are taken from the library's model; all conditions are written out again here.
"""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from skyledger.model import bookings
from skyledger.model.bookings import BOOKINGS
from skyledger.model.rules import ForeignKey
from skyledger.model.table import NOW

EARLIEST = datetime.min.replace(tzinfo=UTC)
LATEST = datetime.max.replace(tzinfo=UTC)

CHECKS = {
    ("latitude",): lambda value: -90 <= value <= 90,
    ("longitude",): lambda value: -180 <= value <= 180,
    ("seat_capacity",): lambda value: value > 0,
    ("manufacture_year",): lambda value: value >= 1900,
    ("total_price",): lambda value: value >= 0,
    ("fare",): lambda value: value >= 0,
    ("weight_kg",): lambda value: value > 0,
    ("aircraft_status",): bookings.AIRCRAFT_STATUSES.__contains__,
    ("crew_role",): bookings.CREW_ROLES.__contains__,
    ("reservation_status",): bookings.RESERVATION_STATUSES.__contains__,
    ("flight_status",): bookings.FLIGHT_STATUSES.__contains__,
    ("cabin_class",): bookings.CABINS.__contains__,
    ("ticket_status",): bookings.TICKET_STATUSES.__contains__,
    ("baggage_status",): bookings.BAGGAGE_STATUSES.__contains__,
    ("last_maintenance_date", "next_maintenance_date"): lambda last, due: last <= due,
    ("departure_airport_id", "arrival_airport_id"): lambda origin, to: origin != to,
}
TABLE_CHECKS = {
    "passenger": {("email",): re.compile(r".+@.+\..+", re.DOTALL).fullmatch},
    "flight": {
        ("departure_time", "arrival_time"): lambda leaves, lands: leaves < lands
    },
}
UNIQUE_KEYS = {
    "airport": [("iata_code",)],
    "aircraft": [("registration_no",)],
    "passenger": [("email",), ("passport_no",)],
    "crew": [("license_no",), ("email",)],
    "reservation": [("reference_code",)],
    "ticket": [("passenger_id", "flight_id")],
    "baggage": [("tag_number",)],
}


def deduplicate_events(feed, id_column):
    """Each event of a feed once, in id order."""
    return [row for _, row in sorted({row[id_column]: row for row in feed}.items())]


def read_text(text, sql_type):
    """The typed value of offered text. Raises ValueError if it is unreadable."""
    if text is None or sql_type == "string":
        return text
    text = text.strip(" ")
    if sql_type in ("int", "bigint") and re.fullmatch("[+-]?[0-9]+", text):
        half_range = 2 ** (31 if sql_type == "int" else 63)
        if -half_range <= int(text) < half_range:
            return int(text)
    if sql_type.startswith("decimal") and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        precision, scale = map(int, re.findall("[0-9]+", sql_type))
        value = Decimal(text).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=200)
        )
        if abs(value) < 10 ** (precision - scale):
            return value
    if sql_type == "boolean" and text.lower() in ("true", "t", "false", "f"):
        return text.lower().startswith("t")
    if sql_type == "date" and re.fullmatch("....-..-..", text):
        return date.fromisoformat(text)
    if sql_type in ("date", "timestamp"):
        if re.fullmatch("....-..-..[ T](?!24)..:..:..(Z|[+-]..(:[0-5].)?)?", text):
            moment = datetime.fromisoformat(text)
            moment = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
            if abs(moment.utcoffset().total_seconds()) < 16 * 3600:
                return moment.date() if sql_type == "date" else moment
    raise ValueError(text)


def parse_or_none(text, sql_type):
    try:
        return read_text(text, sql_type)
    except ValueError:
        return None


def parse_payload(payload):
    """A payload's members as text, or None if it isn't a JSON object."""
    try:
        members = json.loads(payload)
    except (TypeError, ValueError):
        return None
    if not isinstance(members, dict):
        return None
    decode = json.JSONDecoder().raw_decode
    gap = re.compile(r"[\s:,]*").match
    at = gap(payload, payload.index("{") + 1).end()
    while payload[at] != "}":
        name, at = decode(payload, at)
        value, end = decode(payload, start := gap(payload, at).end())
        members[name] = (
            value if value is None or isinstance(value, str) else payload[start:end]
        )
        at = gap(payload, end).end()
    return members


def offers(log, name):
    """Each offer to a table as (statement, typed row, None) or (statement, None, problem)."""
    for statement in deduplicate_events(log, "log_id"):
        if (statement["verb"], statement["target_table"]) != ("insert", name):
            continue
        members = parse_payload(statement["payload"])
        if members is None:
            yield statement, None, "malformed"
            continue
        try:
            row = {
                field.name: (
                    read_text(members[field.name], field.type)
                    if field.name in members
                    else (
                        statement["logged_at"]
                        if field.default is NOW
                        else field.default
                    )
                )
                for field in BOOKINGS[name].fields[1:]
            }
        except ValueError:
            yield statement, None, "unreadable"
        else:
            yield statement, row, None


def get_violation_kinds(name, row):
    """Which of required, length and check a row breaks."""
    table, kinds = BOOKINGS[name], set()
    for field in table.fields:
        value = row.get(field.name)
        if value is None and field.required:
            kinds.add("required")
        if value and field.max_length and len(value.rstrip(" ")) > field.max_length:
            kinds.add("length")
    for columns, holds in (CHECKS | TABLE_CHECKS.get(name, {})).items():
        values = [
            row[column] if column in table.columns else None for column in columns
        ]
        if None not in values and not holds(*values):
            kinds.add("check")
    return kinds


def unique_keys(name, row):
    """The row's business keys that hold no null."""
    keys = []
    for columns in UNIQUE_KEYS.get(name, []):
        values = tuple(row[column] for column in columns)
        if None not in values:
            keys.append(
                (columns, (values[0].rstrip(" "),) if name == "airport" else values)
            )
    return keys


def overlap(a, b):
    """Whether two tickets break the overlap rule."""
    if a["passenger_id"] is None or a["passenger_id"] != b["passenger_id"]:
        return False
    if {a["ticket_status"], b["ticket_status"]} & {None, "Refunded"}:
        return False
    opens = max(a["departure_time"] or EARLIEST, b["departure_time"] or EARLIEST)
    return opens < min(a["arrival_time"] or LATEST, b["arrival_time"] or LATEST)


def group_by_passenger(tickets):
    grouped = defaultdict(list)
    for ticket in tickets:
        grouped[ticket["passenger_id"]].append(ticket)
    return grouped


class ReferenceDatabase:
    """Tables as dicts from id to row, and the feeds as lists."""

    def __init__(self, extracts):
        self.lists = extracts.load()
        self.tables = {
            table.name: {row[table.id]: row for row in self.lists[table.name]}
            for table in BOOKINGS
            if table.id
        }
        self.last_id = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.first_tickets = dict(self.tables["ticket"])
        self.changed = set()
        self.restamped = set()
        self.touched = set()
        self.emails = {row["email"] for row in self.lists["passenger"]}
        self.passports = {row["passport_no"] for row in self.lists["passenger"]}

    def rows(self, name):
        return (
            list(self.tables[name].values())
            if name in self.tables
            else self.lists[name]
        )

    def is_orphan(self, name, row):
        return any(
            row[key.column] is not None
            and row[key.column] not in self.tables[key.parent]
            for key in BOOKINGS[name].rules_of(ForeignKey)
        )

    def insert(self, name, row, above=None):
        last = self.last_id[name] if above is None else max(self.last_id[name], above)
        row[f"{name}_id"] = self.last_id[name] = last + 1
        self.tables[name][last + 1] = row

    def stamped(self, ticket):
        flight = self.tables["flight"].get(ticket["flight_id"], {})
        return ticket | {time: flight.get(time) for time in bookings.SCHEDULE_COLUMNS}

    def set_totals(self, booking_ids):
        sums = Counter()
        for ticket in self.rows("ticket"):
            sums[ticket["reservation_id"]] += ticket["fare"] or 0
        for booking_id in set(booking_ids) & set(self.tables["reservation"]):
            if abs(sums[booking_id]) < 10**8:
                self.tables["reservation"][booking_id]["total_price"] = sums[booking_id]

    def append(self, name):
        """Judge the offers to flight, baggage or reservation."""
        unique = [column for column, in UNIQUE_KEYS.get(name, [])]
        results = []
        for statement, row, verdict in offers(self.lists["statement_log"], name):
            verdict = verdict or first_true(
                bad_row=get_violation_kinds(name, row),
                duplicate=any(
                    row[c] == other[c] for c in unique for other in self.rows(name)
                ),
                orphan=self.is_orphan(name, row),
            )
            if verdict:
                row = dict.fromkeys(BOOKINGS[name].columns)
            else:
                self.insert(name, row)
            results.append(statement | row | {"verdict": verdict or "accepted"})
        return results

    def register_passengers(self):
        emails = self.emails
        passports = self.passports
        results = []
        for statement, row, problem in offers(self.lists["statement_log"], "passenger"):
            if problem or get_violation_kinds("passenger", row):
                verdict = "invalid"
                row = dict.fromkeys(bookings.PASSENGER.columns)
            elif row["email"] in emails:
                verdict = "skipped"
            else:
                verdict = (
                    "passport_clash" if row["passport_no"] in passports else "inserted"
                )
                emails.add(row["email"])
                passports.add(row["passport_no"])
            if verdict == "inserted":
                self.insert("passenger", row)
            results.append(
                {"passenger_id": None} | statement | row | {"verdict": verdict}
            )
        return results

    def upsert_aircraft(self):
        outcomes, refused = {}, []
        for statement, row, problem in offers(self.lists["statement_log"], "aircraft"):
            if (
                row
                and (row["next_maintenance_date"] or date.max)
                <= statement["logged_at"].date()
            ):
                row["aircraft_status"] = "Maintenance"
            if problem or get_violation_kinds("aircraft", row):
                refused.append(statement | {"verdict": problem or "bad_row"})
                continue
            registration = row["registration_no"]
            holders = [
                a for a in self.rows("aircraft") if a["registration_no"] == registration
            ]
            for holder in holders:
                holder.update(
                    {c: row[c] for c in row if c.endswith(("_status", "_date"))}
                )
                outcomes.setdefault(holder["aircraft_id"], "updated")
            if not holders:
                self.insert("aircraft", row)
                outcomes[row["aircraft_id"]] = "inserted"
        fleet = self.tables["aircraft"].items()
        return [
            row | {"outcome": outcomes.get(key, "untouched")} for key, row in fleet
        ], refused

    def requests(self):
        """Each ticket request once, with its defaults and its flight's times."""
        for request in deduplicate_events(self.lists["ticket_requests"], "request_id"):
            defaults = {"ticket_status": "Valid", "checked_in": False}
            omitted = {
                name: defaults[name] for name in request["omitted"] or [] if name
            }
            yield self.stamped(request | omitted)

    def load_tickets(self):
        results = self.judge_requests()
        self.settle_totals()
        return results

    def judge_requests(self, ids_above=None):
        held = group_by_passenger(self.rows("ticket"))
        results = []
        for row in self.requests():
            try:
                row["fare"], readable = (
                    read_text(row["fare_text"], "decimal(10,2)"),
                    True,
                )
            except ValueError:
                row["fare"], readable = None, False
            own = held[row["passenger_id"]]
            flight = self.tables["flight"].get(row["flight_id"], {})
            on_flight = any(ticket["flight_id"] == row["flight_id"] for ticket in own)
            verdict = first_true(
                unreadable=not readable,
                cancelled_flight=flight.get("flight_status") == "Cancelled",
                bad_row=get_violation_kinds("ticket", row),
                duplicate=unique_keys("ticket", row) and on_flight,
                overlap=any(overlap(row, ticket) for ticket in own),
                orphan=self.is_orphan("ticket", row),
            )
            if not verdict:
                self.insert("ticket", row, ids_above)
                own.append(row)
                self.touched.add(row["reservation_id"])
            results.append(
                {"ticket_id": None} | row | {"verdict": verdict or "accepted"}
            )
        return results

    def overlap_guard(self):
        admitted, results = defaultdict(list), []
        for row in self.requests():
            own = admitted[row["passenger_id"]]
            blocker = next(
                (other["request_id"] for other in own if overlap(row, other)), None
            )
            if blocker is None:
                own.append(row)
            results.append(row | {"admitted": blocker is None, "blocked_by": blocker})
        return results

    def apply_ticket_changes(self):
        changes = deduplicate_events(self.lists["ticket_changes"], "change_id")
        for change in changes:
            self.apply_change(change)
        self.pass_on_to_bags(changes)
        self.settle_totals()

    def apply_change(self, change):
        key = change["ticket_id"]
        op = change["op"]
        tickets = self.tables["ticket"]
        self.changed.add(key)
        if op == "insert" or (
            op == "update" and change["flight_id"] != change["old_flight_id"]
        ):
            self.restamped.add(key)
        if any(
            change[name] != change[f"old_{name}"] for name in ("reservation_id", "fare")
        ):
            self.touched |= {change["reservation_id"], change["old_reservation_id"]}
        if op == "delete":
            tickets.pop(key, None)
        elif key in self.restamped or key not in self.first_tickets:
            tickets[key] = self.stamped(change)
        else:
            tickets[key] = self.first_tickets[key] | change

    def pass_on_to_bags(self, changes):
        checked_in = {
            change["ticket_id"]: change["changed_at"]
            for change in changes
            if change["op"] == "update"
            and (change["old_checked_in"], change["checked_in"]) == (False, True)
        }
        if gone := {
            c["ticket_id"]
            for c in changes
            if c["ticket_id"] not in self.tables["ticket"]
        }:
            self.delete("baggage", "ticket_id", gone)
        for bag in self.rows("baggage") if checked_in else []:
            if time := checked_in.get(bag["ticket_id"]):
                bag.update(baggage_status="Checked-In", checked_in_time=time)

    def settle_totals(self):
        for key in self.changed:
            old, new = self.first_tickets.get(key, {}), self.tables["ticket"].get(
                key, {}
            )
            if any(
                old.get(name) != new.get(name) for name in ("reservation_id", "fare")
            ):
                self.touched |= {old.get("reservation_id"), new.get("reservation_id")}
        self.set_totals(self.touched)

    def delete(self, name, column, values):
        """Delete the rows whose ``column`` holds one of ``values``, and return their ids."""
        doomed = {
            key for key, row in self.tables[name].items() if row[column] in values
        }
        for key in doomed:
            del self.tables[name][key]
        return doomed

    def faults(self, name):
        """Each row of a table with the kinds of rule that it breaks."""
        rows = self.rows(name)
        key_columns = BOOKINGS[name].key
        holders = Counter(key for row in rows for key in unique_keys(name, row))
        holders.update(tuple(row[c] for c in key_columns) for row in rows)
        tickets = group_by_passenger(rows) if name == "ticket" else {}
        for row in rows:
            key = tuple(row[c] for c in key_columns)
            rivals = tickets.get(row.get("passenger_id"), [])
            found = {
                "primary_key": None in key or holders[key] > 1,
                "unique": any(holders[key] > 1 for key in unique_keys(name, row)),
                "reference": self.is_orphan(name, row),
                "overlap": any(
                    other is not row and overlap(row, other) for other in rivals
                ),
            }
            yield row, get_violation_kinds(name, row) | {
                kind for kind in found if found[kind]
            }

    def build(self):
        """Keep only the rows that load, and count each table's rows by the stage that they fail."""
        counts = {}
        for table in BOOKINGS:
            name, seen, earlier, loaded = table.name, set(), defaultdict(list), []
            counts[name] = Counter(rows_read=len(self.rows(name)))
            for row in sorted(self.rows(name), key=lambda row: row.get(table.id, 0)):
                is_orphan = self.is_orphan(name, row)
                stage = first_true(
                    bad_row=get_violation_kinds(name, row), orphaned=is_orphan
                )
                if not stage:
                    keys = unique_keys(name, row) if table.id else [tuple(row.values())]
                    stage = first_true(duplicated=seen.intersection(keys))
                    seen.update(keys)
                if not stage and name == "ticket":
                    row, own = self.stamped(row), earlier[row["passenger_id"]]
                    stage = first_true(
                        overlapping=any(overlap(row, other) for other in own)
                    )
                    own.append(row)
                counts[name][stage or "rows_loaded"] += 1
                loaded += [] if stage else [row]
            self.lists[name] = loaded
            if table.id:
                self.tables[name] = {row[table.id]: row for row in loaded}
        return counts


def first_true(**conditions):
    return next((name for name, holds in conditions.items() if holds), None)
