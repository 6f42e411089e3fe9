"""Row builders for hand-written test cases."""

import json
from datetime import timedelta

from skyledger.model.bookings import AS_OF


def hour(offset):
    return AS_OF + timedelta(hours=offset)


def flight(flight_id, departure, arrival):
    return {
        "flight_id": flight_id,
        "departure_time": hour(departure),
        "arrival_time": hour(arrival),
    }


def request(request_id, flight_id, **changes):
    """Build a valid ticket request for passenger 1 and booking 1, overridden by ``changes``."""
    defaults = {
        "reservation_id": 1,
        "passenger_id": 1,
        "seat_number": "1A",
        "cabin_class": "First",
    }
    defaults |= {"fare_text": "10.005", "ticket_status": "Valid"}
    return {"request_id": request_id, "flight_id": flight_id, **defaults, **changes}


def insert(log_id, table, at=0, **values):
    """Build a statement log entry for an insert by an administrator."""
    statement = {
        "log_id": log_id,
        "logged_at": hour(at),
        "role_names": ["administrator"],
    }
    return statement | {
        "verb": "insert",
        "target_table": table,
        "payload": json.dumps(values),
    }
