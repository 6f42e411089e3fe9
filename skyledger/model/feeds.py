"""Definitions of the three event feeds that record activity after the extracts were taken."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """An unordered, at-least-once event feed. Rows with the same ``id`` are exact duplicates."""

    name: str
    id: str
    time: str
    schema: str


# Ticket requests awaiting validation. ``omitted`` lists the columns the sender did not provide.
TICKET_REQUESTS = Feed(
    "ticket_requests",
    id="request_id",
    time="requested_at",
    schema="""request_id bigint, requested_at timestamp, reservation_id bigint,
        passenger_id bigint, flight_id bigint, seat_number string, cabin_class string,
        fare_text string, ticket_status string, checked_in boolean, omitted array<string>""",
)

# CDC feed of committed inserts, updates and deletes, with an after image and partial before image.
TICKET_CHANGES = Feed(
    "ticket_changes",
    id="change_id",
    time="changed_at",
    schema="""change_id bigint, changed_at timestamp, op string, ticket_id bigint,
        reservation_id bigint, passenger_id bigint, flight_id bigint, seat_number string,
        cabin_class string, fare decimal(10,2), ticket_status string, checked_in boolean,
        old_reservation_id bigint, old_flight_id bigint, old_fare decimal(10,2),
        old_checked_in boolean""",
)

# Statements submitted by users, permitted or not. Inserts include the row as a JSON payload.
STATEMENT_LOG = Feed(
    "statement_log",
    id="log_id",
    time="logged_at",
    schema="""log_id bigint, logged_at timestamp, login_name string, role_names array<string>,
        verb string, target_table string, payload string""",
)

FEEDS = {feed.name: feed for feed in (TICKET_REQUESTS, TICKET_CHANGES, STATEMENT_LOG)}

# Ticket columns included in a change event, in addition to the ticket id.
AFTER_IMAGE_COLUMNS = (
    "reservation_id",
    "passenger_id",
    "flight_id",
    "seat_number",
    "cabin_class",
    "fare",
    "ticket_status",
    "checked_in",
)
# Columns whose previous value is also included, as ``old_<column>``.
BEFORE_IMAGE_COLUMNS = ("reservation_id", "flight_id", "fare", "checked_in")

IS_DELETE = "op <=> 'delete'"
SETS_FLIGHT = (
    "op = 'insert' OR (op = 'update' AND flight_id IS DISTINCT FROM old_flight_id)"
)
# Neither a null-to-true update nor an insert of an already checked-in ticket counts as a check-in.
IS_CHECK_IN = "op = 'update' AND NOT old_checked_in AND checked_in"
