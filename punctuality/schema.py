"""Fixed schemas of every table the engine reads or writes.

Schemas are declared, never inferred: flight rows arrive as text inside
archives and as typed Parquet, and the stored history must keep one shape
across runs so that refreshes can merge into it.
"""

from __future__ import annotations

# The five delay causes, in the column order of the flight archives.
CAUSES = [
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]

# Typed flight fields, without the delivery columns.
FLIGHT_FIELDS = [
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("day_of_week", "int"),
    ("airline", "string"),
    ("flight_number", "int"),
    ("origin", "string"),
    ("dest", "string"),
    ("departure_delay", "int"),
    ("scheduled_time", "int"),
    ("elapsed_time", "int"),
    ("arrival_delay", "int"),
    ("cancelled", "int"),
] + [(c, "bigint") for c in CAUSES]

FLIGHT_FIELD_NAMES = [name for name, _ in FLIGHT_FIELDS]

# A stored flight row: the flight fields plus the archive it came in and
# when that archive arrived.
FLIGHT_COLUMNS = FLIGHT_FIELDS + [("archive", "string"), ("loaded_at", "timestamp")]
FLIGHT_COLUMN_NAMES = [name for name, _ in FLIGHT_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    """Render (name, type) pairs as a Spark DDL schema string."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)


FLIGHT_DDL = ddl(FLIGHT_COLUMNS)

# Raw archive lines: one row per text line of an entry (file) of an archive.
ARCHIVE_LINE_DDL = "archive string, entry string, line_no bigint, line string, loaded_at timestamp"

# Positions of the flight fields in a comma-separated archive line. The
# header of such a line begins YEAR,MONTH,DAY,DAY_OF_WEEK,AIRLINE,
# FLIGHT_NUMBER,TAIL_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT and has 31
# fields; position 6 is the tail number and unread positions stay empty.
ARCHIVE_POSITIONS = {
    "year": 0,
    "month": 1,
    "day": 2,
    "day_of_week": 3,
    "airline": 4,
    "flight_number": 5,
    "origin": 7,
    "dest": 8,
    "departure_delay": 11,
    "scheduled_time": 14,
    "elapsed_time": 15,
    "arrival_delay": 22,
    "cancelled": 24,
    "air_system_delay": 26,
    "security_delay": 27,
    "airline_delay": 28,
    "late_aircraft_delay": 29,
    "weather_delay": 30,
}
ARCHIVE_FIELD_COUNT = 31
# A data line needs at least this many fields (through the cancelled flag).
ARCHIVE_MIN_FIELDS = 25
# First field of a header line.
HEADER_MARKER = "YEAR"

# Ingested flights keep their line address for traceability.
INGESTED_FLIGHT_COLUMNS = (
    [("archive", "string"), ("entry", "string"), ("line_no", "bigint")]
    + FLIGHT_FIELDS
    + [("loaded_at", "timestamp")]
)
INGESTED_FLIGHT_NAMES = [name for name, _ in INGESTED_FLIGHT_COLUMNS]

AIRPORTS_DDL = (
    "code string, name string, city string, state string, country string, "
    "latitude double, longitude double"
)
AIRLINES_DDL = "code string, name string"

# The run journal, written as quoted CSV text with a header line. run_id
# numbers the stored history snapshot a line commits; lines written by
# older installations have none.
JOURNAL_FIELDS = [
    "collected",
    "processed",
    "first_month",
    "first_year",
    "last_month",
    "last_year",
]
JOURNAL_DDL = ", ".join(f"{c} string" for c in JOURNAL_FIELDS)
JOURNAL_WITH_RUN_DDL = JOURNAL_DDL + ", run_id string"

# History as kept by older installations: per-key counts for airports,
# carriers and weekdays, but one row per departure or per delayed flight
# for the per-airport and delay-cause reports.
LEGACY_HISTORY_DDL = {
    "airport_history": "airport string, flights bigint",
    "airline_history": "airline string, flights bigint",
    "weekday_history": "day_of_week string, flights bigint",
    "carrier_history": "airport string, airline string",
    "route_history": "origin string, dest string",
    "cause_history": ", ".join(f"{c} bigint" for c in CAUSES),
}

# History as this engine stores it: additive counts and sums only, so a
# refresh merges by key and rewrites a table whose size is bounded by the
# number of keys, never by the number of flights.
STATE_DDL = {
    "airport_counts": "airport string, flights bigint",
    "airline_counts": "airline string, flights bigint",
    "weekday_counts": "day_of_week int, flights bigint",
    "carrier_pairs": "airport string, airline string, departures bigint",
    "route_pairs": "origin string, dest string, departures bigint",
    "cause_totals": "cause string, flights bigint, minutes bigint, breakdowns bigint",
}
STATE_KEYS = {
    "airport_counts": ["airport"],
    "airline_counts": ["airline"],
    "weekday_counts": ["day_of_week"],
    "carrier_pairs": ["airport", "airline"],
    "route_pairs": ["origin", "dest"],
    "cause_totals": ["cause"],
}

# What a stored run added to the history: flown flights per archive and month.
# Withdrawn flights are negative, so the sum over all runs is what the history
# holds. source is the stream that brought them ("" for a batch run) and batch
# its batch; whole_month tells that the run counted the month for the first time
# or went on doing so, as opposed to adding to it later.
LEDGER_DDL = (
    "source string, batch bigint, whole_month boolean, archive string, period int, flights bigint"
)
