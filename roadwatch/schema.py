"""The position report schema and the keys used to track reports over time.

Times are integer seconds on the feed's clock, speeds are in mph and positions are in metres.
Positions and segments increase in direction 0 and decrease in direction 1.
"""

# The eight fields of a position report, in the order they appear in a feed line.
FIELD_TYPES = {
    "time_s": "INT",
    "vid": "BIGINT",
    "spd": "INT",
    "xway": "BIGINT",
    "lane": "INT",
    "dir": "INT",
    "seg": "INT",
    "pos": "BIGINT",
}
FIELDS = tuple(FIELD_TYPES)
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

# Schema of the archive and the typed stream: the report fields plus ingestion metadata.
ARCHIVE_SCHEMA = f"report_id BIGINT, {REPORT_SCHEMA}, received_s INT, delivery_no INT"

# A delivery is the 30-minute window in which a report arrived.
DELIVERY_S = 1800

SEGMENT_M = 1609

# Lane 0 is the entry lane, 1 to 3 are travel lanes, and 4 is the exit lane or shoulder.
LANES = (0, 1, 2, 3, 4)
TRAVEL_LANES = (1, 2, 3)
SHOULDER_LANE = 4

DIRECTIONS = (0, 1)

MIN_TIME_S = -(2**31)
MAX_TIME_S = 2**31 - 1

# A device reports about every 30 seconds. It is inactive once a gap exceeds MAX_REPORT_GAP_S.
USUAL_STEP_S = 30
REGULAR_STEP_S = (20, 40)
MAX_REPORT_GAP_S = 180

# No road vehicle is faster than this, so a higher speed or a longer step indicates bad data.
PLAUSIBLE_MPH = (0, 150)
MAX_METRES_PER_SECOND = 90
MAX_STEP_M = MAX_METRES_PER_SECOND * max(REGULAR_STEP_S)

VEHICLE_DIRECTION_KEY = ("vid", "dir")
TRACK_KEY = ("vid", "xway", "dir")
CARRIAGEWAY_KEY = ("xway", "dir")
LOCATION_KEY = ("xway", "dir", "seg")
