"""Defaults shared by the jobs.  Each is also a keyword parameter where it is used."""

# Local wall-clock offset of the feed, in minutes east of UTC (UTC+8, no daylight saving).
LOCAL_OFFSET_MINUTES = 480

# A next bus predicted this close (minutes) at the previous poll is assumed to have left.
ROLLOVER_MINUTES = 2.0

# Drift is clamped to +/- this many minutes.
DRIFT_CAP_MINUTES = 10.0

# A bus whose capped drift is within this many minutes is on time.
ON_TIME_MINUTES = 2.0

# Service windows open this many minutes before the first bus and close this many after the last.
PRE_MINUTES = 5
POST_MINUTES = 20

# A poll file that landed more than this many days after its poll time has a wrong poll time.
MAX_LANDING_DAYS = 366

# Crowding codes of the arrival feed and the category each maps to; anything else is unknown.
LOAD_LABELS = {"SEA": "light", "SDA": "medium", "LSD": "heavy"}

# Timetable columns of a route row per day type.
DAY_TYPES = ("WD", "SAT", "SUN")
