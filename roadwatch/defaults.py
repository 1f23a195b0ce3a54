"""Default thresholds of the enforcement rules.

Each is a parameter of the operator that uses it; these are the values the
rules are specified with.
"""

# Speed radar: a report strictly above this speed (mph) is fined.
SPEED_LIMIT = 90

# Average-speed control: the controlled stretch spans these segments,
# both included; a silence longer than the gap (s) ends a session; a pass
# faster than the limit (mph) is fined.
ZONE_FIRST_SEG = 52
ZONE_LAST_SEG = 56
SESSION_GAP_S = 120
AVG_SPEED_LIMIT = 60.0

# Metres per second to miles per hour.
MPS_TO_MPH = 2.23694

# Accident reporter: this many consecutive stopped reports at one spot whose
# first and last times are exactly this many seconds apart raise an alert.
STOP_REPORTS = 4
STOP_SPAN_S = 90

# Width (s) of the time chunks that split one vehicle's reports across tasks
# before they are ordered.  Any positive width gives the same results; it only
# bounds how much of a single hot key one task has to sort.
TIME_CHUNK_S = 600
