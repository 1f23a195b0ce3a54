"""roadwatch: highway position-report analytics on Apache Spark.

Every equipped vehicle reports ``time, vid, spd, xway, lane, dir, seg, pos``
about every 30 seconds.  The package turns those reports, whether they arrive
as text files or as a typed table, into three enforcement results:

* speed fines for reports above the speed limit,
* average-speed fines for passes through a controlled stretch of road,
* accident alerts for vehicles that stay stopped at one spot.

All work is expressed as DataFrame plans so that Catalyst prunes columns,
pushes filters into the scans and picks the physical strategy.  The same
operators run in batch and, through :mod:`roadwatch.streaming`, on live feeds.
"""

from roadwatch.operators.detectors import (
    accidents,
    avg_speed_fines,
    session_extents,
    speed_fines,
    stop_windows,
    traversal_speed,
    zone_sessions,
    zone_traversals,
)
from roadwatch.operators.filters import (
    filter_speeding,
    filter_stopped,
    filter_zone,
    project_track,
    report_event_time,
)

__all__ = [
    "accidents",
    "avg_speed_fines",
    "filter_speeding",
    "filter_stopped",
    "filter_zone",
    "project_track",
    "report_event_time",
    "session_extents",
    "speed_fines",
    "stop_windows",
    "traversal_speed",
    "zone_sessions",
    "zone_traversals",
]
