"""Domain constants shared by scan readers, stations and dashboards: scan types, stages, states."""

# Scan types, in baggage handling order.
CHECKED_IN = "CheckedIn"
TRANSFER_IN = "TransferIn"
REASSOCIATED = "ReassociatedToNextLeg"
INDUCTED = "Inducted"
SCREENED_ALARM = "ScreenedAlarm"
SCREENED_CLEARED = "ScreenedCleared"
MAKEUP_ARRIVED = "MakeupArrived"
LOADED = "LoadedOnAircraft"
OFFLOADED = "Offloaded"
CAROUSEL_ARRIVED = "CarouselArrived"

# The seven stages of a leg, keyed by scan type. A stage's rank is its 1-based position.
STAGES = {
    CHECKED_IN: "CHECKED_IN",
    INDUCTED: "INDUCTED",
    SCREENED_CLEARED: "CLEARED",
    MAKEUP_ARRIVED: "MAKEUP",
    LOADED: "LOADED",
    OFFLOADED: "OFFLOADED",
    CAROUSEL_ARRIVED: "CAROUSEL",
}
STAGE_RANKS = {scan_type: rank for rank, scan_type in enumerate(STAGES, start=1)}

# Any of these scans implies that the bag was loaded, even if the load scan itself is missing.
FLOWN_TYPES = (LOADED, OFFLOADED, CAROUSEL_ARRIVED)

# Coarse-grained stages shown on dashboards.
DISPLAY_STAGES = {
    "checked_in": (CHECKED_IN,),
    "in_transit": (INDUCTED, SCREENED_CLEARED, MAKEUP_ARRIVED),
    "on_plane": (LOADED,),
    "arrived": (OFFLOADED, CAROUSEL_ARRIVED),
}
OTHER_STAGE = "other"

# Journey states that trigger a passenger notification, and the reason shown with each.
AT_RISK = "AT_RISK_FOR_CONNECTION"
DELAYED = "DELAYED_OR_REROUTED"
EXCEPTION = "EXCEPTION"
RISK_REASONS = {
    AT_RISK: "transfer_in",
    DELAYED: "offloaded",
    EXCEPTION: "unexpected_event",
}
DISRUPTED_STATES = tuple(RISK_REASONS)

# Journey state implied by an itinerary's latest scan; any other scan type maps to EXCEPTION.
STATE_AFTER_SCAN = {
    TRANSFER_IN: AT_RISK,
    OFFLOADED: DELAYED,
    REASSOCIATED: "RECOVERING",
    LOADED: "ON_TIME",
}

# Alert severities.
OK = "OK"
WARN = "WARN"
CRITICAL = "CRITICAL"

# Sentinel for "all values" in a rollup row or a dashboard filter.
ALL = "__all"
