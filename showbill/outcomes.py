"""Outcome codes that jobs assign to gigs, requests, imported lines and tickets."""

# Gig rule violations, in the order they are checked.
TIME_CONFLICT = "TIME CONFLICT"
TIME_INTERVAL_TOO_LARGE = "TIME INTERVAL TOO LARGE"
ACT_OVERTIME = "ACT OVERTIME"
DATE_CROSSED = "DATE CROSSED"
VENUE_OVERLOAD = "VENUE OVERLOAD"

# Outcomes of requests to organise a gig.
VENUE_NOT_FOUND = "VENUE NOT FOUND"
INVALID_REQUEST = "INVALID REQUEST"
CREATED = "CREATED"

# Outcomes of requests to book a ticket.
GIG_NOT_FOUND = "GIG NOT FOUND"
PRICETYPE_NOT_FOUND = "PRICETYPE NOT FOUND"
NO_AVAILABLE_SEAT = "NO AVAILABLE SEAT"
BOOKED = "BOOKED"

# Outcomes of requests to remove an act from a gig.
ACT_NOT_FOUND = "ACT NOT FOUND"
ACT_NOT_IN_GIG = "ACT NOT EXIST IN THIS GIG"
CANCELLED_FOR_HEADLINER = "CANCEL GIG DUE TO HEADLINE ACT"
CANCELLED_FOR_RULES = "CANCEL GIG DUE TO INTERVAL / TIME CONFLICT"
REMOVED = "REMOVED"
GIG_CANCELLED_OUTCOMES = (CANCELLED_FOR_HEADLINER, CANCELLED_FOR_RULES)

# Outcomes of validating and loading input rows.
MALFORMED = "MALFORMED"
NULL_VALUE = "NULL VALUE"
OUT_OF_RANGE = "OUT OF RANGE"
TOO_LONG = "TOO LONG"
DUPLICATE_KEY = "DUPLICATE KEY"
MISSING_PARENT = "MISSING PARENT"
LOADED = "LOADED"
CLEAN = "CLEAN"

# Cost discrepancies in sold tickets.
NOT_REFUNDED = "NOT REFUNDED"
PRICE_DIFFERS = "PRICE DIFFERS"
