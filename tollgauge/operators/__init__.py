"""Audit analyses implemented as DataFrame transformations. None of them writes output.

`trips` always refers to a DataFrame with the common trip schema, as returned by `AuditData.trips`. Duplicate
rows, refunds and impossible trips are included unless an operator states otherwise.
"""
