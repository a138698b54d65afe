"""Reports implemented as DataFrame transformations.

By convention, `raw` holds the nine columns of an export, `events` holds timestamped events from
`operators.timing.timed` or `SessionTable.events`, and `stored` holds session table rows.
"""
