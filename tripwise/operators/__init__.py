"""DataFrame operators over trip data. Each takes and returns DataFrames and leaves execution to
the caller (a write, a fit or an action)."""
