"""Streaming jobs that keep warehouse tables up to date.

Trips can arrive weeks late or with timestamps that are off by years, so no job uses a watermark or drops
late data. The state store holds only aggregates that grow with calendar time; anything that grows with
trip volume is stored in a table. Spark may replay the last micro-batch after a restart, so all writes
are idempotent.
"""
