"""Structured Streaming versions of the loads and dashboards.

Responses can be retried a day late and observations can be backfilled from any point in time, so
none of these jobs sets a watermark. Results do not depend on how the input is split into
micro-batches or on the order in which they arrive.
"""
