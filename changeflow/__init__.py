"""changeflow: Spark jobs for database change streams and clickstreams.

Decode change-data-capture messages, filter, route, audit and apply row
changes, and compute page views, unique visitors and running totals, in
batch or with Structured Streaming. ``changeflow.plans`` holds one function
per job; the other packages hold the operators, connectors and runners
they are built from.
"""
