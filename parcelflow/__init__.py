"""Parcel-delivery analytics on Spark.

Bookings, invoices and scan events go in; quality findings, a shipment fact with first-attempt
delivery (FDA) outcomes, broken promises and the credit owed for them, finance and operations
reports, and credit forecasts come out. Every step is a DataFrame-to-DataFrame function, so the
stages compose lazily into one Catalyst plan and run unchanged on a laptop or a large cluster.

Sub-packages:

* ``functions``  column expressions (flag parsing, timestamp parsing, calendar periods)
* ``sources``    readers, writers and catalog helpers for the raw and derived tables
* ``operators``  quality checks, delivery outcomes, pricing, reports, time series and forecasts
* ``plans``      whole jobs composed from the operators, one per published result
* ``streaming``  Structured Streaming jobs over landed scan-event objects
"""

__version__ = "0.1.0"
