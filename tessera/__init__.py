"""tessera: analytics for a business that publishes content and sells online.

The package turns landed raw tables (web analytics, video reports, mailing
list, assessment forms, card payments, shop orders, blog and podcast feeds)
into clean staging tables and marts: a revenue ledger, a customer profile,
assessment funnels, video lifecycle and decay curves, blog traffic, data
checks, a freshness report and a masked export.

Layout:

- ``functions``  Column expressions (email normalisation, URL parameters,
  elapsed time, month arithmetic, masking, type-code decoding).
- ``operators``  Reusable DataFrame operators (keep-one-per-key, upsert,
  bucketed sessionisation, forward as-of join, slug matching, nested data).
- ``sources``    Raw table access, landed JSON pages, versioned table store.
- ``plans``      The staging and mart jobs, checks, exports and loads.
- ``streaming``  Structured Streaming versions of two incremental jobs.
"""

__version__ = "0.1.0"
