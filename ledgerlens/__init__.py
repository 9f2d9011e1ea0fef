"""ledgerlens: retail-bank analytics as Spark DataFrame jobs.

The package turns a bank's customer, account, transaction, card, loan, support-call and chat
tables into reports, risk bands, segments, model scores and alerts. Every job is a lazy Spark
plan: operators take DataFrames and return DataFrames, and nothing is collected to the driver
unless the result is a bounded summary.

Layout:

* ``sources``   - fixed-schema readers, the typed loader with its quarantine, the outbox sink.
* ``functions`` - column expressions (date parsing, rate cleaning, masking) and distributed
  statistics (exact quantiles, equal-width histograms).
* ``operators`` - the analyses, one module per business area.
* ``plans``     - runnable jobs: ``job(spark, data_dir)`` reads the tables and runs one analysis.
* ``streaming`` - Structured Streaming versions of the daily activity, last-activity and
  fraud-alert jobs.
"""

from datetime import datetime

#: The instant the reports are run for, unless a caller passes another one.
REPORT_AS_OF = datetime(2024, 7, 1, 0, 0, 0)

__all__ = ["REPORT_AS_OF"]
