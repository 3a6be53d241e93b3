"""The named jobs over the event tables, one module per source.

* ``sensor_jobs``   water-level readings: rows, running values, OVER frames, windows,
  sessions, late data, alerts, rules, lateral splits, SQL and user functions, data quality
* ``pattern_jobs``  event-sequence patterns over the readings as one sequence
* ``text_jobs``     word counts in batch, per arrival-time window and per burst
* ``shop_jobs``     page views, visitors, marketing and ad-click reports
* ``log_jobs``      failed-login bursts, unpaid orders, payment reconciliation, order funnel
* ``message_jobs``  parsing, copying and counting the sensor message log
* ``sink_jobs``     delivery to files, SQL tables, key-value stores, search indexes, topics

Every job is ``job(spark, folder) -> DataFrame``; ``*_SQL`` constants state the
same result in plain SQL where that is possible.
"""
