"""DataFrame-to-DataFrame transformations.

The name of an operator's first argument indicates its expected input:

* ``raw``: raw log rows, as ingested.
* ``cleaned``: the output of ``staging.clean``. It still contains duplicate events, and the
  operator deduplicates only where duplicates could affect its result.
* ``staged``: the output of ``staging.stage_events``, with one row per event.
"""
