"""cellscope: mobile-network analytics as Spark DataFrame jobs.

Cell KPIs from 2G/3G/4G counters, per-subscriber features from contract,
billing, radio-measurement, signalling and HTTP records, and the wide
subscriber profile that joins them.  Every operator takes and returns
DataFrames and is built from Spark's own expressions, so Catalyst plans,
prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
