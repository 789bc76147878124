"""carepath: derive indicators from longitudinal case records on Spark.

A case tracker stores programs of care, enrollments (one case each), events
(visits) grouped into stages, and entity-attribute-value cells recorded at each
visit.  carepath computes derived cells from those records -- copies of first
and last values between stages, visit counts and numbering, durations, score
changes, ratios and outcome classes -- as change sets, and merges them back
into the value table with stamps that follow their inputs.

Layout:

* ``carepath.sources``   -- declared schemas, extract loading and checks
* ``carepath.functions`` -- Column expressions: numbers, stamps, dates, classes
* ``carepath.operators`` -- DataFrame operators: lookups, event picks,
  aggregates, rules and the change-set merge
* ``carepath.plans``     -- rule programs, batch runs and the report jobs
* ``carepath.streaming`` -- Structured Streaming refresh and change feeds
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
