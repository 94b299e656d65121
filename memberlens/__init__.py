"""memberlens: Spark jobs for group health-contract membership reporting.

The package follows employees from an employer's group contract to their own
individual contract and checks the data behind it: identity matching between
the contract systems and the golden person register, contact data that
disagrees between systems, persons registered twice, cancellations and
subscriptions. Every job is a DataFrame function; parsing, planning and
execution are left to Spark.

Layout:

* ``sources``   -- declared schemas of the input tables, readers, and the
  table writers used by the jobs: whole tables replaced by a new version,
  partitioned stores replaced partition by partition, layout and stats.
* ``functions`` -- column expressions (validity dates, text clean-up).
* ``operators`` -- reusable DataFrame operators (latest version per key,
  identity bridge, annulment removal, anti-joins, size-checked broadcast
  and either-key joins, ...).
* ``plans``     -- the report and snapshot jobs themselves.
* ``streaming`` -- incremental versions of the operation reports.
"""

__version__ = "0.1.0"
