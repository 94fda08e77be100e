"""Business jobs. Each public job takes ``(spark, tables_dir, ...)``, reads the
raw tables it needs and returns a DataFrame; jobs that load or change tables
also write them (see ``sources.sinks.TableSink``).

Building blocks shared by several jobs live in ``plans.common``.
"""
