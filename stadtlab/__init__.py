"""stadtlab: Spark jobs for a city's traffic, weather, air-quality and vehicle-fleet open data.

The package is organised by what a job needs:

* ``functions`` - column expressions (text cleaning, number and time parsing, exact rounding).
* ``sources`` - readers and writers: source tables, CSV/JSON files, JDBC, download manifests.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, aggregates, windows,
  time-series statistics, forecasts, data-quality profiles, incremental refresh).
* ``plans`` - the named jobs, each a function ``(spark, data_dir, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs with checkpointed, restartable state.
"""

__version__ = "0.1.0"
