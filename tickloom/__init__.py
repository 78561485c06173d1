"""tickloom: market, sensor and message data processing as Spark DataFrame jobs.

Subpackages:

* ``functions``  - Column -> Column expressions (casts, time units, flags, codes).
* ``operators``  - DataFrame -> DataFrame operators (order books, feeds, waveforms,
  signals, messages, models).
* ``sources``    - readers and writers (Parquet, ORC, Arrow IPC, objects, JDBC,
  key-value sinks).
* ``streaming``  - Structured Streaming forms of the stateful operators.
* ``plans``      - jobs of the form ``job(spark, base_dir) -> DataFrame`` that read
  the tables under ``base_dir`` and compose the operators.
"""

__version__ = "0.1.0"
