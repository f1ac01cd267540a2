"""tabwise: exploring, cleaning and learning from tabular data with PySpark.

The package is organised by what a piece of code does:

* ``tabwise.sources``   -- reading and writing tables and delimited text.
* ``tabwise.functions`` -- column expressions (dates, flags, parsing, words).
* ``tabwise.operators`` -- DataFrame-to-DataFrame building blocks: deduplication,
  statistics, imputation, feature building, splitting, model fitting, evaluation.
* ``tabwise.plans``     -- finished jobs over the input tables, one function per
  question, each taking ``(spark, data_dir)`` and returning a DataFrame.
* ``tabwise.streaming`` -- Structured Streaming jobs for logs that keep arriving.

Everything runs as Spark DataFrame plans; only fitted statistics, models and
metrics ever reach the Spark driver.
"""

__version__ = "0.1.0"
