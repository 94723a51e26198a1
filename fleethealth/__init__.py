"""Fleet-health analytics on Spark.

Cleans and aligns aircraft telemetry, cuts it into training windows, trains and scores
remaining-useful-life models, and joins predictions with failure-mode ratings to give risk
levels, alerts, due maintenance tasks and fleet, component and model reports.

Layout:

* ``sources``   - table schemas, readers, the snapshot table store and file exports
* ``functions`` - column expressions shared by many jobs (channels, RPN, parsing, labels)
* ``operators`` - DataFrame-to-DataFrame building blocks, one module per subject
* ``models``    - remaining-useful-life learners (regression forest, data-parallel LSTM)
* ``streaming`` - Structured Streaming versions of the incremental jobs
* ``plans``     - runnable jobs of the form ``job(spark, data_dir)`` over a folder of tables
"""

__version__ = "0.1.0"
