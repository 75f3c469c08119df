"""coursemill: Spark jobs that migrate and audit learning-course exports at corpus scale.

Every job is a DataFrame -> DataFrame transformation over whole tables of course
packages (archives and their members), LMS API snapshots, job events and stored
course documents. See README.md for the job catalogue.
"""

__version__ = "0.1.0"

# Ship this package's functions to Python workers by value, so executors need
# no installed copy of it (UDF helpers are pickled with their module code).
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # pyspark absent or too old: workers must import the package
    pass
