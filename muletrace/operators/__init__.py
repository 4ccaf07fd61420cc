"""DataFrame-to-DataFrame operators. None of them reads or publishes a lake table."""

from pyspark import cloudpickle

from muletrace.operators import pieces

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(pieces)
