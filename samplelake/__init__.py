"""Spark jobs that integrate, curate, fetch and analyse a catalogue of bacterial genome assemblies."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
