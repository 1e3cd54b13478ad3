"""Spark jobs for company facts, regulatory filings and daily share prices."""

import sys

from pyspark import cloudpickle

from equilake.session import build_session
from equilake.sources.data_folder import DataFolder
from equilake.sources.warehouse import Warehouse

__all__ = ["DataFolder", "Warehouse", "build_session"]

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
