"""vertexloom: vertex-centric graph analytics on Spark DataFrames.

Graphs are DataFrames of vertices and edges; vertex programs run in
synchronous supersteps (see :mod:`vertexloom.operators.superstep`).  The
package also reads article dumps and weighted graph files, extracts link
graphs, and ranks and measures them.

The package's Python code that runs inside Spark tasks (the link extractor,
pandas programs and combiners) is shipped to the workers by value, so the
workers need not have the package installed or on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
