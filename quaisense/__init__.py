"""quaisense: Spark jobs for air-quality and noise readings of a transit network.

Subpackages:

* :mod:`quaisense.functions` - column expressions (hour parsing, pollution index, alerts).
* :mod:`quaisense.sources` - table, CSV and feed readers and writers.
* :mod:`quaisense.operators` - DataFrame operators: cleaning, exposure analytics,
  data-quality checks, the station graph, Louvain communities, CO2 models.
* :mod:`quaisense.streaming` - Structured Streaming jobs over the feed folder.
* :mod:`quaisense.plans` - named jobs that read a data folder and return a DataFrame.
"""

__version__ = "0.1.0"
