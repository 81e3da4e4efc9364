"""gridlake: monthly grid-data feeds of several utilities, refreshed on Spark.

Feeds of circuits and of installed and planned distributed energy resources
land as delivered, pass through raw, bronze and silver layers per utility, and
are published as cross-utility gold and platinum tables.
"""

__version__ = "0.1.0"
