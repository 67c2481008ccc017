"""corvid: composable Spark DataFrame operators and jobs for social, retail,
ratings, route, graph and monthly-sales analytics.

Every public function takes DataFrames (or a SparkSession and a table folder)
and returns DataFrames, so Catalyst plans whole jobs end to end.
"""

__version__ = "0.1.0"
