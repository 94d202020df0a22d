"""graphloom: graph and relational batch analytics on Spark DataFrames.

Follower-graph degree statistics, bounded breadth-first search, weighted
shortest paths, PageRank, a general message-passing loop and nearest-centroid
assignment, together with the joins, grouped aggregates, delimited-text
input/output and catalog tables around them.  Every operator is a function
from DataFrames to DataFrames built from Spark's own column expressions, so
Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
