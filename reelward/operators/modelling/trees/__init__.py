"""Regression forests stored as tables.

A fully grown tree has about as many nodes as training rows. MLlib holds every node in memory on one
machine and precomputes its thresholds, so it cannot separate rows in the same bin. Here the upper
levels of each tree (the *crown*) are split level by level using sums that Spark aggregates over all
rows. Once a node is small enough, its rows are shuffled to one task, which builds the remaining
*subtree* locally (Panda et al., VLDB 2009). Both phases apply the split criterion in ``splits`` to
exact sums, so the trees do not depend on which phase split a node.

A row goes to a node's second child if its value for the split feature is at least the threshold.
"""

# Maximum depth at which node IDs still fit in 64 bits with headroom.
MAX_DEPTH = 60
