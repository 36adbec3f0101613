"""Building blocks for distributing ordered, sequential and pairwise computations over a cluster.

The data is skewed: one product can hold a third of all rows, so nothing here processes an entire
key in one task. These modules are domain-agnostic; ``analytics`` and ``models`` build on them.
"""
