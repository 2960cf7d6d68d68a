"""A distributed random forest whose trees are stored in a table.

Full-depth trees grow with the data, and MLlib keeps them all in one process. Here the upper levels of each tree (the
*trunk*), always including the root, are built from histograms that Spark aggregates over all rows. Once a node's rows
fit in one task, it becomes a frontier node (a *tip*): its rows are shuffled to a task, which builds the subtree below
it (the *crown*) locally (Panda et al., 2009).

Bootstrap weights are hashed from the seed, tree and row, and a node's candidate features from the seed, tree and node
path. The distributed and local phases choose splits with the same code on the same integer counts, so the forest does
not depend on where the phases switch, or on partitioning or batching. For the same reason, forests that share a seed
but differ in leaf size or feature subset strategy mostly choose the same splits, and are trained together.
"""

from tiercraft.ml.forest.model import ForestModel

__all__ = ["ForestModel"]
