"""Connected components, as the near-duplicate search uses them."""

from veloscope.operators.components import connected_components, local_forest

__all__ = ["connected_components", "local_forest"]
