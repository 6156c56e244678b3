"""Connected components, with their steps in a new shared folder for each call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsift.llm.tables import new_folder
from botsift.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's id is its least node."""
    return components.connected_components(links, new_folder(links.sparkSession, "links"))
