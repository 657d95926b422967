"""Graph analytics jobs on the studio co-production network."""

from filmlake.network.communities import studio_communities
from filmlake.network.influence import studio_influence
from filmlake.network.structure import (
    studio_distance_to_major,
    studio_networks,
    studio_partnerships,
)

__all__ = [
    "studio_communities",
    "studio_distance_to_major",
    "studio_influence",
    "studio_networks",
    "studio_partnerships",
]
