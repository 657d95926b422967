"""Entity resolution jobs for films and companies."""

from filmlake.matching.aliases import studio_alias_resolution
from filmlake.matching.crosswalk import genre_name_crosswalk, studio_name_crosswalk
from filmlake.matching.keys import (
    imdb_by_key,
    match_key_collisions,
    match_keys,
    rt_by_key,
    source_coverage,
)
from filmlake.matching.recovery import (
    approx_similar_titles,
    film_identity_clusters,
    link_fuzzy_titles,
    link_near_years,
)

__all__ = [
    "approx_similar_titles",
    "film_identity_clusters",
    "genre_name_crosswalk",
    "imdb_by_key",
    "link_fuzzy_titles",
    "link_near_years",
    "match_key_collisions",
    "match_keys",
    "rt_by_key",
    "source_coverage",
    "studio_alias_resolution",
    "studio_name_crosswalk",
]
