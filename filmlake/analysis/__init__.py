"""Analysis jobs for ratings, genres and studios."""

from filmlake.analysis.estimates import (
    approx_frequent_studios,
    approx_rating_quantiles,
    approx_source_overlap,
    approx_studio_counts,
)
from filmlake.analysis.genres import (
    genre_combinations,
    genre_rating_trends,
    rating_cube,
)
from filmlake.analysis.questions import (
    doc_genre_mood_ratings,
    doc_studio_tier_ratings,
    doc_yearly_ratings,
    genre_mood_ratings,
    studio_tier_ratings,
    yearly_ratings,
)
from filmlake.analysis.ratings import (
    film_rating_standings,
    platform_agreement,
    rating_distribution,
    top_films_per_year,
)
from filmlake.analysis.repaired import (
    studio_tiers_after_merging,
    yearly_ratings_after_recovery,
)
from filmlake.analysis.reports import analysis_parity, document_report, run_analysis
from filmlake.analysis.significance import (
    bootstrap_yearly_intervals,
    rating_gap_tests,
    tier_threshold_sweep,
)
from filmlake.analysis.studios import (
    similar_films,
    studio_scorecard,
    studio_track_record,
)

__all__ = [
    "analysis_parity",
    "approx_frequent_studios",
    "approx_rating_quantiles",
    "approx_source_overlap",
    "approx_studio_counts",
    "bootstrap_yearly_intervals",
    "doc_genre_mood_ratings",
    "doc_studio_tier_ratings",
    "doc_yearly_ratings",
    "document_report",
    "film_rating_standings",
    "genre_combinations",
    "genre_mood_ratings",
    "genre_rating_trends",
    "platform_agreement",
    "rating_cube",
    "rating_distribution",
    "rating_gap_tests",
    "run_analysis",
    "similar_films",
    "studio_scorecard",
    "studio_tier_ratings",
    "studio_tiers_after_merging",
    "studio_track_record",
    "tier_threshold_sweep",
    "top_films_per_year",
    "yearly_ratings",
    "yearly_ratings_after_recovery",
]
